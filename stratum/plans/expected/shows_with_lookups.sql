-- Latest title data of each show with the sorted distinct values of its lookups.
WITH delivered AS (
  SELECT t.*, l.landed_at FROM titles t LEFT JOIN landed_files l USING (file_id) WHERE show_id IS NOT NULL
), ordered AS (
  SELECT *, count(*) OVER (PARTITION BY show_id) AS deliveries,
         row_number() OVER (PARTITION BY show_id ORDER BY landed_at DESC NULLS LAST, file_id DESC,
           type DESC NULLS LAST, title DESC NULLS LAST, date_added DESC NULLS LAST, release_year DESC NULLS LAST, rating DESC NULLS LAST, duration_minutes DESC NULLS LAST, duration_seasons DESC NULLS LAST, description DESC NULLS LAST) AS place
  FROM delivered
)
SELECT show_id, type, title, release_year, rating,
       coalesce(d.v, []) AS directors, coalesce(p.v, []) AS cast_names, coalesce(c.v, []) AS countries, coalesce(g.v, []) AS categories
FROM ordered
LEFT JOIN (SELECT show_id, list_sort(list(DISTINCT director)) AS v FROM directors WHERE director IS NOT NULL GROUP BY 1) d USING (show_id)
LEFT JOIN (SELECT show_id, list_sort(list(DISTINCT cast_name)) AS v FROM cast_members WHERE cast_name IS NOT NULL GROUP BY 1) p USING (show_id)
LEFT JOIN (SELECT show_id, list_sort(list(DISTINCT country)) AS v FROM countries WHERE country IS NOT NULL GROUP BY 1) c USING (show_id)
LEFT JOIN (SELECT show_id, list_sort(list(DISTINCT listed_in)) AS v FROM categories WHERE listed_in IS NOT NULL GROUP BY 1) g USING (show_id)
WHERE place = 1
