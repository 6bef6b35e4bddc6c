-- Shows added per month and type code, with the running total over earlier months.
WITH delivered AS (
  SELECT t.*, l.landed_at FROM titles t LEFT JOIN landed_files l USING (file_id) WHERE show_id IS NOT NULL
), ordered AS (
  SELECT *, count(*) OVER (PARTITION BY show_id) AS deliveries,
         row_number() OVER (PARTITION BY show_id ORDER BY landed_at DESC NULLS LAST, file_id DESC,
           type DESC NULLS LAST, title DESC NULLS LAST, date_added DESC NULLS LAST, release_year DESC NULLS LAST, rating DESC NULLS LAST, duration_minutes DESC NULLS LAST, duration_seasons DESC NULLS LAST, description DESC NULLS LAST) AS place
  FROM delivered
), dated AS (
  SELECT CASE type WHEN 'Movie' THEN 1 WHEN 'TV Show' THEN 2 ELSE 0 END AS type_flag,
         CAST(date_trunc('month', coalesce(try_strptime(trim(date_added), '%B %d, %Y'), try_strptime(trim(date_added), '%Y-%m-%d'))) AS DATE) AS month
  FROM ordered WHERE place = 1
), months AS (
  SELECT month, type_flag, count(*) AS shows FROM dated GROUP BY ALL
)
SELECT month, type_flag, shows,
       CAST((SELECT sum(b.shows) FROM months b WHERE b.type_flag = a.type_flag AND b.month <= a.month) AS BIGINT) AS shows_so_far
FROM months a
