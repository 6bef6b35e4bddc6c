-- The version of each show that was delivered last, its deliveries and different versions.
WITH delivered AS (
  SELECT t.*, l.landed_at FROM titles t LEFT JOIN landed_files l USING (file_id) WHERE show_id IS NOT NULL
), ordered AS (
  SELECT *, count(*) OVER (PARTITION BY show_id) AS deliveries,
         row_number() OVER (PARTITION BY show_id ORDER BY landed_at DESC NULLS LAST, file_id DESC,
           type DESC NULLS LAST, title DESC NULLS LAST, date_added DESC NULLS LAST, release_year DESC NULLS LAST, rating DESC NULLS LAST, duration_minutes DESC NULLS LAST, duration_seasons DESC NULLS LAST, description DESC NULLS LAST) AS place
  FROM delivered
), versions AS (
  SELECT show_id, count(*) AS versions FROM (SELECT DISTINCT show_id, type, title, date_added, release_year, rating, duration_minutes, duration_seasons, description FROM delivered) GROUP BY show_id
)
SELECT show_id, type, title, date_added, release_year, rating, duration_minutes, duration_seasons, description, file_id, deliveries, versions
FROM ordered JOIN versions USING (show_id) WHERE place = 1
