-- One row per change of a show's values between the files that carry it.
WITH delivered AS (
  SELECT t.*, l.landed_at,
         row_number() OVER (PARTITION BY show_id, t.file_id ORDER BY type DESC NULLS LAST, title DESC NULLS LAST, date_added DESC NULLS LAST, release_year DESC NULLS LAST, rating DESC NULLS LAST, duration_minutes DESC NULLS LAST, duration_seasons DESC NULLS LAST, description DESC NULLS LAST) AS place
  FROM titles t LEFT JOIN landed_files l USING (file_id) WHERE show_id IS NOT NULL
), numbered AS (
  SELECT *, row_number() OVER (PARTITION BY show_id ORDER BY landed_at NULLS FIRST, file_id) AS n
  FROM delivered WHERE place = 1
), changes AS (
  SELECT a.* FROM numbered a LEFT JOIN numbered b ON a.show_id = b.show_id AND a.n = b.n + 1
  WHERE b.show_id IS NULL
     OR a.type IS DISTINCT FROM b.type
     OR a.title IS DISTINCT FROM b.title
     OR a.date_added IS DISTINCT FROM b.date_added
     OR a.release_year IS DISTINCT FROM b.release_year
     OR a.rating IS DISTINCT FROM b.rating
     OR a.duration_minutes IS DISTINCT FROM b.duration_minutes
     OR a.duration_seasons IS DISTINCT FROM b.duration_seasons
     OR a.description IS DISTINCT FROM b.description
)
SELECT show_id, type, title, date_added, release_year, rating, duration_minutes, duration_seasons, description, file_id, landed_at AS valid_from,
       lead(landed_at) OVER later AS valid_to, lead(n) OVER later IS NULL AS is_current
FROM changes WINDOW later AS (PARTITION BY show_id ORDER BY n)
