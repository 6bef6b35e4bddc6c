-- Titles with missing durations replaced by text defaults.
SELECT show_id, type, title, date_added, release_year, rating,
       coalesce(duration_minutes, '0') AS duration_minutes,
       coalesce(duration_seasons, '1') AS duration_seasons,
       description, file_id
FROM titles
