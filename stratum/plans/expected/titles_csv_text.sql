-- Titles as text after a fully quoted CSV round trip: '' reads back as NULL.
SELECT nullif(show_id, '') AS show_id, nullif(type, '') AS type, nullif(title, '') AS title,
       nullif(date_added, '') AS date_added, nullif(release_year, '') AS release_year,
       nullif(rating, '') AS rating, nullif(duration_minutes, '') AS duration_minutes,
       nullif(duration_seasons, '') AS duration_seasons, nullif(description, '') AS description,
       CAST(file_id AS VARCHAR) AS file_id
FROM titles
