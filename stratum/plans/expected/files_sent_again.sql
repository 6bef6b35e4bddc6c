-- Files with the same set of rows as an earlier file of their dataset. Whole sorted row sets are compared.
WITH records AS (
  SELECT 'titles' AS dataset, file_id, CAST(row(show_id, type, title, date_added, release_year, rating, duration_minutes, duration_seasons, description) AS VARCHAR) ||
         CAST([show_id IS NULL, type IS NULL, title IS NULL, date_added IS NULL, release_year IS NULL, rating IS NULL, duration_minutes IS NULL, duration_seasons IS NULL, description IS NULL] AS VARCHAR) AS r FROM titles
  UNION ALL SELECT 'directors', file_id, CAST([show_id, director] AS VARCHAR) || CAST([show_id IS NULL, director IS NULL] AS VARCHAR) FROM directors
  UNION ALL SELECT 'cast', file_id, CAST([show_id, cast_name] AS VARCHAR) || CAST([show_id IS NULL, cast_name IS NULL] AS VARCHAR) FROM cast_members
  UNION ALL SELECT 'countries', file_id, CAST([show_id, country] AS VARCHAR) || CAST([show_id IS NULL, country IS NULL] AS VARCHAR) FROM countries
  UNION ALL SELECT 'category', file_id, CAST([show_id, listed_in] AS VARCHAR) || CAST([show_id IS NULL, listed_in IS NULL] AS VARCHAR) FROM categories
), files AS (
  SELECT dataset, file_id, list_sort(list(DISTINCT r)) AS content, count(*) AS file_rows FROM records GROUP BY ALL
), placed AS (
  SELECT files.*,
         first_value(file_id) OVER same AS first_file_id,
         first_value(file_rows) OVER same AS first_file_rows
  FROM files LEFT JOIN landed_files USING (dataset, file_id)
  WINDOW same AS (PARTITION BY dataset, content ORDER BY landed_at NULLS FIRST, file_id)
)
SELECT dataset, file_id, first_file_id, file_rows, first_file_rows FROM placed WHERE file_id <> first_file_id
