-- Delivered, refused, dropped and published rows of every file.
WITH first AS (SELECT header FROM landed_files WHERE dataset = 'titles' ORDER BY landed_at, file_id LIMIT 1),
records AS (
  SELECT 'titles' AS dataset, file_id, show_id IS NOT NULL AS passes FROM titles
  UNION ALL SELECT 'directors', file_id, show_id <> '' FROM directors
  UNION ALL SELECT 'cast', file_id, show_id <> '' FROM cast_members
  UNION ALL SELECT 'countries', file_id, show_id <> '' FROM countries
  UNION ALL SELECT 'category', file_id, show_id <> '' FROM categories
), judged AS (
  SELECT dataset, file_id, file_name, passes IS TRUE AS passes, records.file_id IS NOT NULL AS is_row,
         dataset = 'titles' AND header IS DISTINCT FROM (SELECT header FROM first) AS refused
  FROM records FULL JOIN landed_files USING (dataset, file_id)
)
SELECT dataset, file_id, file_name, count(*) FILTER (is_row) AS delivered_rows,
       count(*) FILTER (is_row AND refused) AS refused_rows,
       count(*) FILTER (is_row AND NOT refused AND NOT passes) AS dropped_rows,
       count(*) FILTER (is_row AND NOT refused AND passes) AS gold_rows
FROM judged GROUP BY ALL
