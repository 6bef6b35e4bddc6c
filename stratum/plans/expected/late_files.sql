-- Files that landed 20 or more days after the date in their name.
WITH f AS (
  SELECT file_id, dataset, file_name,
         TRY_CAST(regexp_extract(file_name, '(\d{4}-\d{2}-\d{2})', 1) AS DATE) AS nominal_date,
         landed_at
  FROM landed_files)
SELECT file_id, dataset, file_name, nominal_date, landed_at,
       CAST(date_diff('day', nominal_date, CAST(timezone('UTC', landed_at) AS DATE)) AS INTEGER) AS days_late
FROM f
WHERE nominal_date IS NOT NULL
  AND date_diff('day', nominal_date, CAST(timezone('UTC', landed_at) AS DATE)) >= 20
