-- Titles rows per delivered file.
SELECT file_id, count(*) AS total_count FROM titles GROUP BY file_id
