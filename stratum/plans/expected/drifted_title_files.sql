-- Titles files whose header differs from the earliest-landed titles file's header.
WITH t AS (SELECT * FROM landed_files WHERE dataset = 'titles'),
     first AS (SELECT header FROM t ORDER BY landed_at, file_id LIMIT 1)
SELECT file_id, file_name, landed_at, header FROM t WHERE header <> (SELECT header FROM first)
