-- Gold cast rows per show id text.
SELECT show_id, count(*) AS cast_rows FROM cast_members WHERE show_id IS NOT NULL GROUP BY show_id
