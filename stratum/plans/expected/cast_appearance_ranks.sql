-- Cast names by gold row count with a dense rank, most first.
WITH c AS (SELECT cast_name, count(*) AS appearances FROM cast_members WHERE show_id IS NOT NULL GROUP BY cast_name)
SELECT cast_name, appearances, CAST(dense_rank() OVER (ORDER BY appearances DESC) AS INTEGER) AS appearance_ranking FROM c
