-- Countries by gold row count with a dense rank, most first.
WITH c AS (SELECT country, count(*) AS total_count FROM countries WHERE show_id IS NOT NULL GROUP BY country)
SELECT country, total_count, CAST(dense_rank() OVER (ORDER BY total_count DESC) AS INTEGER) AS count_ranking FROM c
