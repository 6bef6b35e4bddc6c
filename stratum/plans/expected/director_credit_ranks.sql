-- Directors by gold row count with a dense rank, most first.
WITH c AS (SELECT director, count(*) AS credits FROM directors WHERE show_id IS NOT NULL GROUP BY director)
SELECT director, credits, CAST(dense_rank() OVER (ORDER BY credits DESC) AS INTEGER) AS credit_ranking FROM c
