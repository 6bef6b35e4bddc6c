-- Dense rank of filled, leniently cast minutes over all titles, longest first.
WITH m AS (
  SELECT show_id,
         CASE WHEN regexp_full_match(coalesce(duration_minutes, '0'), '\s*[+-]?[0-9]+(\.[0-9]*)?\s*')
                THEN TRY_CAST(regexp_extract(coalesce(duration_minutes, '0'), '^\s*([+-]?[0-9]+)', 1) AS INTEGER)
              WHEN regexp_full_match(coalesce(duration_minutes, '0'), '\s*[+-]?\.[0-9]+\s*') THEN 0 END AS duration_minutes
  FROM titles)
SELECT show_id, duration_minutes,
       CAST(dense_rank() OVER (ORDER BY duration_minutes DESC NULLS LAST) AS INTEGER) AS duration_ranking
FROM m
