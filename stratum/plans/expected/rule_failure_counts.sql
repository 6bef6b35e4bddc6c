-- Rows checked and failed per gold table and rule.
WITH filled AS (
  SELECT * REPLACE (coalesce(duration_minutes, '0') AS duration_minutes,
                    coalesce(duration_seasons, '1') AS duration_seasons)
  FROM titles
), typed AS (
  SELECT * REPLACE (
    CASE WHEN regexp_full_match(duration_minutes, '\s*[+-]?[0-9]+(\.[0-9]*)?\s*')
           THEN TRY_CAST(regexp_extract(duration_minutes, '^\s*([+-]?[0-9]+)', 1) AS INTEGER)
         WHEN regexp_full_match(duration_minutes, '\s*[+-]?\.[0-9]+\s*') THEN 0 END AS duration_minutes,
    CASE WHEN regexp_full_match(duration_seasons, '\s*[+-]?[0-9]+(\.[0-9]*)?\s*')
           THEN TRY_CAST(regexp_extract(duration_seasons, '^\s*([+-]?[0-9]+)', 1) AS INTEGER)
         WHEN regexp_full_match(duration_seasons, '\s*[+-]?\.[0-9]+\s*') THEN 0 END AS duration_seasons)
  FROM filled
), silver AS (
  SELECT *,
         split_part(title, ':', 1) AS Shorttitle,
         CASE type WHEN 'Movie' THEN 1 WHEN 'TV Show' THEN 2 ELSE 0 END AS type_flag,
         CAST(dense_rank() OVER (ORDER BY duration_minutes DESC NULLS LAST) AS INTEGER) AS duration_ranking
  FROM typed
), flagged AS (
  SELECT *, 1 AS newflag FROM silver
)
SELECT 'gold_titles' AS target, 'rule1' AS rule_name, count(*) AS rows_checked, count(*) FILTER (WHERE newflag IS NULL) AS rows_failed FROM flagged
UNION ALL SELECT 'gold_titles', 'rule2', count(*), count(*) FILTER (WHERE show_id IS NULL) FROM flagged
UNION ALL SELECT 'gold_directors', 'rule1', count(*), count(*) FILTER (WHERE show_id IS NULL) FROM directors
UNION ALL SELECT 'gold_cast', 'rule1', count(*), count(*) FILTER (WHERE show_id IS NULL) FROM cast_members
UNION ALL SELECT 'gold_countries', 'rule1', count(*), count(*) FILTER (WHERE show_id IS NULL) FROM countries
UNION ALL SELECT 'gold_category', 'rule1', count(*), count(*) FILTER (WHERE show_id IS NULL) FROM categories
