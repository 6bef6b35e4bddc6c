-- Ids of gold lookup rows that no gold title has.
WITH ids AS (
  SELECT 'directors' AS dataset, show_id FROM directors
  UNION ALL SELECT 'cast', show_id FROM cast_members
  UNION ALL SELECT 'countries', show_id FROM countries
  UNION ALL SELECT 'category', show_id FROM categories
)
SELECT dataset, show_id, count(*) AS lookup_rows FROM ids
WHERE show_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM titles t WHERE t.show_id = ids.show_id)
GROUP BY dataset, show_id
