-- Lookup rows without a show id, by dataset.
SELECT 'directors' AS dataset, director AS value, file_id FROM directors WHERE show_id IS NULL
UNION ALL SELECT 'cast', cast_name, file_id FROM cast_members WHERE show_id IS NULL
UNION ALL SELECT 'countries', country, file_id FROM countries WHERE show_id IS NULL
UNION ALL SELECT 'category', listed_in, file_id FROM categories WHERE show_id IS NULL
