-- Gold category: categories rows with a show id.
SELECT show_id, listed_in, file_id FROM categories WHERE show_id IS NOT NULL
