-- Gold category rows per listed_in text.
SELECT listed_in, count(*) AS total_count FROM categories WHERE show_id IS NOT NULL GROUP BY listed_in
