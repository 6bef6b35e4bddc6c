-- Type code per title: exact 'Movie' 1, exact 'TV Show' 2, else 0.
SELECT show_id, type, CASE type WHEN 'Movie' THEN 1 WHEN 'TV Show' THEN 2 ELSE 0 END AS type_flag
FROM titles
