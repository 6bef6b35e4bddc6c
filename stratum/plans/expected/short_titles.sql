-- Title text before its first colon.
SELECT show_id, title, split_part(title, ':', 1) AS Shorttitle FROM titles
