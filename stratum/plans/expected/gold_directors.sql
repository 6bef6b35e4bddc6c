-- Gold directors: directors rows with a show id.
SELECT show_id, director, file_id FROM directors WHERE show_id IS NOT NULL
