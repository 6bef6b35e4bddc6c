-- Titles exactly as given.
SELECT * FROM titles
