-- Titles rows per type value.
SELECT type, count(*) AS total_count FROM titles GROUP BY type
