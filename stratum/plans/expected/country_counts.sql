-- Gold countries rows per country text.
SELECT country, count(*) AS total_count FROM countries WHERE show_id IS NOT NULL GROUP BY country
