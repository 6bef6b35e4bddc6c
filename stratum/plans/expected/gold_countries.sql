-- Gold countries: countries rows with a show id.
SELECT show_id, country, file_id FROM countries WHERE show_id IS NOT NULL
