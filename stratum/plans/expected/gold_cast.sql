-- Gold cast: cast_members rows with a show id.
SELECT show_id, cast_name, file_id FROM cast_members WHERE show_id IS NOT NULL
