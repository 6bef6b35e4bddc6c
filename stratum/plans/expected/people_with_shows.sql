-- Everyone named as director or cast member, with the distinct shows of each role.
WITH credits AS (
  SELECT lower(trim(director, ' ')) AS person, show_id, 'd' AS role FROM directors WHERE show_id IS NOT NULL
  UNION SELECT lower(trim(cast_name, ' ')), show_id, 'c' FROM cast_members WHERE show_id IS NOT NULL
)
SELECT person,
       coalesce(list_sort(list(show_id) FILTER (role = 'd')), []) AS directed,
       coalesce(list_sort(list(show_id) FILTER (role = 'c')), []) AS appeared_in,
       count(DISTINCT show_id) AS shows
FROM credits WHERE person <> '' GROUP BY person
