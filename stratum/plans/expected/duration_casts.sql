-- Raw duration texts beside their lenient 32-bit integer casts.
SELECT show_id,
       duration_minutes AS duration_minutes_text,
       CASE WHEN regexp_full_match(duration_minutes, '\s*[+-]?[0-9]+(\.[0-9]*)?\s*')
              THEN TRY_CAST(regexp_extract(duration_minutes, '^\s*([+-]?[0-9]+)', 1) AS INTEGER)
            WHEN regexp_full_match(duration_minutes, '\s*[+-]?\.[0-9]+\s*') THEN 0 END AS duration_minutes,
       duration_seasons AS duration_seasons_text,
       CASE WHEN regexp_full_match(duration_seasons, '\s*[+-]?[0-9]+(\.[0-9]*)?\s*')
              THEN TRY_CAST(regexp_extract(duration_seasons, '^\s*([+-]?[0-9]+)', 1) AS INTEGER)
            WHEN regexp_full_match(duration_seasons, '\s*[+-]?\.[0-9]+\s*') THEN 0 END AS duration_seasons
FROM titles
