-- Typed match rows of every LEAGUE document that parses.
WITH d AS (
  SELECT id_file, document, json_type(try_cast(document AS JSON)) = 'OBJECT' AS is_obj
  FROM lake_docs WHERE model = 'LEAGUE'
),
f AS (
  SELECT id_file, is_obj,
         CASE WHEN is_obj THEN json_extract_string(document, '$."season"') END AS season,
         CASE WHEN is_obj THEN json_extract_string(document, '$."Date"') END AS date_text,
         CASE WHEN is_obj THEN json_extract_string(document, '$."Team 1"') END AS t1,
         CASE WHEN is_obj THEN json_extract_string(document, '$."Team 2"') END AS t2,
         CASE WHEN is_obj THEN json_extract_string(document, '$."HT"') END AS ht,
         CASE WHEN is_obj THEN json_extract_string(document, '$."FT"') END AS ft
  FROM d
),
p AS (
  SELECT *,
         nullif(regexp_extract(date_text, '(?s)\([\pL\pN_]+\)\s(.*)\s', 1), '') AS date_part,
         TRY_CAST(split_part(ht, '-', 1) AS INTEGER) AS h1, TRY_CAST(split_part(ht, '-', 2) AS INTEGER) AS h2,
         TRY_CAST(split_part(ft, '-', 1) AS INTEGER) AS f1, TRY_CAST(split_part(ft, '-', 2) AS INTEGER) AS f2
  FROM f
),
q AS (
  SELECT *,
         CAST(coalesce(try_strptime(trim(regexp_replace(date_part, '\s+', ' ', 'g')), '%d %b %Y'),
                       try_strptime(trim(regexp_replace(date_part, '\s+', ' ', 'g')), '%d %B %Y')) AS DATE) AS match_date
  FROM p
)
SELECT id_file, season, match_date,
       nullif(trim(regexp_extract(t1, '([\pL\pN_\s]+)\s\(\d*\)', 1), ' '), '') AS home_team,
       nullif(trim(regexp_extract(t2, '([\pL\pN_\s]+)\s\(\d*\)', 1), ' '), '') AS away_team,
       h1 AS half_score_home, h2 AS half_score_away, f1 AS final_score_home, f2 AS final_score_away
FROM q
WHERE is_obj AND season IS NOT NULL
  AND NOT (date_part IS NOT NULL AND match_date IS NULL)
  AND NOT (ht IS NOT NULL AND (h1 IS NULL OR h2 IS NULL))
  AND NOT (ft IS NOT NULL AND (f1 IS NULL OR f2 IS NULL))
