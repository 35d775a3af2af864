-- Keys carried by more than one parsed document of one batch.
WITH league_docs AS (
  SELECT id_file, model, document, timestamp_inserted, json_type(try_cast(document AS JSON)) = 'OBJECT' AS is_obj
  FROM lake_docs WHERE model = 'LEAGUE'
),
league_fields AS (
  SELECT *,
         CASE WHEN is_obj THEN json_extract_string(document, '$."season"') END AS season,
         CASE WHEN is_obj THEN json_extract_string(document, '$."Date"') END AS date_text,
         CASE WHEN is_obj THEN json_extract_string(document, '$."Team 1"') END AS t1,
         CASE WHEN is_obj THEN json_extract_string(document, '$."Team 2"') END AS t2,
         CASE WHEN is_obj THEN json_extract_string(document, '$."HT"') END AS ht,
         CASE WHEN is_obj THEN json_extract_string(document, '$."FT"') END AS ft
  FROM league_docs
),
league_parts AS (
  SELECT *,
         nullif(regexp_extract(date_text, '(?s)\([\pL\pN_]+\)\s(.*)\s', 1), '') AS date_part,
         TRY_CAST(split_part(ht, '-', 1) AS INTEGER) AS h1, TRY_CAST(split_part(ht, '-', 2) AS INTEGER) AS h2,
         TRY_CAST(split_part(ft, '-', 1) AS INTEGER) AS f1, TRY_CAST(split_part(ft, '-', 2) AS INTEGER) AS f2
  FROM league_fields
),
league_parsed AS (
  SELECT *,
         CAST(coalesce(try_strptime(trim(regexp_replace(date_part, '\s+', ' ', 'g')), '%d %b %Y'),
                       try_strptime(trim(regexp_replace(date_part, '\s+', ' ', 'g')), '%d %B %Y')) AS DATE) AS match_date,
         nullif(trim(regexp_extract(t1, '([\pL\pN_\s]+)\s\(\d*\)', 1), ' '), '') AS home_team,
         nullif(trim(regexp_extract(t2, '([\pL\pN_\s]+)\s\(\d*\)', 1), ' '), '') AS away_team
  FROM league_parts
),
league_checked AS (
  SELECT *, list_filter([
           CASE WHEN season IS NULL THEN 'season' END,
           CASE WHEN date_part IS NOT NULL AND match_date IS NULL THEN 'Date' END,
           CASE WHEN ht IS NOT NULL AND (h1 IS NULL OR h2 IS NULL) THEN 'HT' END,
           CASE WHEN ft IS NOT NULL AND (f1 IS NULL OR f2 IS NULL) THEN 'FT' END], lambda x: x IS NOT NULL) AS failing
  FROM league_parsed
),
terms_docs AS (
  SELECT id_file, model, document, timestamp_inserted, json_type(try_cast(document AS JSON)) = 'OBJECT' AS is_obj
  FROM lake_docs WHERE model = 'INVEST'
),
terms_checked AS (
  SELECT *, list_filter([
           CASE WHEN inv IS NOT NULL AND TRY_CAST(trim(replace(replace(inv, '$', ''), ',', '')) AS DECIMAL(18, 2)) IS NULL THEN 'Investment required' END,
           CASE WHEN prof IS NOT NULL AND TRY_CAST(trim(replace(replace(prof, '$', ''), ',', '')) AS DECIMAL(18, 2)) IS NULL THEN 'Profit per goal' END],
           lambda x: x IS NOT NULL) AS failing,
         trim(team_text, ' ') AS team
  FROM (
    SELECT *, CASE WHEN is_obj THEN json_extract_string(document, '$."Team"') END AS team_text,
              CASE WHEN is_obj THEN json_extract_string(document, '$."Investment required"') END AS inv,
              CASE WHEN is_obj THEN json_extract_string(document, '$."Profit per goal"') END AS prof
    FROM terms_docs
  ) t
)
SELECT id_file, 'LEAGUE' AS model, [season, CAST(match_date AS VARCHAR), home_team, away_team] AS key, COUNT(*) AS n_docs
FROM league_checked
WHERE is_obj AND len(failing) = 0 AND season IS NOT NULL AND match_date IS NOT NULL AND home_team IS NOT NULL AND away_team IS NOT NULL
GROUP BY id_file, season, match_date, home_team, away_team HAVING COUNT(*) > 1
UNION ALL
SELECT id_file, 'INVEST', [team], COUNT(*)
FROM terms_checked WHERE is_obj AND len(failing) = 0 AND team IS NOT NULL
GROUP BY id_file, team HAVING COUNT(*) > 1
