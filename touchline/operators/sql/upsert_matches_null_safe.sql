-- The match table after merging the newest LEAGUE batch with keys compared NULL-safely.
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
),
newest AS (
  SELECT id_file FROM (SELECT id_file, MAX(timestamp_inserted) AS ts FROM lake_docs WHERE model = 'LEAGUE' GROUP BY id_file)
  ORDER BY ts DESC, id_file DESC LIMIT 1
),
batch AS (SELECT * FROM league_checked WHERE id_file IN (SELECT id_file FROM newest)),
ok_rows AS (SELECT * FROM batch WHERE is_obj AND len(failing) = 0),
bad AS (
  SELECT (SELECT COUNT(*) FROM batch WHERE NOT is_obj OR len(failing) > 0) > 0
      OR (SELECT COUNT(*) FROM (SELECT 1 FROM ok_rows WHERE TRUE
                                GROUP BY season, match_date, home_team, away_team HAVING COUNT(*) > 1) d) > 0 AS is_bad
),
parsed AS (
  SELECT season, match_date, home_team, away_team, h1, h2, f1, f2 FROM ok_rows WHERE NOT (SELECT is_bad FROM bad)
),
merged AS (
  SELECT s.season, s.match_date, s.home_team, s.away_team,
         coalesce(p.h1, s.half_score_home) AS half_score_home, coalesce(p.h2, s.half_score_away) AS half_score_away,
         coalesce(p.f1, s.final_score_home) AS final_score_home, coalesce(p.f2, s.final_score_away) AS final_score_away
  FROM league_matches s LEFT JOIN parsed p ON s.season IS NOT DISTINCT FROM p.season AND s.match_date IS NOT DISTINCT FROM p.match_date AND s.home_team IS NOT DISTINCT FROM p.home_team AND s.away_team IS NOT DISTINCT FROM p.away_team
  UNION ALL
  SELECT p.season, p.match_date, p.home_team, p.away_team, p.h1, p.h2, p.f1, p.f2
  FROM parsed p WHERE NOT EXISTS (SELECT 1 FROM league_matches s WHERE s.season IS NOT DISTINCT FROM p.season AND s.match_date IS NOT DISTINCT FROM p.match_date AND s.home_team IS NOT DISTINCT FROM p.home_team AND s.away_team IS NOT DISTINCT FROM p.away_team)
)
SELECT *, CASE WHEN final_score_home > final_score_away THEN 'HOME'
               WHEN final_score_home = final_score_away THEN 'DRAW'
               WHEN final_score_home < final_score_away THEN 'AWAY' END AS winner
FROM merged
