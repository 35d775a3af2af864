-- Duplicate natural keys and NULL seasons in the curated tables.
SELECT 'league_matches' AS table_name, 'duplicate_key' AS kind,
       [season, CAST(match_date AS VARCHAR), home_team, away_team] AS key, COUNT(*) AS n_rows
FROM league_matches
WHERE season IS NOT NULL AND match_date IS NOT NULL AND home_team IS NOT NULL AND away_team IS NOT NULL
GROUP BY season, match_date, home_team, away_team HAVING COUNT(*) > 1
UNION ALL
SELECT 'sponsor_terms', 'duplicate_key', [team], COUNT(*)
FROM sponsor_terms WHERE team IS NOT NULL GROUP BY team HAVING COUNT(*) > 1
UNION ALL
SELECT 'league_matches', 'null_required', CAST([] AS VARCHAR[]), COUNT(*)
FROM league_matches WHERE season IS NULL HAVING COUNT(*) > 0
