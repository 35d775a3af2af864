-- Each team's last five scored matches of a season as W/D/L, oldest first.
WITH m AS (
  SELECT * FROM league_matches
  WHERE match_date IS NOT NULL AND home_team IS NOT NULL AND away_team IS NOT NULL
    AND final_score_home IS NOT NULL AND final_score_away IS NOT NULL
),
v AS (
  SELECT season, home_team AS team, match_date, home_team, away_team, final_score_home, final_score_away,
         CASE WHEN final_score_home > final_score_away THEN 'W' WHEN final_score_home = final_score_away THEN 'D' ELSE 'L' END AS r
  FROM m
  UNION ALL
  SELECT season, away_team, match_date, home_team, away_team, final_score_home, final_score_away,
         CASE WHEN final_score_away > final_score_home THEN 'W' WHEN final_score_home = final_score_away THEN 'D' ELSE 'L' END
  FROM m
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY season, team
            ORDER BY match_date DESC, home_team DESC, away_team DESC, final_score_home DESC, final_score_away DESC) AS k
  FROM v
)
SELECT season, team,
       string_agg(r, '' ORDER BY match_date, home_team, away_team, final_score_home, final_score_away) AS form,
       CAST(SUM(CASE r WHEN 'W' THEN 3 WHEN 'D' THEN 1 ELSE 0 END) AS INTEGER) AS form_points,
       MAX(match_date) AS last_date
FROM ranked WHERE k <= 5 GROUP BY season, team
