-- Meetings of every pair of teams in a season, over both venues.
WITH p AS (
  SELECT season, least(home_team, away_team) AS team_a, greatest(home_team, away_team) AS team_b,
         CASE WHEN home_team < away_team THEN final_score_home ELSE final_score_away END AS ga,
         CASE WHEN home_team < away_team THEN final_score_away ELSE final_score_home END AS gb
  FROM league_matches
  WHERE home_team IS NOT NULL AND away_team IS NOT NULL AND home_team <> away_team
    AND final_score_home IS NOT NULL AND final_score_away IS NOT NULL
)
SELECT season, team_a, team_b, COUNT(*) AS played,
       COUNT(*) FILTER (WHERE ga > gb) AS wins_a, COUNT(*) FILTER (WHERE ga < gb) AS wins_b,
       COUNT(*) FILTER (WHERE ga = gb) AS draws, CAST(SUM(ga) AS BIGINT) AS goals_a, CAST(SUM(gb) AS BIGINT) AS goals_b
FROM p GROUP BY 1, 2, 3
