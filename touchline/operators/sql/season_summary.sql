-- Per season: rows, scored rows, teams, goals, outcome shares, date range.
WITH m AS (
  SELECT *, final_score_home IS NOT NULL AND final_score_away IS NOT NULL AS scored,
         CASE WHEN final_score_home > final_score_away THEN 'HOME'
              WHEN final_score_home = final_score_away THEN 'DRAW'
              WHEN final_score_home < final_score_away THEN 'AWAY' END AS winner
  FROM league_matches
),
teams AS (
  SELECT season, COUNT(DISTINCT team) AS n_teams
  FROM (SELECT season, home_team AS team FROM league_matches UNION ALL SELECT season, away_team FROM league_matches) t
  GROUP BY 1
),
agg AS (
  SELECT season, COUNT(*) AS n_rows, COUNT(*) FILTER (WHERE scored) AS n_scored,
         COALESCE(SUM(final_score_home + final_score_away) FILTER (WHERE scored), 0) AS goals,
         COUNT(*) FILTER (WHERE winner = 'HOME') AS h, COUNT(*) FILTER (WHERE winner = 'DRAW') AS d,
         COUNT(*) FILTER (WHERE winner = 'AWAY') AS a, MIN(match_date) AS first_date, MAX(match_date) AS last_date
  FROM m GROUP BY 1
)
SELECT agg.season, n_rows, n_scored, n_teams, CAST(goals AS BIGINT) AS goals,
       CASE WHEN n_scored > 0 THEN goals / n_scored END AS goals_per_match,
       CASE WHEN n_scored > 0 THEN h / n_scored END AS home_share,
       CASE WHEN n_scored > 0 THEN d / n_scored END AS draw_share,
       CASE WHEN n_scored > 0 THEN a / n_scored END AS away_share,
       first_date, last_date
FROM agg JOIN teams ON agg.season IS NOT DISTINCT FROM teams.season
