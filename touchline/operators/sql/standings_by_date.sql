-- Cumulative points, games and goal difference after each date a team played, with the position then.
WITH m AS (
  SELECT * FROM league_matches
  WHERE match_date IS NOT NULL AND home_team IS NOT NULL AND away_team IS NOT NULL
    AND final_score_home IS NOT NULL AND final_score_away IS NOT NULL
),
v AS (
  SELECT season, home_team AS team, match_date,
         CASE WHEN final_score_home > final_score_away THEN 3 WHEN final_score_home = final_score_away THEN 1 ELSE 0 END AS pts,
         final_score_home - final_score_away AS gd
  FROM m
  UNION ALL
  SELECT season, away_team, match_date,
         CASE WHEN final_score_away > final_score_home THEN 3 WHEN final_score_home = final_score_away THEN 1 ELSE 0 END,
         final_score_away - final_score_home
  FROM m
),
daily AS (SELECT season, team, match_date, SUM(pts) AS p, COUNT(*) AS n, SUM(gd) AS g FROM v GROUP BY season, team, match_date),
cum AS (
  SELECT season, team, match_date,
         CAST(SUM(p) OVER w AS BIGINT) AS points, CAST(SUM(n) OVER w AS BIGINT) AS played, CAST(SUM(g) OVER w AS BIGINT) AS goal_difference
  FROM daily WINDOW w AS (PARTITION BY season, team ORDER BY match_date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
),
latest AS (
  SELECT q.season, q.team, q.match_date, o.team AS other,
         arg_max(o.points, o.match_date) AS other_points
  FROM cum q JOIN cum o ON o.season = q.season AND o.match_date <= q.match_date
  GROUP BY q.season, q.team, q.match_date, o.team
)
SELECT c.season, c.team, c.match_date, c.points, c.played, c.goal_difference,
       1 + COUNT(a.other) FILTER (WHERE a.other <> c.team AND (a.other_points > c.points OR (a.other_points = c.points AND a.other < c.team))) AS position
FROM cum c JOIN latest a ON a.season = c.season AND a.team = c.team AND a.match_date = c.match_date
GROUP BY c.season, c.team, c.match_date, c.points, c.played, c.goal_difference
