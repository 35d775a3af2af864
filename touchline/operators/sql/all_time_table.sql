-- Every team's record over all seasons.
WITH positions AS (
WITH m AS (
  SELECT *, CASE WHEN final_score_home > final_score_away THEN 'HOME'
                 WHEN final_score_home = final_score_away THEN 'DRAW'
                 WHEN final_score_home < final_score_away THEN 'AWAY' END AS winner
  FROM league_matches
),
v AS (
  SELECT season, home_team AS team, 'h' AS side, final_score_home AS gf, final_score_away AS ga,
         CASE winner WHEN 'HOME' THEN 3 WHEN 'DRAW' THEN 1 ELSE 0 END AS pts,
         CASE winner WHEN 'HOME' THEN 1 ELSE 0 END AS w, CASE winner WHEN 'DRAW' THEN 1 ELSE 0 END AS d,
         CASE winner WHEN 'AWAY' THEN 1 ELSE 0 END AS l, match_date
  FROM m WHERE home_team IS NOT NULL
  UNION ALL
  SELECT season, away_team, 'a', final_score_away, final_score_home,
         CASE winner WHEN 'AWAY' THEN 3 WHEN 'DRAW' THEN 1 ELSE 0 END,
         CASE winner WHEN 'AWAY' THEN 1 ELSE 0 END, CASE winner WHEN 'DRAW' THEN 1 ELSE 0 END,
         CASE winner WHEN 'HOME' THEN 1 ELSE 0 END, match_date
  FROM m WHERE away_team IS NOT NULL
),
t AS (
  SELECT season, team, SUM(pts) AS pts, COUNT(match_date) AS g,
         SUM(ga) FILTER (WHERE side = 'h') + SUM(ga) FILTER (WHERE side = 'a') AS ga,
         SUM(d) AS d, SUM(w) AS w, SUM(l) AS l,
         SUM(gf) FILTER (WHERE side = 'h') + SUM(gf) FILTER (WHERE side = 'a') AS gf
  FROM v GROUP BY season, team
  HAVING COUNT(*) FILTER (WHERE side = 'h') > 0 AND COUNT(*) FILTER (WHERE side = 'a') > 0
)
SELECT season, team,
       CAST(pts AS INTEGER) AS total_points, CAST(g AS INTEGER) AS games_played,
       CAST(ga AS INTEGER) AS goals_against, CAST(d AS INTEGER) AS draws,
       CAST(w AS INTEGER) AS wins, CAST(l AS INTEGER) AS losses,
       CAST(gf AS INTEGER) AS goals_favor,
       CASE WHEN g > 0 THEN CAST(((20000 * w + g) // (2 * g)) * 0.01 AS DECIMAL(18, 2)) END AS win_ratio,
       CAST(row_number() OVER (PARTITION BY season ORDER BY pts DESC, team ASC) AS BIGINT) AS season_rank
FROM t
)
SELECT team, COUNT(*) AS seasons,
       CAST(SUM(total_points) AS BIGINT) AS total_points, CAST(SUM(games_played) AS BIGINT) AS games_played,
       CAST(SUM(wins) AS BIGINT) AS wins, CAST(SUM(draws) AS BIGINT) AS draws, CAST(SUM(losses) AS BIGINT) AS losses,
       CAST(SUM(goals_favor) AS BIGINT) AS goals_favor, CAST(SUM(goals_against) AS BIGINT) AS goals_against,
       COUNT(*) FILTER (WHERE season_rank = 1) AS titles, MIN(season_rank) AS best_rank
FROM positions GROUP BY team
