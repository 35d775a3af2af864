-- Scoreline counts per season and their share of the season's scored rows.
SELECT season, final_score_home, final_score_away, COUNT(*) AS n_matches,
       COUNT(*) / SUM(COUNT(*)) OVER (PARTITION BY season) AS share
FROM league_matches
WHERE final_score_home IS NOT NULL AND final_score_away IS NOT NULL
GROUP BY 1, 2, 3
