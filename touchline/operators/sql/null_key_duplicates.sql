-- Rows with a NULL key part stored more than once.
SELECT season, match_date, home_team, away_team, half_score_home, half_score_away,
       final_score_home, final_score_away, COUNT(*) AS n_copies
FROM league_matches
WHERE season IS NULL OR match_date IS NULL OR home_team IS NULL OR away_team IS NULL
GROUP BY ALL
HAVING COUNT(*) > 1
