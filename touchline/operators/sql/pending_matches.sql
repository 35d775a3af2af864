-- Dated matches before 2024-04-10 without a full-time score.
SELECT season, match_date, home_team, away_team, CAST(DATE '2024-04-10' - match_date AS INTEGER) AS days_overdue
FROM league_matches
WHERE match_date IS NOT NULL AND match_date < DATE '2024-04-10'
  AND (final_score_home IS NULL OR final_score_away IS NULL)
