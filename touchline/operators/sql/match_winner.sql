-- Every stored match with its outcome from the full-time score.
SELECT *,
       CASE WHEN final_score_home > final_score_away THEN 'HOME'
            WHEN final_score_home = final_score_away THEN 'DRAW'
            WHEN final_score_home < final_score_away THEN 'AWAY' END AS winner
FROM league_matches
