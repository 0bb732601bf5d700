-- Judge-score tier of each quality log.
SELECT id, judge_scores.overall AS overall,
       CASE WHEN judge_scores.overall IS NULL THEN NULL WHEN judge_scores.overall >= 4 THEN 'good'
            WHEN judge_scores.overall >= 3 THEN 'fair' ELSE 'poor' END AS judge_tier
FROM quality_logs
