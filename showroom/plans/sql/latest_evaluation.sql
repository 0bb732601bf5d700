-- Current evaluation per trace: latest time, then highest rating, greatest feedback, ground truth, evaluator.
SELECT trace_id, rating, feedback, ground_truth, evaluator, evaluated_at FROM (
    SELECT *, row_number() OVER (PARTITION BY trace_id ORDER BY evaluated_at DESC NULLS LAST, rating DESC NULLS LAST,
           feedback COLLATE "C" DESC NULLS LAST, ground_truth COLLATE "C" DESC NULLS LAST,
           evaluator COLLATE "C" DESC NULLS LAST) AS i
    FROM (SELECT DISTINCT * FROM human_evaluations)) WHERE i = 1
