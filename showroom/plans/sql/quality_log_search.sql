-- First page (50) of all judged answers, newest first, with merged evaluators.
WITH l AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY trace_id ORDER BY evaluated_at DESC NULLS LAST, rating DESC NULLS LAST,
               feedback COLLATE "C" DESC NULLS LAST, ground_truth COLLATE "C" DESC NULLS LAST,
               evaluator COLLATE "C" DESC NULLS LAST) AS i
        FROM (SELECT DISTINCT * FROM human_evaluations)) WHERE i = 1),
m AS (
    SELECT q.id, q.trace_id, q.timestamp, q.trace_type, q.judge_scores.overall AS overall,
           CASE WHEN l.trace_id IS NOT NULL THEN l.evaluator ELSE q.human_evaluation.evaluator END AS evaluator
    FROM quality_logs q LEFT JOIN l ON q.trace_id = l.trace_id),
p AS (SELECT *, row_number() OVER (ORDER BY timestamp DESC NULLS LAST, id COLLATE "C") AS position, count(*) OVER () AS filtered_total FROM m)
SELECT id, trace_id, timestamp, trace_type, overall, evaluator, CAST(position AS INTEGER) AS position,
       CAST(filtered_total AS BIGINT) AS filtered_total
FROM p WHERE position <= 50
