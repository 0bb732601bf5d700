-- Judged-answer summary after merging the latest human evaluations.
WITH l AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY trace_id ORDER BY evaluated_at DESC NULLS LAST, rating DESC NULLS LAST,
               feedback COLLATE "C" DESC NULLS LAST, ground_truth COLLATE "C" DESC NULLS LAST,
               evaluator COLLATE "C" DESC NULLS LAST) AS i
        FROM (SELECT DISTINCT * FROM human_evaluations)) WHERE i = 1),
m AS (
    SELECT q.*, CASE WHEN l.trace_id IS NOT NULL THEN l.evaluator ELSE q.human_evaluation.evaluator END AS ev_evaluator,
           (l.trace_id IS NOT NULL OR q.human_evaluation IS NOT NULL) AS has_ev
    FROM quality_logs q LEFT JOIN l ON q.trace_id = l.trace_id)
SELECT CAST(count(*) AS BIGINT) AS total,
       CAST(count(*) FILTER (WHERE needs_review AND NOT has_ev) AS BIGINT) AS needs_review,
       CAST(count(*) - count(*) FILTER (WHERE needs_review AND NOT has_ev) AS BIGINT) AS ok,
       coalesce(CAST(round(avg(CAST(judge_scores.overall AS DECIMAL(30,10))), 2) AS DOUBLE), 0) AS avg_judge_score,
       CAST(count(*) FILTER (WHERE has_ev) AS BIGINT) AS evaluated,
       CAST(count(*) FILTER (WHERE NOT has_ev) AS BIGINT) AS unevaluated,
       list_sort(list(DISTINCT ev_evaluator) FILTER (WHERE ev_evaluator IS NOT NULL)) AS evaluators
FROM m
