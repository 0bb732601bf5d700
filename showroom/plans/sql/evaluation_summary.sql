-- Count, mean rating, distribution and ground-truth coverage of current evaluations.
WITH l AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY trace_id ORDER BY evaluated_at DESC NULLS LAST, rating DESC NULLS LAST,
               feedback COLLATE "C" DESC NULLS LAST, ground_truth COLLATE "C" DESC NULLS LAST,
               evaluator COLLATE "C" DESC NULLS LAST) AS i
        FROM (SELECT DISTINCT * FROM human_evaluations)) WHERE i = 1)
SELECT CAST(count(*) AS BIGINT) AS evaluations, coalesce(avg(rating), 0)::DOUBLE AS avg_rating,
       CAST(count(*) FILTER (WHERE rating = 5) AS BIGINT) AS r5, CAST(count(*) FILTER (WHERE rating = 4) AS BIGINT) AS r4,
       CAST(count(*) FILTER (WHERE rating = 3) AS BIGINT) AS r3, CAST(count(*) FILTER (WHERE rating = 2) AS BIGINT) AS r2,
       CAST(count(*) FILTER (WHERE rating = 1) AS BIGINT) AS r1,
       CAST(count(*) FILTER (WHERE ground_truth IS NOT NULL AND ground_truth <> '') AS BIGINT) AS with_ground_truth
FROM l
