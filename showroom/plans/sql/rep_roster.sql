-- Reps by email with their greatest display name, after an ALL entry.
WITH reps AS (
    SELECT sales_rep_email AS rep_id, max(sales_rep_name) AS rep_name
    FROM sales_results WHERE sales_rep_email IS NOT NULL GROUP BY sales_rep_email)
SELECT 'ALL' AS rep_id, 'ALL' AS rep_name, 0 AS sort_order
UNION ALL
SELECT rep_id, rep_name, CAST(row_number() OVER (ORDER BY rep_name COLLATE "C", rep_id COLLATE "C") AS INTEGER)
FROM reps
