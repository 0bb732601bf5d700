-- SUV units within the budget of opportunity OPP-00-0000001, dearest first.
WITH c AS (
    SELECT coalesce(nullif(budget_max, 0), nullif(budget, 0), 0) AS budget
    FROM (SELECT DISTINCT * FROM opportunities) WHERE sf_opportunity_id = 'OPP-00-0000001' LIMIT 1)
SELECT CAST(row_number() OVER (ORDER BY v.price DESC, v.vehicle_id COLLATE "C") AS INTEGER) AS rank,
       v.vehicle_id, v.vehicle_key, v.vehicle_name, v.price
FROM vehicle_inventory v, c
WHERE c.budget > 0 AND v.body_type = 'SUV' AND v.price IS NOT NULL AND v.price <= c.budget
