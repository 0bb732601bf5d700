-- Brute force: every customer against every priced unit in its budget band, first 20
-- by price desc then vehicle id; the 20 lowest vehicle ids when none fit.
WITH o AS (SELECT DISTINCT * FROM opportunities),
p AS (
    SELECT customer_id, coalesce(nullif(budget_min, 0), 0) AS lo, coalesce(nullif(budget_max, 0), 99999999) AS hi
    FROM (SELECT *, row_number() OVER (PARTITION BY customer_id
                 ORDER BY try_strptime(created_date, '%Y-%m-%d') DESC NULLS LAST, sf_opportunity_id COLLATE "C" DESC) AS i
          FROM o) WHERE i = 1),
fit AS (
    SELECT p.customer_id, v.vehicle_id, v.vehicle_key, v.vehicle_name, v.body_type, v.price,
           row_number() OVER (PARTITION BY p.customer_id ORDER BY v.price DESC, v.vehicle_id COLLATE "C") AS rank
    FROM p JOIN vehicle_inventory v ON v.price IS NOT NULL AND v.price BETWEEN p.lo AND p.hi),
low AS (SELECT *, row_number() OVER (ORDER BY vehicle_id COLLATE "C") AS rank FROM vehicle_inventory)
SELECT customer_id, CAST(rank AS INTEGER) AS rank, vehicle_id, vehicle_key, vehicle_name, body_type, price, false AS is_fallback
FROM fit WHERE rank <= 20
UNION ALL
SELECT p.customer_id, CAST(l.rank AS INTEGER), l.vehicle_id, l.vehicle_key, l.vehicle_name, l.body_type, l.price, true
FROM p JOIN low l ON l.rank <= 20
WHERE NOT EXISTS (SELECT 1 FROM fit f WHERE f.customer_id = p.customer_id)
