-- Category and price-band mix of deals lost as 'bought_elsewhere' before 2026-04-20.
WITH band AS (
    SELECT vehicle_key, CAST(floor(avg(price) / 1000000) * 1000000 AS BIGINT) AS price_band
    FROM vehicle_inventory WHERE price IS NOT NULL GROUP BY vehicle_key),
lost AS (
    SELECT s.vehicle_category, b.price_band FROM sales_results s LEFT JOIN band b ON s.vehicle_key = b.vehicle_key
    WHERE s.outcome = 'lost' AND s.loss_reason = 'bought_elsewhere' AND s.sale_date < DATE '2026-04-20'),
mix AS (SELECT vehicle_category, price_band, count(*) AS deals FROM lost GROUP BY ALL)
SELECT vehicle_category, price_band, CAST(deals AS BIGINT) AS deals,
       CAST((2000 * CAST(deals AS HUGEINT) + sum(deals) OVER ()) // (2 * sum(deals) OVER ()) AS DOUBLE) / 10 AS share_pct
FROM mix
