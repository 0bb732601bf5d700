-- Units and models per body type priced at most 2,000,000 yen.
SELECT body_type, CAST(count(*) FILTER (WHERE price IS NOT NULL AND price <= 2000000) AS BIGINT) AS units,
       CAST(count(DISTINCT vehicle_key) FILTER (WHERE price IS NOT NULL AND price <= 2000000) AS BIGINT) AS models
FROM vehicle_inventory GROUP BY body_type
