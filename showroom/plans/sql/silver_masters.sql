-- Row counts of the two published masters.
SELECT 'sv_vehicle_inventory' AS "table", CAST(count(*) AS BIGINT) AS row_count FROM vehicle_inventory
UNION ALL
SELECT 'sv_stores', CAST(count(*) AS BIGINT) FROM stores
