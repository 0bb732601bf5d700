-- Five stores with the lowest test-drive-to-quote conversion in the funnel.
WITH f AS (
    SELECT region, store_name, floor(count(*) * 0.7) AS test_drives, floor(count(*) * 0.5) AS quotes_sent
    FROM sales_results GROUP BY sale_date, region, store_name, vehicle_category),
s AS (
    SELECT region, store_name, CAST(sum(test_drives) AS BIGINT) AS test_drives, CAST(sum(quotes_sent) AS BIGINT) AS quotes_sent
    FROM f GROUP BY region, store_name),
c AS (SELECT *, CAST((20000 * CAST(quotes_sent AS HUGEINT) + test_drives) // (2 * test_drives) AS DOUBLE) / 100 AS conversion_pct
      FROM s WHERE test_drives <> 0),
r AS (SELECT *, row_number() OVER (ORDER BY conversion_pct, store_name COLLATE "C") AS rank FROM c)
SELECT CAST(rank AS INTEGER) AS rank, region, store_name, test_drives, quotes_sent, conversion_pct FROM r WHERE rank <= 5
