-- Inquiry-to-contract conversion per region over the store funnel.
WITH f AS (
    SELECT region, count(*) AS inquiries, floor(count(*) * 0.7) AS test_drives, floor(count(*) * 0.5) AS quotes_sent,
           count(*) FILTER (WHERE outcome = 'won') AS contracts
    FROM sales_results GROUP BY sale_date, region, store_name, vehicle_category),
r AS (
    SELECT region, CAST(sum(inquiries) AS BIGINT) AS inquiries, CAST(sum(test_drives) AS BIGINT) AS test_drives,
           CAST(sum(quotes_sent) AS BIGINT) AS quotes_sent, CAST(sum(contracts) AS BIGINT) AS contracts
    FROM f GROUP BY region),
c AS (SELECT *, CAST((20000 * CAST(contracts AS HUGEINT) + inquiries) // (2 * inquiries) AS DOUBLE) / 100 AS conversion_pct FROM r)
SELECT *, conversion_pct = max(conversion_pct) OVER () AS is_best FROM c
