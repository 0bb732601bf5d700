-- Store-by-day funnel per vehicle category over all sales rows.
SELECT s.sale_date AS activity_date, CAST(year(s.sale_date) AS INTEGER) AS year, s.region, s.store_name,
       st.latitude AS store_lat, st.longitude AS store_lon, s.vehicle_category,
       CAST(count(*) AS BIGINT) AS inquiries,
       CAST(floor(count(*) * 0.7) AS BIGINT) AS test_drives,
       CAST(floor(count(*) * 0.5) AS BIGINT) AS quotes_sent,
       CAST(count(*) FILTER (WHERE s.outcome = 'won') AS BIGINT) AS contracts,
       CAST(coalesce(sum(s.sale_price) FILTER (WHERE s.outcome = 'won'), 0) AS BIGINT) AS revenue
FROM sales_results s LEFT JOIN stores st ON s.store_name = st.store_name
GROUP BY s.sale_date, s.region, s.store_name, st.latitude, st.longitude, s.vehicle_category
