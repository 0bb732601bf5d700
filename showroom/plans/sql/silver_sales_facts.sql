-- Sales rows with the store master's location.
SELECT s.*, st.latitude AS store_lat, st.longitude AS store_lon
FROM sales_results s LEFT JOIN stores st ON s.store_name = st.store_name
