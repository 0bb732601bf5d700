-- Typed customers: distinct rows, numeric casts, ISO dates (bad dates null).
SELECT sf_opportunity_id, customer_id, sales_rep_id, sales_rep_name, sales_rep_email, contact_name,
       CAST(age AS INTEGER) AS age, gender, occupation, family_detail, CAST(family_size AS INTEGER) AS family_size,
       prefecture, city, current_vehicle, CAST(current_mileage AS INTEGER) AS current_mileage,
       budget, budget_min, budget_max, preferences, stage, lead_source, persona_type,
       CAST(try_strptime(visit_scheduled_date, '%Y-%m-%d') AS DATE) AS visit_scheduled_date,
       CAST(try_strptime(created_date, '%Y-%m-%d') AS DATE) AS created_date,
       CAST(try_strptime(last_activity_date, '%Y-%m-%d') AS DATE) AS last_activity_date,
       CAST(try_strptime(close_date, '%Y-%m-%d') AS DATE) AS close_date,
       loss_reason
FROM (SELECT DISTINCT * FROM opportunities)
