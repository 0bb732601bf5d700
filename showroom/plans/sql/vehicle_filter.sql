-- With no body type and no price bounds every unit qualifies.
SELECT vehicle_id, vehicle_key, vehicle_name, body_type, price, fuel_type FROM vehicle_inventory
