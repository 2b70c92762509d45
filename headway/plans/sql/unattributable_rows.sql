-- Bronze rows whose vehicle is the placeholder '000', whatever their type.
SELECT * FROM bronze_arrivals WHERE vehicle_id = '000'
