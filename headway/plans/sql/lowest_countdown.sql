-- Lowest countdown per line, vehicle and station, placeholder and null vehicles left out.
SELECT line_id, vehicle_id, naptan_id, min(time_to_station) AS lowest_tts
FROM bronze_arrivals
WHERE vehicle_id IS NOT NULL AND vehicle_id <> '000'
GROUP BY 1, 2, 3
