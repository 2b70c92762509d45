-- Per source id: rows and distinct stations, event times and vehicles.
SELECT id, count(*)::BIGINT AS n_rows, count(DISTINCT naptan_id)::BIGINT AS n_stations,
       count(DISTINCT event_ts)::BIGINT AS n_event_times, count(DISTINCT vehicle_id)::BIGINT AS n_vehicles
FROM bronze_arrivals WHERE id IS NOT NULL GROUP BY id
