-- Arrival records of saved responses that carry every required key and a polled line.
WITH e AS (
    SELECT response_id, fetched_at, unnest(json_extract(body, '$[*]')) AS r
    FROM api_responses
    WHERE feed = 'arrivals'
),
k AS (
    SELECT *, CASE WHEN json_type(r) = 'OBJECT' THEN json_keys(r) ELSE [] END AS keys FROM e
)
SELECT 1::INTEGER AS schema_version, 'arrival' AS event_type,
       try_cast(json_extract_string(r, '$.timestamp') AS TIMESTAMPTZ) AS event_ts,
       fetched_at AS ingested_at,
       json_extract_string(r, '$.lineId') AS line_id,
       try_cast(json_extract_string(r, '$.timeToStation') AS INTEGER) AS time_to_station,
       json_extract_string(r, '$.id') AS id,
       json_extract_string(r, '$.vehicleId') AS vehicle_id,
       json_extract_string(r, '$.naptanId') AS naptan_id,
       json_extract_string(r, '$.stationName') AS station_name,
       json_extract_string(r, '$.lineName') AS line_name,
       json_extract_string(r, '$.platformName') AS platform_name,
       json_extract_string(r, '$.currentLocation') AS current_location,
       json_extract_string(r, '$.towards') AS towards,
       json_extract_string(r, '$.expectedArrival') AS expected_arrival,
       json_extract_string(r, '$.timeToLive') AS time_to_live,
       json_extract_string(r, '$.modeName') AS mode_name,
       json_extract_string(r, '$.direction') AS direction,
       json_extract_string(r, '$.destinationName') AS destination_name,
       json_extract_string(r, '$.destinationNaptanId') AS destination_naptan_id
FROM k
WHERE list_has_all(keys, ['timestamp', 'lineId', 'timeToStation', 'id', 'vehicleId', 'naptanId',
                          'stationName', 'lineName', 'platformName', 'currentLocation',
                          'expectedArrival', 'timeToLive', 'modeName'])
  AND json_extract_string(r, '$.lineId') IN (SELECT line_id FROM line_catalog WHERE mode = 'metro')
