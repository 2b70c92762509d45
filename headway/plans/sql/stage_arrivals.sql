-- The raw landing table typed by key, with a fingerprint of the canonical JSON object.
SELECT
    try_cast(json_extract_string(raw, '$.schema_version') AS INTEGER) AS schema_version,
    json_extract_string(raw, '$.event_type') AS event_type,
    try_cast(json_extract_string(raw, '$.event_ts') AS TIMESTAMPTZ) AS event_ts,
    try_cast(json_extract_string(raw, '$.ingested_at') AS TIMESTAMPTZ) AS ingested_at,
    json_extract_string(raw, '$.line_id') AS line_id,
    try_cast(json_extract_string(raw, '$.time_to_station') AS INTEGER) AS time_to_station,
    json_extract_string(raw, '$.id') AS prediction_id,
    json_extract_string(raw, '$.vehicle_id') AS vehicle_id,
    json_extract_string(raw, '$.naptan_id') AS naptan_id,
    json_extract_string(raw, '$.station_name') AS station_name,
    json_extract_string(raw, '$.line_name') AS line_name,
    json_extract_string(raw, '$.platform_name') AS platform_name,
    json_extract_string(raw, '$.current_location') AS current_location,
    json_extract_string(raw, '$.towards') AS towards,
    try_cast(json_extract_string(raw, '$.expected_arrival') AS TIMESTAMPTZ) AS expected_arrival,
    try_cast(json_extract_string(raw, '$.time_to_live') AS TIMESTAMPTZ) AS time_to_live,
    json_extract_string(raw, '$.mode_name') AS mode_name,
    json_extract_string(raw, '$.direction') AS direction,
    json_extract_string(raw, '$.destination_name') AS destination_name,
    json_extract_string(raw, '$.destination_naptan_id') AS destination_naptan_id,
    loaded_at,
    md5('{' || array_to_string(list_transform(list_sort(json_keys(raw)),
            lambda k: to_json(k) || ':' || json_extract(raw, '$."' || k || '"')::VARCHAR), ',') || '}')
        AS row_fingerprint
FROM raw_loads
