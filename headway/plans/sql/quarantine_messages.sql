-- Arrival messages whose event type or event time does not parse, as their text.
-- A message without a value is read back from the text sink as an empty line.
WITH m AS (
    SELECT decode(value) AS value_str,
           CASE WHEN json_valid(decode(value)) AND json_type(decode(value)) = 'OBJECT'
                THEN decode(value) END AS j
    FROM feed_messages
    WHERE topic = 'transit.arrivals'
)
SELECT value_str
FROM m
WHERE json_extract_string(j, '$.event_type') IS NULL
   OR try_cast(json_extract_string(j, '$.event_ts') AS TIMESTAMPTZ) IS NULL
