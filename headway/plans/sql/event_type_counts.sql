-- Arrival-topic messages per parsed event type; unparseable text has a null type.
WITH m AS (
    SELECT CASE WHEN json_valid(decode(value)) AND json_type(decode(value)) = 'OBJECT'
                THEN decode(value) END AS j
    FROM feed_messages
    WHERE topic = 'transit.arrivals'
)
SELECT json_extract_string(j, '$.event_type') AS event_type, count(*)::BIGINT AS n
FROM m
GROUP BY 1
