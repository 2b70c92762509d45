-- Staged event types other than 'arrival'.
SELECT event_type, count(*)::BIGINT AS n_rows
FROM ({stage_arrivals}) s
WHERE event_type IS NOT NULL AND event_type <> 'arrival'
GROUP BY event_type
