-- Staged rows whose forecast is more than a second from event time plus countdown.
SELECT *
FROM ({stage_arrivals}) s
WHERE expected_arrival IS NOT NULL AND event_ts IS NOT NULL AND time_to_station IS NOT NULL
  AND abs(epoch_us(expected_arrival) // 1000000
          - (epoch_us(event_ts) // 1000000 + time_to_station)) > 1
