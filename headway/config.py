"""Constants of the feed and default thresholds of the reliability jobs."""

from __future__ import annotations

# Vehicle id the source uses when no vehicle is known.
PLACEHOLDER_VEHICLE = "000"

# Topics of the three feeds on the message bus.
ARRIVALS_TOPIC = "transit.arrivals"
LINE_STATUS_TOPIC = "transit.line-status"
DISRUPTIONS_TOPIC = "transit.disruptions"
TOPIC_BY_EVENT_TYPE = {
    "arrival": ARRIVALS_TOPIC,
    "line_status": LINE_STATUS_TOPIC,
    "disruption": DISRUPTIONS_TOPIC,
}

# A prediction: one board entry for one train at one station at one instant.
ENTRY_KEY = ("line_id", "vehicle_id", "naptan_id")
PREDICTION_KEY = ENTRY_KEY + ("event_ts",)

# Session gap that separates two trips of the same train past one station.
SESSION_GAP_SECONDS = 600
# A train counts as arrived when its countdown got this low.
COMPLETED_THRESHOLD_S = 60
# Tumbling window of the reliability report.
WINDOW_SECONDS = 300
# Watermark delay of the streaming arrival job.
WATERMARK_DELAY = "2 minutes"
# The streamed job has finished a window's arrivals this long after it: the session gap plus the watermark delay.
SETTLE_SECONDS = SESSION_GAP_SECONDS + 120
# Drift above this is an outlier in the delay summaries.
OUTLIER_DELAY_S = 3600

# Freshness grading of the raw landing table.
FRESHNESS_WARN_S = 30 * 60
FRESHNESS_ERROR_S = 2 * 60 * 60

# Row-fingerprint duplicates warn above 0 and error above this many values.
FINGERPRINT_ERROR_ABOVE = 100

# Keys that an API arrival record must carry (an explicit null counts as present).
ARRIVAL_REQUIRED_KEYS = (
    "timestamp", "lineId", "timeToStation", "id", "vehicleId", "naptanId",
    "stationName", "lineName", "platformName", "currentLocation",
    "expectedArrival", "timeToLive", "modeName",
)
# Keys of an API line element and of one of its status entries.
LINE_STATUS_REQUIRED_KEYS = ("id", "lineStatuses")
STATUS_ENTRY_REQUIRED_KEYS = ("statusSeverity",)
# Key an API disruption record must carry.
DISRUPTION_REQUIRED_KEYS = ("category",)

# Mode of the polled lines in the line list.
POLLED_MODE = "metro"

# Largest dimension table that is broadcast to every task; larger ones shuffle.
BROADCAST_MAX_ROWS = 1_000_000
