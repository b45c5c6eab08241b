"""Parameters of the service's jobs over its stored tables.

The stored data covers uploads from March to May 2026: the chart is prepared
as of the last stored day and monitoring of channels began on 1 March.
"""

CHART_AS_OF = "2026-05-31"
CHART_DAYS = 2
MONITOR_START = "2026-03-01T00:00:00Z"
LATE_AFTER_SECONDS = 3600
NEWEST_PER_CHANNEL = 3
HOLDOUT_FROM = "2026-01-01"
TOP_TITLES = 20
TOP_CHANNELS = 10
SEARCH_UNITS = 100
DAILY_QUOTA = 10_000
GAIN_HOURS = 168
SUGGESTIONS = 10
PLAN_YEAR, PLAN_MONTH = 2026, 6
# Models in service were fitted on videos collected up to the first date; a refresh may use those up to the second.
IN_SERVICE_UNTIL, REFRESH_UNTIL = "2025-03-01T00:00:00Z", "2026-03-01T00:00:00Z"
