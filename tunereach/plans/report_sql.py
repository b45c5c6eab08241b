"""DuckDB SQL stating what the exact report jobs return, over the stored tables as views."""

from tunereach.plans.event_sql import CLASSIFIED_CTE
from tunereach.plans.settings import TOP_TITLES
from tunereach.plans.training_sql import CHECKED_CTE


def _mix(key: str, group: str) -> str:
    return f"""WITH {CLASSIFIED_CTE}
SELECT {key}, count(*) AS videos, count(*) FILTER (WHERE music_track = 0) AS no_music,
  count(*) FILTER (WHERE music_track = 1) AS ordinary, count(*) FILTER (WHERE music_track = 2) AS charting,
  (count(*) FILTER (WHERE music_track = 2))::DOUBLE / count(*) AS charting_share
FROM winners GROUP BY {group}"""


CHARTING_SHARE_DAILY_SQL = _mix("CAST(timezone('UTC', published_at) AS DATE) AS day", "1")

CHANNEL_MUSIC_MIX_SQL = _mix("channel_id", "channel_id")

UPLOADS_BY_WEEKDAY_HOUR_SQL = f"""WITH {CLASSIFIED_CTE}
SELECT day_of_week, hour, count(*) AS videos, count(*) FILTER (WHERE music_track = 2) AS charting,
  (count(*) FILTER (WHERE music_track = 2))::DOUBLE / count(*) AS charting_share
FROM winners GROUP BY day_of_week, hour"""

TOP_ORDINARY_TITLES_SQL = f"""WITH {CLASSIFIED_CTE},
per_title AS (SELECT title_nfc, count(DISTINCT video_id) AS videos, count(DISTINCT channel_id) AS channels
              FROM winners WHERE music_track = 1 GROUP BY title_nfc)
SELECT rank, title_nfc, videos, channels FROM (
  SELECT *, row_number() OVER (ORDER BY videos DESC, title_nfc)::INTEGER AS rank FROM per_title)
WHERE rank <= {TOP_TITLES}"""

VIRAL_TRACK_USAGE_SQL = f"""WITH {CLASSIFIED_CTE},
viral AS (SELECT DISTINCT nfc_normalize(name) AS title_nfc FROM prepared WHERE name IS NOT NULL),
usage AS (SELECT title_nfc, count(DISTINCT video_id) AS videos, count(DISTINCT channel_id) AS channels
          FROM winners WHERE music_track = 2 GROUP BY title_nfc)
SELECT v.title_nfc, coalesce(u.videos, 0)::BIGINT AS videos, coalesce(u.channels, 0)::BIGINT AS channels
FROM viral v LEFT JOIN usage u USING (title_nfc)"""

HEAVY_HITTER_TRACKS_APPROX_SQL = f"""WITH {CLASSIFIED_CTE},
counts AS (SELECT title_nfc, count(*) AS approx_count FROM classified WHERE title_nfc IS NOT NULL GROUP BY 1)
SELECT title_nfc, approx_count FROM counts
WHERE approx_count >= 0.01 * (SELECT sum(approx_count) FROM counts)"""

_VALUES = """unnest(['day_of_week', 'music_track', 'total_subscribers']) AS feature, unnest([day_of_week, music_track,
    CASE WHEN total_subscribers < 10 THEN 0 ELSE length(total_subscribers::VARCHAR) - 1 END]::BIGINT[]) AS value"""

FEATURE_DRIFT_MONTHLY_SQL = f"""WITH {CLASSIFIED_CTE}, {CHECKED_CTE},
seen AS (SELECT CAST(date_trunc('month', timezone('UTC', published_at)) AS DATE) AS month, {_VALUES}
         FROM winners WHERE total_subscribers IS NOT NULL),
taught AS (SELECT {_VALUES} FROM features),
keys AS (SELECT DISTINCT month, feature, value FROM seen
         UNION SELECT m.month, t.feature, t.value FROM (SELECT DISTINCT month FROM seen) m, taught t)
SELECT month, feature, value, uploads, uploads / sum(uploads) OVER (PARTITION BY month, feature) AS upload_share,
  taught / nullif((SELECT count(*) FROM features), 0) AS training_share
FROM (SELECT k.*, (SELECT count(*) FROM seen s WHERE s.month = k.month AND s.feature = k.feature AND s.value = k.value) AS uploads,
        (SELECT count(*) FROM taught t WHERE t.feature = k.feature AND t.value = k.value) AS taught
      FROM keys k)"""
