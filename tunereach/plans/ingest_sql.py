"""DuckDB SQL stating what the stored-answer jobs return, over the stored tables as views."""

from tunereach.functions.instants import ISO_INSTANT
from tunereach.plans.settings import DAILY_QUOTA, MONITOR_START, NEWEST_PER_CHANNEL, SEARCH_UNITS

INSTANT = ISO_INSTANT.strip("^$")


def _obj(column: str = "payload") -> str:
    return f"CASE WHEN json_valid({column}) AND json_type({column}::JSON) = 'OBJECT' THEN {column}::JSON END"


def _instant(text: str) -> str:
    return f"CASE WHEN regexp_full_match({text}, '{INSTANT}') THEN try_cast({text} AS TIMESTAMPTZ) END"


def _count(item: str, key: str) -> str:
    path = f"'$.statistics.{key}'"
    return (f"CASE WHEN json_exists({item}, {path}) THEN "
            f"CASE WHEN regexp_full_match({item}->>{path}, '-?[0-9]+') THEN try_cast({item}->>{path} AS BIGINT) END "
            f"ELSE 0 END")


CHANNEL_COUNTERS_CTE = f"""
cp AS (SELECT channel_id, observed_at, {_obj()} AS j FROM channel_payloads),
ci AS (SELECT channel_id, observed_at, j->'$.items[0]' AS it FROM cp
       WHERE json_type(j, '$.items') = 'ARRAY' AND json_array_length(j, '$.items') > 0),
counters AS (
  SELECT channel_id, observed_at, it->>'$.snippet.title' AS channel_name,
    {_count('it', 'subscriberCount')} AS total_subscribers, {_count('it', 'viewCount')} AS total_views
  FROM ci
)"""

CHANNEL_COUNTERS_SQL = f"WITH {CHANNEL_COUNTERS_CTE} SELECT * FROM counters"

LATEST_CHANNEL_CTE = f"""{CHANNEL_COUNTERS_CTE},
latest_channels AS (
  SELECT channel_id, observed_at, channel_name, total_subscribers, total_views FROM (
    SELECT *, row_number() OVER (PARTITION BY channel_id ORDER BY observed_at DESC,
      total_subscribers DESC NULLS LAST, total_views DESC NULLS LAST, channel_name ASC NULLS LAST) AS rn
    FROM counters) WHERE rn = 1
)"""

LATEST_CHANNEL_COUNTERS_SQL = f"WITH {LATEST_CHANNEL_CTE} SELECT * FROM latest_channels"

SUBSCRIBER_GROWTH_SQL = f"""WITH {CHANNEL_COUNTERS_CTE},
c AS (SELECT * FROM counters WHERE total_subscribers IS NOT NULL),
g AS (SELECT channel_id, count(*) AS observations, min(observed_at) AS first_at, max(observed_at) AS last_at
      FROM c GROUP BY channel_id),
f AS (SELECT g.channel_id, min(c.total_subscribers) AS s FROM g JOIN c ON c.channel_id = g.channel_id
      AND c.observed_at = g.first_at GROUP BY g.channel_id),
l AS (SELECT g.channel_id, max(c.total_subscribers) AS s FROM g JOIN c ON c.channel_id = g.channel_id
      AND c.observed_at = g.last_at GROUP BY g.channel_id)
SELECT g.channel_id, g.observations, g.first_at, g.last_at, f.s AS first_subscribers, l.s AS last_subscribers,
  l.s - f.s AS gain
FROM g JOIN f USING (channel_id) JOIN l USING (channel_id)"""

SEARCH_UPLOADS_CTE = f"""
polls AS (SELECT DISTINCT channel_id, observed_at, payload FROM search_payloads),
sp AS (SELECT channel_id, observed_at, payload, {_obj()} AS j FROM polls),
items AS (
  SELECT channel_id, observed_at, unnest(j->'$.items[*]') AS it FROM sp WHERE json_type(j, '$.items') = 'ARRAY'
),
item_rows AS (
  SELECT channel_id, observed_at, it->>'$.id.videoId' AS video_id, it->>'$.snippet.title' AS title,
    it->>'$.snippet.description' AS description, it->>'$.snippet.publishedAt' AS published_text
  FROM items WHERE it->>'$.id.videoId' IS NOT NULL
),
uploads AS (
  SELECT video_id, channel_id, title, description, {_instant('published_text')} AS published_at,
    observed_at AS first_seen, polls FROM (
    SELECT *, row_number() OVER (PARTITION BY video_id ORDER BY observed_at, title NULLS FIRST,
             description NULLS FIRST, channel_id NULLS FIRST, published_text NULLS FIRST) AS rn,
      count(DISTINCT (channel_id, observed_at)) OVER (PARTITION BY video_id) AS polls
    FROM item_rows) WHERE rn = 1
)"""

SEARCH_UPLOADS_SQL = f"WITH {SEARCH_UPLOADS_CTE} SELECT * FROM uploads"

LATEST_PER_CHANNEL_SQL = f"""WITH {SEARCH_UPLOADS_CTE}
SELECT channel_id, rank, video_id, published_at FROM (
  SELECT *, row_number() OVER (PARTITION BY channel_id ORDER BY published_at DESC, video_id)::INTEGER AS rank
  FROM uploads WHERE published_at IS NOT NULL) WHERE rank <= {NEWEST_PER_CHANNEL}"""

DETECTION_LATENCY_SQL = f"""WITH {SEARCH_UPLOADS_CTE},
lags AS (SELECT channel_id, floor((epoch_us(first_seen) - epoch_us(published_at)) / 1000000)::BIGINT AS lag
         FROM uploads WHERE published_at IS NOT NULL)
SELECT channel_id, count(*) AS videos, quantile_disc(lag, 0.5) AS median_lag, max(lag) AS max_lag
FROM lags GROUP BY channel_id"""

NEW_UPLOADS_SQL = f"""
WITH polls AS (SELECT DISTINCT channel_id, observed_at, payload FROM search_payloads),
sp AS (SELECT channel_id, observed_at, payload, {_obj()} AS j FROM polls),
heads AS (
  SELECT channel_id, observed_at, payload, j->>'$.items[0].id.videoId' AS video_id,
    {_instant("j->>'$.items[0].snippet.publishedAt'")} AS published_at
  FROM sp WHERE json_type(j, '$.items') = 'ARRAY' AND json_array_length(j, '$.items') > 0
),
counted AS (SELECT * FROM heads WHERE published_at > TIMESTAMPTZ '{MONITOR_START}'),
ordered AS (SELECT *, lag(video_id) OVER (PARTITION BY channel_id ORDER BY observed_at, payload) AS prev
            FROM counted)
SELECT channel_id, observed_at, video_id, published_at FROM ordered WHERE prev IS NULL OR prev <> video_id"""

DURATIONS_CTE = """
dp AS (SELECT video_id, observed_at, CASE WHEN json_valid(payload) AND json_type(payload::JSON) = 'OBJECT'
                                          THEN payload::JSON END AS j FROM detail_payloads),
di AS (SELECT video_id, observed_at, j->>'$.items[0].contentDetails.duration' AS duration FROM dp
       WHERE json_type(j, '$.items') = 'ARRAY' AND json_array_length(j, '$.items') > 0),
parts AS (
  SELECT *, coalesce(regexp_full_match(duration, 'P([0-9]+D)?(T([0-9]+H)?([0-9]+M)?([0-9]+S)?)?')
                     AND NOT duration LIKE '%T' AND duration <> 'P', false) AS ok FROM di
),
durations AS (
  SELECT video_id, observed_at, duration,
    CASE WHEN ok THEN
      coalesce(try_cast(nullif(regexp_extract(duration, '([0-9]+)D', 1), '') AS BIGINT), 0) * 86400
      + coalesce(try_cast(nullif(regexp_extract(duration, 'T.*?([0-9]+)H', 1), '') AS BIGINT), 0) * 3600
      + coalesce(try_cast(nullif(regexp_extract(duration, 'T.*?([0-9]+)M', 1), '') AS BIGINT), 0) * 60
      + coalesce(try_cast(nullif(regexp_extract(duration, 'T.*?([0-9]+)S', 1), '') AS BIGINT), 0) END AS seconds
  FROM parts
),
flagged AS (SELECT *, coalesce(seconds BETWEEN 1 AND 60, false) AS is_short FROM durations),
latest_durations AS (
  SELECT video_id, seconds, is_short FROM (
    SELECT *, row_number() OVER (PARTITION BY video_id ORDER BY observed_at DESC, seconds ASC NULLS LAST) AS rn
    FROM flagged) WHERE rn = 1
)"""

VIDEO_DURATIONS_SQL = f"WITH {DURATIONS_CTE} SELECT video_id, observed_at, duration, seconds, is_short FROM flagged"

SHORT_VIDEOS_SQL = f"WITH {DURATIONS_CTE} SELECT video_id, seconds FROM latest_durations WHERE is_short"

SHORTS_SHARE_BY_CHANNEL_SQL = f"""WITH {SEARCH_UPLOADS_CTE}, {DURATIONS_CTE}
SELECT u.channel_id, count(*) AS videos, count(d.seconds) AS with_duration,
  count(*) FILTER (WHERE coalesce(d.is_short, false)) AS shorts,
  CASE WHEN count(d.seconds) = 0 THEN NULL
       ELSE (count(*) FILTER (WHERE coalesce(d.is_short, false)))::DOUBLE / count(d.seconds) END AS short_share
FROM uploads u LEFT JOIN latest_durations d USING (video_id) GROUP BY u.channel_id"""

RECOGNITIONS_CTE = """
rp AS (SELECT video_id, requested_at, CASE WHEN json_valid(payload) AND json_type(payload::JSON) = 'OBJECT'
                                            THEN payload::JSON END AS j FROM recognition_payloads),
calls AS (
  SELECT video_id, requested_at,
    CASE WHEN j IS NOT NULL AND j->>'$.status' = 'success' AND json_type(j, '$.result') = 'OBJECT'
              AND len(json_keys(j, '$.result')) > 0 THEN 'matched'
         WHEN j IS NOT NULL THEN 'no_match' ELSE 'error' END AS music_status, j
  FROM rp
),
outcomes AS (
  SELECT video_id, requested_at, music_status,
    CASE WHEN music_status = 'matched' THEN j->>'$.result.title' END AS title,
    CASE WHEN music_status = 'matched' THEN j->>'$.result.artist' END AS artist,
    CASE WHEN music_status = 'matched' THEN j->>'$.result.album' END AS album,
    CASE WHEN music_status = 'matched' THEN j->>'$.result.release_date' END AS release_date
  FROM (
    SELECT *, row_number() OVER (PARTITION BY video_id ORDER BY requested_at DESC,
      CASE music_status WHEN 'matched' THEN 0 WHEN 'no_match' THEN 1 ELSE 2 END) AS rn
    FROM calls) WHERE rn = 1
)"""

RECOGNITIONS_SQL = f"""WITH {RECOGNITIONS_CTE}
SELECT video_id, music_status, title, artist, album, release_date FROM outcomes"""

RECOGNITION_OUTCOMES_SQL = f"""WITH {RECOGNITIONS_CTE}
SELECT CAST(timezone('UTC', requested_at) AS DATE) AS day,
  count(*) FILTER (WHERE music_status = 'matched') AS matched,
  count(*) FILTER (WHERE music_status = 'no_match') AS no_match,
  count(*) FILTER (WHERE music_status = 'error') AS error,
  (count(*) FILTER (WHERE music_status = 'matched'))::DOUBLE / count(*) AS match_rate
FROM outcomes GROUP BY 1"""

ENRICH_UPLOADS_SQL = f"""WITH {SEARCH_UPLOADS_CTE}, {LATEST_CHANNEL_CTE}, {DURATIONS_CTE}, {RECOGNITIONS_CTE}
SELECT u.video_id, u.channel_id, c.channel_name, c.total_subscribers, c.total_views, u.title, u.description,
  u.published_at, d.seconds, coalesce(r.music_status, 'error') AS music_status, r.title AS music_title,
  r.artist AS music_artist, r.album AS music_album, r.release_date AS music_release_date
FROM uploads u
JOIN latest_channels c ON c.channel_id = u.channel_id
JOIN (SELECT video_id, seconds FROM latest_durations WHERE is_short) d ON d.video_id = u.video_id
LEFT JOIN outcomes r ON r.video_id = u.video_id
WHERE u.published_at > TIMESTAMPTZ '{MONITOR_START}'"""

UPLOAD_GATE_FUNNEL_SQL = f"""WITH {SEARCH_UPLOADS_CTE}, {LATEST_CHANNEL_CTE}, {DURATIONS_CTE}, {RECOGNITIONS_CTE},
flags AS (
  SELECT CAST(timezone('UTC', u.published_at) AS DATE) AS day,
    coalesce(u.published_at > TIMESTAMPTZ '{MONITOR_START}', false) AS a,
    c.channel_id IS NOT NULL AS k, d.video_id IS NOT NULL AS s, r.video_id IS NOT NULL AS m
  FROM uploads u
  LEFT JOIN (SELECT DISTINCT channel_id FROM latest_channels) c ON c.channel_id = u.channel_id
  LEFT JOIN (SELECT video_id FROM latest_durations WHERE is_short) d ON d.video_id = u.video_id
  LEFT JOIN (SELECT video_id FROM outcomes WHERE music_status = 'matched') r ON r.video_id = u.video_id
)
SELECT day, count(*) AS seen, count(*) FILTER (WHERE a) AS after_start, count(*) FILTER (WHERE a AND k) AS known_channel,
  count(*) FILTER (WHERE a AND k AND s) AS shorts, count(*) FILTER (WHERE a AND k AND s AND m) AS recognised
FROM flags GROUP BY day"""


def _calls(table: str, key: str, kind: str) -> str:
    failed = f"coalesce(json_type({_obj()}, '$.items') <> 'ARRAY', true)"
    return f"SELECT DISTINCT '{kind}' AS kind, '{table}' AS source, {key} AS id, observed_at, payload, {failed} AS failed FROM {table}"


API_QUOTA_DAILY_SQL = f"""WITH calls AS (
  {_calls("search_payloads", "channel_id", "searches")} UNION ALL {_calls("detail_payloads", "video_id", "details")}
  UNION ALL {_calls("channel_payloads", "channel_id", "channels")} UNION ALL {_calls("channel_polls", "channel_id", "channels")}
), days AS (
  SELECT CAST(timezone('UTC', observed_at) AS DATE) AS day, count(*) FILTER (WHERE kind = 'searches') AS searches,
    count(*) FILTER (WHERE kind = 'details') AS details, count(*) FILTER (WHERE kind = 'channels') AS channels,
    count(*) FILTER (WHERE failed) AS failed
  FROM calls GROUP BY 1
)
SELECT *, {SEARCH_UNITS} * searches + details + channels AS units,
  {SEARCH_UNITS} * searches + details + channels > {DAILY_QUOTA} AS over_quota
FROM days"""

CHANNEL_COUNTER_HISTORY_SQL = f"""WITH {CHANNEL_COUNTERS_CTE.replace("channel_payloads", "channel_polls")},
observations AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY channel_id, observed_at
      ORDER BY total_subscribers DESC NULLS LAST, total_views DESC NULLS LAST) AS rn FROM counters) WHERE rn = 1
), changes AS (
  SELECT * FROM observations
  WINDOW w AS (PARTITION BY channel_id ORDER BY observed_at)
  QUALIFY row_number() OVER w = 1 OR total_subscribers IS DISTINCT FROM lag(total_subscribers) OVER w
    OR total_views IS DISTINCT FROM lag(total_views) OVER w
)
SELECT channel_id, observed_at AS valid_from,
  lead(observed_at) OVER (PARTITION BY channel_id ORDER BY observed_at) AS valid_to, total_subscribers, total_views
FROM changes"""
