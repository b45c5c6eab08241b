"""DuckDB SQL stating what the topic jobs return, over the stored tables as views.

``CLEAN_CTE`` decodes each distinct topic record; calendar fields are taken in
UTC whatever the session time zone.
"""

from tunereach.functions.instants import ISO_INSTANT
from tunereach.plans.chart_sql import DATE_OK, DEFAULT_LIST, PREPARED_CHART_CTE
from tunereach.plans.settings import LATE_AFTER_SECONDS

INSTANT = ISO_INSTANT.strip("^$")

DECODED_CTE = f"""
msgs AS (
  SELECT kafka_partition, kafka_offset, any_value(kafka_ts) AS kafka_ts, any_value(value) AS value
  FROM topic_messages GROUP BY kafka_partition, kafka_offset
),
txt AS (SELECT *, try(decode(value)) AS t FROM msgs),
obj AS (
  SELECT *, CASE WHEN t IS NOT NULL AND json_valid(t) AND json_type(t::JSON) = 'OBJECT' THEN t::JSON END AS j
  FROM txt
),
dec AS (
  SELECT kafka_partition, kafka_offset, kafka_ts, value, t, j,
    j->>'$.video_id' AS video_id, j->>'$.title' AS title, j->>'$.description' AS description,
    j->>'$.published_at' AS published_text,
    CASE WHEN regexp_full_match(j->>'$.published_at', '{INSTANT}')
         THEN try_cast(j->>'$.published_at' AS TIMESTAMPTZ) END AS published_at,
    j->>'$.channel_info.channel_id' AS channel_id, j->>'$.channel_info.channel_name' AS channel_name,
    j->>'$.channel_info.total_subscribers' AS subscribers_text, j->>'$.channel_info.total_views' AS views_text,
    j->>'$.music_track.title' AS music_title, j->>'$.music_track.artist' AS music_artist,
    j->>'$.music_track.album' AS music_album, j->>'$.music_track.release_date' AS music_release_date
  FROM obj
),
clean AS (
  SELECT kafka_partition, kafka_offset, kafka_ts, video_id, title, description, published_at, channel_id, channel_name,
    CASE WHEN regexp_full_match(subscribers_text, '-?[0-9]+') THEN try_cast(subscribers_text AS BIGINT) END
      AS total_subscribers,
    CASE WHEN regexp_full_match(views_text, '-?[0-9]+') THEN try_cast(views_text AS BIGINT) END AS total_views,
    music_title, music_artist,
    year(timezone('UTC', published_at))::INTEGER AS year, month(timezone('UTC', published_at))::INTEGER AS month,
    (dayofweek(timezone('UTC', published_at)) + 1)::INTEGER AS day_of_week,
    hour(timezone('UTC', published_at))::INTEGER AS hour, minute(timezone('UTC', published_at))::INTEGER AS minute,
    second(timezone('UTC', published_at))::INTEGER AS second,
    value
  FROM dec WHERE j IS NOT NULL AND video_id IS NOT NULL AND published_at IS NOT NULL
)"""

CLEAN_COLS = ("kafka_partition, kafka_offset, kafka_ts, video_id, title, description, published_at, channel_id, "
              "channel_name, total_subscribers, total_views, music_title, music_artist, year, month, day_of_week, "
              "hour, minute, second")

CLASSIFIED_CTE = f"""{DECODED_CTE},
{PREPARED_CHART_CTE},
chart_titles AS (SELECT DISTINCT nfc_normalize(name) AS title_nfc FROM prepared WHERE name IS NOT NULL),
classified AS (
  SELECT c.*, nfc_normalize(c.music_title) AS title_nfc, nfc_normalize(c.music_artist) AS artist_nfc,
    CASE WHEN c.music_title IS NULL OR c.music_artist IS NULL THEN 0
         WHEN nfc_normalize(c.music_title) IN (SELECT title_nfc FROM chart_titles) THEN 2 ELSE 1 END::INTEGER
      AS music_track
  FROM clean c
),
winners AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY video_id
                                 ORDER BY kafka_ts DESC, kafka_partition DESC, kafka_offset DESC) AS wrn
    FROM classified) WHERE wrn = 1
)"""

DECODE_MESSAGES_SQL = f"""WITH {DECODED_CTE}
SELECT kafka_partition, kafka_offset, video_id, title, description, published_text AS published_at, channel_id,
  channel_name, subscribers_text AS total_subscribers, views_text AS total_views, music_title, music_artist,
  music_album, music_release_date, j IS NULL AS corrupt
FROM dec"""

CLEAN_EVENTS_SQL = f"WITH {DECODED_CTE} SELECT {CLEAN_COLS} FROM clean"

MESSAGE_REJECTS_SQL = f"""WITH {DECODED_CTE}
SELECT kafka_partition, kafka_offset, kafka_ts,
  CASE WHEN j IS NULL THEN 'not_json' WHEN video_id IS NULL THEN 'missing_video_id' ELSE 'bad_published_at' END
    AS reason,
  coalesce(t, '') AS raw
FROM dec WHERE j IS NULL OR video_id IS NULL OR published_at IS NULL"""

DEDUPE_EVENTS_SQL = f"""WITH {DECODED_CTE},
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY video_id
                               ORDER BY kafka_ts DESC, kafka_partition DESC, kafka_offset DESC) AS rn,
    count(*) OVER (PARTITION BY video_id) AS deliveries,
    count(DISTINCT value) OVER (PARTITION BY video_id) AS kinds
  FROM clean
)
SELECT video_id, kafka_partition, kafka_offset, deliveries, kinds = 1 AS identical FROM ranked WHERE rn = 1"""

LATE_EVENTS_SQL = f"""WITH {DECODED_CTE}
SELECT kafka_partition, kafka_offset, video_id, channel_id, published_at, kafka_ts,
  floor((epoch_us(kafka_ts) - epoch_us(published_at)) / 1000000)::BIGINT AS delay_seconds
FROM clean WHERE epoch_us(kafka_ts) - epoch_us(published_at) > {LATE_AFTER_SECONDS}::BIGINT * 1000000"""

TRACK_ARTISTS_SQL = f"""WITH {DECODED_CTE}
SELECT kafka_partition, kafka_offset,
  CASE WHEN json_type(j, '$.music_track') = 'OBJECT' THEN j->>'$.music_track.artist' END AS artist
FROM dec"""

MUSIC_CATEGORIES_SQL = f"""WITH {CLASSIFIED_CTE}
SELECT kafka_partition, kafka_offset, video_id, title_nfc, artist_nfc, music_track FROM classified"""

CATEGORY_COUNTS_SQL = f"""WITH {CLASSIFIED_CTE},
cats AS (SELECT unnest([0, 1, 2])::INTEGER AS music_track)
SELECT cats.music_track, count(w.video_id)::BIGINT AS videos
FROM cats LEFT JOIN winners w ON w.music_track = cats.music_track GROUP BY cats.music_track"""

TITLE_SPELLINGS_SQL = f"""WITH {CLASSIFIED_CTE}
SELECT title_nfc, count(DISTINCT music_title) AS spellings,
  count(DISTINCT CASE WHEN music_title <> title_nfc THEN music_title END) AS decomposed,
  count(DISTINCT video_id) AS videos
FROM classified WHERE title_nfc IS NOT NULL GROUP BY title_nfc"""

NEAR_MISS_TITLES_SQL = f"""WITH {CLASSIFIED_CTE},
folds AS (SELECT lower(trim(title_nfc, ' ' || chr(9) || chr(10) || chr(13))) AS folded, count(*) AS chart_titles
          FROM chart_titles GROUP BY 1),
ordinary AS (SELECT title_nfc, count(DISTINCT video_id) AS videos FROM classified WHERE music_track = 1
             GROUP BY title_nfc)
SELECT o.title_nfc, o.videos, f.chart_titles
FROM ordinary o JOIN folds f ON lower(trim(o.title_nfc, ' ' || chr(9) || chr(10) || chr(13))) = f.folded"""

CATEGORY_AT_PUBLISH_SQL = f"""WITH {CLASSIFIED_CTE},
published AS (SELECT *, CAST(timezone('UTC', published_at) AS DATE) AS day FROM winners),
lines AS (
  SELECT p.day, c.spotify_id, c.source_file, c.line_no, c.name
  FROM (SELECT DISTINCT day FROM published) p
  JOIN (SELECT * FROM chart_entries WHERE country IN ({DEFAULT_LIST}) AND {DATE_OK}) c
    ON try_cast(c.snapshot_date AS DATE) BETWEEN p.day - INTERVAL 1 DAY AND p.day
),
charting AS (
  SELECT DISTINCT day, nfc_normalize(name) AS title_nfc FROM (
    SELECT *, row_number() OVER (PARTITION BY day, spotify_id ORDER BY source_file, line_no) AS rn FROM lines)
  WHERE rn = 1 AND name IS NOT NULL
)
SELECT p.video_id, p.day, p.title_nfc, CASE WHEN p.title_nfc IS NULL OR p.artist_nfc IS NULL THEN 0
  WHEN c.title_nfc IS NOT NULL THEN 2 ELSE 1 END::INTEGER AS music_track
FROM published p LEFT JOIN charting c ON c.day = p.day AND c.title_nfc = p.title_nfc"""

TRACK_ADOPTION_SQL = f"""WITH {CLASSIFIED_CTE},
charted AS (
  SELECT nfc_normalize(name) AS title_nfc, min(try_cast(snapshot_date AS DATE)) AS first_charted
  FROM chart_entries WHERE name IS NOT NULL AND country IN ({DEFAULT_LIST}) AND {DATE_OK} GROUP BY 1
),
used AS (
  SELECT title_nfc, CAST(timezone('UTC', published_at) AS DATE) AS day
  FROM winners WHERE title_nfc IS NOT NULL AND artist_nfc IS NOT NULL
)
SELECT title_nfc, first_charted, min(day) AS first_used, (first_charted - min(day))::INTEGER AS lead_days,
  count(*) FILTER (WHERE day < first_charted) AS videos_before, count(*) FILTER (WHERE day >= first_charted) AS videos_since
FROM used JOIN charted USING (title_nfc) GROUP BY title_nfc, first_charted"""
