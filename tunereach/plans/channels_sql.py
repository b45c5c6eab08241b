"""DuckDB SQL stating what the exact channel jobs return, over the stored tables as views."""

from tunereach.plans.event_sql import CLASSIFIED_CTE
from tunereach.plans.ingest_sql import CHANNEL_COUNTERS_CTE, _instant, _obj
from tunereach.plans.settings import GAIN_HOURS, SUGGESTIONS


def _views(at: str) -> str:
    """The channel's views at an instant: those of its latest observation up to it, if there is one at or after it too."""
    return f"""CASE WHEN (SELECT max(observed_at) FROM observations o WHERE o.channel_id = w.channel_id) >= {at}
    THEN (SELECT arg_max(total_views, observed_at) FROM observations o WHERE o.channel_id = w.channel_id AND observed_at <= {at}) END"""


CHANNEL_GAIN_AFTER_UPLOAD_SQL = f"""WITH {CLASSIFIED_CTE}, {CHANNEL_COUNTERS_CTE.replace("channel_payloads", "channel_polls")},
observations AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY channel_id, observed_at
      ORDER BY total_subscribers DESC NULLS LAST, total_views DESC NULLS LAST) AS rn FROM counters)
  WHERE rn = 1 AND total_views IS NOT NULL
), valued AS (
  SELECT *, {_views(f"published_at - INTERVAL {GAIN_HOURS} HOURS")} AS v0, {_views("published_at")} AS v1,
    {_views(f"published_at + INTERVAL {GAIN_HOURS} HOURS")} AS v2
  FROM winners w
)
SELECT video_id, channel_id, published_at, music_track, v1 - v0 AS gain_before, v2 - v1 AS gain_after FROM valued"""

REMOVED_VIDEOS_SQL = f"""WITH answers AS (
  SELECT DISTINCT channel_id, observed_at, {_obj()} AS j FROM search_payloads
), lists AS (
  SELECT *, row_number() OVER () AS id, json_array_length(j, '$.items') AS n,
    try_cast(j->>'$.pageInfo.resultsPerPage' AS BIGINT) AS asked
  FROM answers WHERE json_type(j, '$.items') = 'ARRAY'
), items AS (SELECT id, channel_id, observed_at, unnest(j->'$.items[*]') AS it FROM lists
), listed AS (
  SELECT id, channel_id, observed_at, it->>'$.id.videoId' AS video_id, {_instant("it->>'$.snippet.publishedAt'")} AS published_at
  FROM items
), videos AS (
  SELECT channel_id, video_id, min(published_at) AS published_at, max(observed_at) AS last_seen
  FROM listed WHERE video_id IS NOT NULL GROUP BY ALL
), reach AS (
  SELECT l.channel_id, l.observed_at, coalesce(l.n < l.asked, false) AS short, i.oldest
  FROM lists l LEFT JOIN (SELECT id, min(published_at) AS oldest FROM listed GROUP BY id) i USING (id)
)
SELECT v.channel_id, v.video_id, v.published_at, v.last_seen, min(r.observed_at) AS missed_at
FROM videos v JOIN reach r ON r.channel_id = v.channel_id AND r.observed_at > v.last_seen AND (r.short OR r.oldest < v.published_at)
WHERE v.published_at IS NOT NULL GROUP BY ALL"""

SONG_SUGGESTIONS_SQL = f"""WITH {CLASSIFIED_CTE},
uses AS (SELECT DISTINCT channel_id, title_nfc FROM winners WHERE music_track IN (1, 2) AND channel_id IS NOT NULL),
alike AS (
  SELECT a.channel_id, b.channel_id AS other, count(*) AS titles
  FROM uses a JOIN uses b ON a.title_nfc = b.title_nfc AND a.channel_id <> b.channel_id GROUP BY ALL
), scores AS (
  SELECT a.channel_id, u.title_nfc, sum(a.titles)::BIGINT AS score
  FROM alike a JOIN uses u ON u.channel_id = a.other
  WHERE u.title_nfc IN (SELECT title_nfc FROM chart_titles)
    AND NOT EXISTS (SELECT 1 FROM uses o WHERE o.channel_id = a.channel_id AND o.title_nfc = u.title_nfc)
  GROUP BY ALL
)
SELECT channel_id, row_number() OVER (PARTITION BY channel_id ORDER BY score DESC, title_nfc)::INTEGER AS rank, title_nfc, score
FROM scores QUALIFY rank <= {SUGGESTIONS}"""
