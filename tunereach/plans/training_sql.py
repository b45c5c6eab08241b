"""DuckDB SQL stating what the training-table jobs return, over the stored tables as views."""

from tunereach.functions.instants import ISO_INSTANT

INSTANT = ISO_INSTANT.strip("^$")

CHECKED_CTE = f"""
checked AS (
  SELECT *, CASE WHEN regexp_full_match(published_at, '{INSTANT}') THEN try_cast(published_at AS TIMESTAMPTZ) END
              AS published_ts
  FROM training_videos
),
reasoned AS (
  SELECT *, CASE WHEN published_ts IS NULL THEN 'bad_published_at'
                 WHEN channel_info IS NULL OR channel_info.total_subscribers IS NULL THEN 'missing_subscribers'
                 WHEN music_track IS NULL THEN 'missing_music_track'
                 WHEN video_nviews IS NULL OR video_nviews < 0 THEN 'bad_views'
                 WHEN video_nlikes IS NULL OR video_nlikes < 0 THEN 'bad_likes'
                 WHEN video_ncomments IS NULL OR video_ncomments < 0 THEN 'bad_comments' END AS reason
  FROM checked
),
features AS (
  SELECT video_id, channel_info.total_subscribers AS total_subscribers,
    year(timezone('UTC', published_ts))::INTEGER AS year, month(timezone('UTC', published_ts))::INTEGER AS month,
    (dayofweek(timezone('UTC', published_ts)) + 1)::INTEGER AS day_of_week, music_track,
    ln(1 + video_nviews) AS label_views, ln(1 + video_nlikes) AS label_likes,
    ln(1 + video_ncomments) AS label_comments
  FROM reasoned WHERE reason IS NULL
)"""

TRAINING_REJECTS_SQL = f"WITH {CHECKED_CTE} SELECT video_id, collected_at, reason FROM reasoned WHERE reason IS NOT NULL"

TRAINING_FEATURES_SQL = f"WITH {CHECKED_CTE} SELECT * FROM features"

OBSERVED_REACH_BY_CATEGORY_SQL = f"""WITH {CHECKED_CTE}
SELECT music_track, count(*) AS videos, avg(label_views) AS mean_log_views, avg(label_likes) AS mean_log_likes,
  avg(label_comments) AS mean_log_comments
FROM features GROUP BY music_track"""

MUSIC_LIFT_WITHIN_CHANNELS_SQL = f"""WITH {CHECKED_CTE},
labels AS (
  SELECT channel_info.channel_id AS channel_id, music_track, unnest(['views', 'likes', 'comments']) AS target,
    unnest([ln(1 + video_nviews), ln(1 + video_nlikes), ln(1 + video_ncomments)]) AS label
  FROM reasoned WHERE reason IS NULL AND channel_info.channel_id IS NOT NULL
),
means AS (SELECT channel_id, music_track, target, avg(label) AS label FROM labels GROUP BY ALL),
differences AS (
  SELECT m.music_track, m.target, m.label - b.label AS difference
  FROM means m JOIN means b ON b.channel_id = m.channel_id AND b.target = m.target AND b.music_track = 0
  WHERE m.music_track IN (1, 2)
),
kinds AS (SELECT * FROM (VALUES (1::BIGINT), (2)) AS k(music_track), (VALUES ('views'), ('likes'), ('comments')) AS t(target))
SELECT music_track, target, count(difference) AS channels, avg(difference) AS lift,
  stddev_samp(difference) / sqrt(count(difference)) AS std_error
FROM kinds LEFT JOIN differences USING (music_track, target) GROUP BY music_track, target"""
