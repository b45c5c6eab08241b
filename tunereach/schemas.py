"""Fixed schemas of the service's records.

Upload events arrive as JSON text whose leaves are read as strings (counters are
numbers on the wire but may be text or junk), chart exports carry 25 fields,
and the stored API answers are parsed with only the fields the jobs read, so
Catalyst prunes everything else inside ``from_json``.
"""

from __future__ import annotations

from pyspark.sql import types as T

S = T.StringType()

# Upload event, as published on the topic; every leaf is text.
EVENT_SCHEMA = T.StructType([
    T.StructField("video_id", S),
    T.StructField("title", S),
    T.StructField("description", S),
    T.StructField("published_at", S),
    T.StructField("channel_info", T.StructType([
        T.StructField("channel_id", S),
        T.StructField("channel_name", S),
        T.StructField("total_subscribers", S),
        T.StructField("total_views", S),
    ])),
    T.StructField("music_track", T.StructType([
        T.StructField("title", S),
        T.StructField("artist", S),
        T.StructField("album", S),
        T.StructField("release_date", S),
    ])),
])

# The 25 fields of a daily song chart line, in export order.
CHART_FIELDS = [
    ("spotify_id", S), ("name", S), ("artists", S),
    ("daily_rank", T.IntegerType()), ("daily_movement", T.IntegerType()),
    ("weekly_movement", T.IntegerType()), ("country", S), ("snapshot_date", S),
    ("popularity", T.IntegerType()), ("is_explicit", T.BooleanType()),
    ("duration_ms", T.IntegerType()), ("album_name", S), ("album_release_date", S),
    ("danceability", T.FloatType()), ("energy", T.FloatType()), ("key", T.IntegerType()),
    ("loudness", T.FloatType()), ("mode", T.IntegerType()), ("speechiness", T.FloatType()),
    ("acousticness", T.FloatType()), ("instrumentalness", T.FloatType()),
    ("liveness", T.FloatType()), ("valence", T.FloatType()), ("tempo", T.FloatType()),
    ("time_signature", T.IntegerType()),
]
CHART_SCHEMA = T.StructType([T.StructField(n, t) for n, t in CHART_FIELDS])
CHART_COLUMNS = [n for n, _ in CHART_FIELDS]
# Chart lines as stored, with their place in the export they came from.
CHART_LINE_COLUMNS = CHART_COLUMNS + ["source_file", "line_no"]

# The 77 default chart countries (Americas, Europe, Oceania), alphabetical.
DEFAULT_COUNTRIES = (
    "AD AG AL AM AR AT AU AZ BA BB BE BG BR BS BY BZ CA CH CL CO CR CU CY CZ DE DK DM DO EE ES FI FR GB GD GE GR GT "
    "HN HR HT IE IS IT JM KN LC LI LT LU LV MC MD ME MT MX NI NL NZ PA PE PL PR PT RO RS SE SI SK SM SV TT UA US UY "
    "VC VE XK"
).split()

# Stored answers of the video platform and the recognition service.
SEARCH_PAYLOAD_SCHEMA = T.StructType([
    T.StructField("items", T.ArrayType(T.StructType([
        T.StructField("id", T.StructType([T.StructField("videoId", S)])),
        T.StructField("snippet", T.StructType([
            T.StructField("publishedAt", S),
            T.StructField("title", S),
            T.StructField("description", S),
        ])),
    ]))),
])

DETAIL_PAYLOAD_SCHEMA = T.StructType([
    T.StructField("items", T.ArrayType(T.StructType([
        T.StructField("contentDetails", T.StructType([T.StructField("duration", S)])),
    ]))),
])

RECOGNITION_PAYLOAD_SCHEMA = T.StructType([
    T.StructField("status", S),
    T.StructField("result", T.StructType([
        T.StructField("title", S),
        T.StructField("artist", S),
        T.StructField("album", S),
        T.StructField("release_date", S),
    ])),
])

# Keys a log relay adds to each event; removed before publishing.
RELAY_FIELDS = ["user_agent", "event", "host", "url", "http", "@version", "log", "file", "path"]

# Model features, in the order the assembler reads them.
FEATURES = ["total_subscribers", "year", "month", "day_of_week", "music_track"]
TARGETS = ["views", "likes", "comments"]
SCENARIOS = [("no_music", 0), ("music_base", 1), ("music_top", 2)]

#: Stored observations of channel counters; those that start a period say when it ended.
OBSERVATIONS = T.StructType([
    T.StructField("observation", T.StructType([T.StructField("channel_id", T.StringType()),
                                               T.StructField("observed_at", T.TimestampType())])),
    T.StructField("total_subscribers", T.LongType()), T.StructField("total_views", T.LongType()),
    T.StructField("starts", T.BooleanType()), T.StructField("valid_to", T.TimestampType()),
])
