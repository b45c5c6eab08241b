"""DuckDB SQL stating what the chart jobs return, over the stored tables as views.

Used by the tests to check the Spark plans row for row. ``DATE_OK`` and
``COUNTRY_OK`` are the validity rules of a chart line.
"""

from tunereach.plans.settings import CHART_AS_OF
from tunereach.schemas import CHART_COLUMNS, DEFAULT_COUNTRIES

DATE_OK = ("(regexp_full_match(snapshot_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') "
           "AND try_cast(snapshot_date AS DATE) IS NOT NULL)")
COUNTRY_OK = "coalesce(regexp_full_match(country, '[A-Z]{2}'), false)"
DEFAULT_LIST = ", ".join(f"'{c}'" for c in DEFAULT_COUNTRIES)
CHART_COLS = ", ".join(CHART_COLUMNS)

PREPARED_CHART_CTE = f"""
prepared AS (
  SELECT {CHART_COLS}, source_file, line_no FROM (
    SELECT *, row_number() OVER (PARTITION BY spotify_id ORDER BY source_file, line_no) AS rn
    FROM chart_entries
    WHERE country IN ({DEFAULT_LIST}) AND {DATE_OK}
      AND try_cast(snapshot_date AS DATE) BETWEEN DATE '{CHART_AS_OF}' - INTERVAL 1 DAY AND DATE '{CHART_AS_OF}'
  ) WHERE rn = 1
)"""

PREPARE_CHART_SQL = f"WITH {PREPARED_CHART_CTE} SELECT * FROM prepared"

VIRAL_TITLES_SQL = f"""WITH {PREPARED_CHART_CTE}
SELECT nfc_normalize(name) AS title_nfc, count(DISTINCT spotify_id) AS tracks
FROM prepared WHERE name IS NOT NULL GROUP BY 1"""

CHART_REJECTS_SQL = f"""
SELECT DISTINCT source_file, line_no,
  CASE WHEN spotify_id IS NULL OR spotify_id = '' THEN 'missing_id'
       WHEN NOT coalesce({DATE_OK}, false) THEN 'bad_date'
       ELSE 'bad_country' END AS reason
FROM chart_entries
WHERE spotify_id IS NULL OR spotify_id = '' OR NOT coalesce({DATE_OK}, false) OR NOT {COUNTRY_OK}"""

CHART_TITLE_COLLISIONS_SQL = """
SELECT nfc_normalize(name) AS title_nfc, count(DISTINCT spotify_id) AS tracks, count(DISTINCT artists) AS artists
FROM chart_entries WHERE spotify_id IS NOT NULL AND name IS NOT NULL
GROUP BY 1 HAVING count(DISTINCT spotify_id) >= 2"""

TRACK_CHART_STATS_SQL = f"""
SELECT spotify_id, count(DISTINCT snapshot_date) AS days, count(DISTINCT country) AS countries,
  min(daily_rank) AS best_rank, count(DISTINCT (country, snapshot_date)) AS lists,
  max(try_cast(snapshot_date AS DATE)) AS last_day
FROM chart_entries
WHERE spotify_id IS NOT NULL AND coalesce({DATE_OK}, false) AND {COUNTRY_OK}
GROUP BY spotify_id"""

CHART_COUNTRY_COVERAGE_SQL = f"""
WITH lines AS (SELECT DISTINCT {CHART_COLS} FROM chart_entries WHERE coalesce({DATE_OK}, false) AND {COUNTRY_OK})
SELECT country, count(DISTINCT snapshot_date) AS days, count(*) AS lines, count(DISTINCT spotify_id) AS tracks,
  country IN ({DEFAULT_LIST}) AS "default"
FROM lines GROUP BY country"""

CHART_HISTORY_MERGE_SQL = f"""
SELECT DISTINCT ON (source_file, line_no) {CHART_COLS}, source_file, line_no,
  try_cast(snapshot_date AS DATE) AS snapshot_day
FROM chart_entries WHERE coalesce({DATE_OK}, false)"""
