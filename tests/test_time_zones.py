"""Calendar fields and days are UTC whatever the session time zone."""

import pytest

import frames
from tunereach.plans import event_sql, events, ingest, ingest_sql, report_sql, reports

CASES = [
    (events.clean_events, event_sql.CLEAN_EVENTS_SQL),
    (reports.charting_share_daily, report_sql.CHARTING_SHARE_DAILY_SQL),
    (reports.uploads_by_weekday_hour, report_sql.UPLOADS_BY_WEEKDAY_HOUR_SQL),
    (ingest.recognition_outcomes, ingest_sql.RECOGNITION_OUTCOMES_SQL),
]


@pytest.fixture()
def far_zone(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Pacific/Kiritimati")
    yield
    spark.conf.set("spark.sql.session.timeZone", before)


@pytest.mark.parametrize("job,sql", CASES)
def test_utc_fields_in_another_session_zone(spark, small, far_zone, job, sql):
    df = job(spark, small)
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert frames.differences(df, sql, small) == []


def test_wire_events_use_utc_offset(spark, small, far_zone):
    import json

    rows = ingest.upload_events(spark, small).limit(5).collect()
    assert rows and all(json.loads(r["event"])["published_at"].endswith("+00:00") for r in rows)
