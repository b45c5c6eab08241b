"""Text that only looks valid: line breaks at the end, more than one JSON value, single quotes (all made up)."""

import pytest
from pyspark.sql import functions as F

from tunereach.functions.counts import integer_text
from tunereach.functions.instants import parse_date, parse_instant
from tunereach.functions.jsontext import is_json_object, without_keys
from tunereach.operators import events as ev
from tunereach.operators.charts import valid_country


def _value(spark, text, column):
    return spark.createDataFrame([(text,)], "country string").select(column(F.col("country")).alias("v")).first()["v"]


@pytest.mark.parametrize(("column", "text"), [(integer_text, "12"), (parse_date, "2026-03-01"),
                                              (parse_instant, "2026-03-01T10:00:00Z")])
def test_a_line_break_at_the_end_is_no_part_of_a_value(spark, column, text):
    assert _value(spark, text, column) is not None
    assert _value(spark, text + "\n", column) is None


def test_country_codes_have_two_characters(spark):
    assert _value(spark, "SE", lambda c: valid_country()) and not _value(spark, "SE\n", lambda c: valid_country())


JSON_TEXTS = [
    ('{"a": 1}', True), (' {"a": "it\'s \\" {"} \n', True), ("{}", True), ('{"a": 1} and more', False),
    ('{"a": 1}, {"a": 2}', False), ("{'a': 1}", False), ('{"a": \'b\'}', False), ("[1]", False), ("1", False), ("", False),
    (None, False), ('{"a": 1', False), ('{"a": "' + "\\n\\\"" * 20_000 + '"}', True), ('{"a": 1}, "b": 2', False),
    ('{"a": NaN}', False), ('{"a": 01}', False), ('{"a": 1,}', False), ('{"a": "b\tc"}', False), ("null", False), ('[{"a": 1}]', False),
    ('{"a": ' + "9" * 900 + "}", True)]


@pytest.mark.parametrize(("text", "expected"), JSON_TEXTS)
def test_json_objects(spark, text, expected):
    assert _value(spark, text, is_json_object) is expected
    assert (_value(spark, text, lambda c: without_keys(c, ["b"])) is not None) is expected


@pytest.mark.parametrize("number", ["1.10", "1e3", "-2.50E-7", "-0", "7" * 44, "12"])
def test_numbers_are_read_as_written(spark, number):
    """Made-up messages whose texts look like numbers, too."""
    text = f'{{"title": "1.50, \\"2.0", "video_id": {number}, "other": [1.0, {{"x": -1e1}}], "channel_info": {{"total_views" : {number}}}}}'
    topic = spark.createDataFrame([(0, 1, bytearray(text.encode()))], "kafka_partition int, kafka_offset long, value binary")
    row = ev.decode_messages(topic).first()
    assert (row["video_id"], row["total_views"], row["title"], row["corrupt"]) == (number, number, '1.50, "2.0', False)


@pytest.mark.parametrize(("text", "expected"), [
    ('{"host": {"a": [1, "}"]}, "n": %s, "x": 1.10, "x": 1e3 , "log":null}' % ("4" * 44), '{"n": %s,"x": 1.10,"x": 1e3}' % ("4" * 44)),
    (' { "\\u0068ost" : 1 } ', "{}"), ("{}", "{}"), ('{"a":"host","b":{"host":1}}', '{"a":"host","b":{"host":1}}')])
def test_keys_go_and_the_rest_keeps_its_source_text(spark, text, expected):
    assert _value(spark, text, lambda c: without_keys(c, ["host", "log"])) == expected
