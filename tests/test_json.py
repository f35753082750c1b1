"""Payloads count as JSON only when they are one document and nothing else.

All payloads here are made up for the tests."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from rillet.functions.json import decimal_text_to_double, parse_array_text, with_parsed

NOT_ONE_OBJECT = [
    None, "", " ", "null", "7", '"text"', "[]", '[{"a":1}]', '{"a":1', '{"a":1} junk', '{"a":1}{"a":2}', '{"a":1},{"a":2}', '{"a":1}]', '{"a":1}} ,{',
    '{"a":1},"b":2', '{"a":1}]}',
]
ONE_OBJECT = ["{}", '{"a":1}', ' {"a": 1}\n', '{"b":{"a":[1]}}', '{"a":null}']


@pytest.mark.parametrize("kind", ["string", "variant"])
def test_only_single_objects_are_parsed(spark, kind):
    rows = spark.createDataFrame([(i, p) for i, p in enumerate(NOT_ONE_OBJECT + ONE_OBJECT)], "i int, payload string")
    parsed = with_parsed(rows, "payload", f"a {kind}, b variant").where(F.col("_p").isNotNull())
    assert {r.i for r in parsed.select("i").collect()} == set(range(len(NOT_ONE_OBJECT), len(NOT_ONE_OBJECT + ONE_OBJECT)))


def test_arrays_sent_as_text(spark):
    texts = ["[]", "[1,2]", " [1] ", "[1] junk", "[1],[2]", "1", "", None, "[1]]"]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select(F.size(parse_array_text(F.col("t"))).alias("n"))
    assert [r.n for r in rows.collect()] == [0, 2, 1, None, None, None, None, None, None]


def record(spark, payloads):
    at = dt.datetime(2024, 1, 1)
    return spark.createDataFrame([(0, i, at, p) for i, p in enumerate(payloads)], "topic_partition int, kafka_offset long, kafka_ts timestamp, payload string")


def test_numbers_end_with_their_last_digit(spark):
    rows = spark.createDataFrame([("72",), ("72\n",), ("7.5e1",), ("",)], "t string")
    assert [r[0] for r in rows.select(decimal_text_to_double(F.col("t"))).collect()] == [72.0, None, 75.0, None]
