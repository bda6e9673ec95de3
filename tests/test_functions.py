"""Column functions on small rows built in the test, odd cases included."""

import datetime as dt
import unicodedata

import pytest
from pyspark.sql import functions as F

from entityscope.functions import json as J
from entityscope.functions.dates import date_form, parse_timestamp


def one(spark, expr, value, schema="v string"):
    return spark.createDataFrame([(value,)], schema).select(expr.alias("r")).first()["r"]


@pytest.mark.parametrize(
    "text, expected",
    [
        ("2014", dt.datetime(2014, 1, 1)),
        ("2014-03", dt.datetime(2014, 3, 1)),
        ("2014-3-7", dt.datetime(2014, 3, 7)),
        ("2022-02-21T10", dt.datetime(2022, 2, 21, 10)),
        ("2022-02-21 10:05", dt.datetime(2022, 2, 21, 10, 5)),
        ("2022-03-15T09:30:00+03:00", dt.datetime(2022, 3, 15, 9, 30)),
        ("2022-03-15T09:30:00Z", dt.datetime(2022, 3, 15, 9, 30)),
        ("9999-12-31", dt.datetime(9999, 12, 31)),
        ("2022-02-30", None),
        ("unknown", None),
        ("", None),
        (" 2014", None),
        ("+2014", None),
        ("2022/03/15", None),
        ("15.03.2022", None),
        ("20220301", None),
        ("2014-03+03:00", None),
        (None, None),
    ],
)
def test_parse_timestamp(spark, text, expected):
    assert one(spark, parse_timestamp(F.col("v")), text) == expected


@pytest.mark.parametrize(
    "text, form",
    [("2014", "year"), ("2014-03", "month"), ("2022-02-30", "day"), ("2022-03-15T09:30:00", "datetime"),
     ("2022-03-15T09:30:00+03:00", "offset"), ("", "empty"), ("15.03.2022", "other"), ("2014-3", "other")],
)
def test_date_form(spark, text, form):
    assert one(spark, date_form(F.col("v")), text) == form


def test_strict_string_lists(spark):
    # Documents made up for the test: every shape a property value can take.
    docs = [
        '{"properties": {"p": ["a", "b"]}}',
        '{"properties": {"p": "a"}}',
        '{"properties": {"p": []}}',
        '{"properties": {"p": [1, "a"]}}',
        '{"properties": {"p": ["a", null]}}',
        '{"properties": {"p": null}}',
        '{"properties": {}}',
        '{"x": 1}',
    ]
    df = spark.createDataFrame([(d,) for d in docs], "v string")
    got = [r[0] for r in df.select(J.string_list(J.parse_document(F.col("v")), "p")).collect()]
    assert got == [["a", "b"], None, None, None, None, None, None, None]
    kinds = [r[0] for r in df.select(J.shape_violation(J.variant_at(J.parse_document(F.col("v")), J.member_path("properties", "p")))).collect()]
    assert kinds == [None, "string", None, "array", "array", "null", None, None]


def test_is_object(spark):
    # Texts made up for the test.
    texts = ['{"a": 1}', ' \n{"a": 1}', "[1]", '"s"', "{broken", "", None]
    df = spark.createDataFrame([(t,) for t in texts], "v string")
    got = [r[0] for r in df.select(J.is_object(F.col("v"), J.parse_document(F.col("v")))).collect()]
    assert got == [True, True, False, False, False, False, False]


def test_documents_with_trailing_text_or_repeated_keys_are_no_objects(spark):
    texts = ['{"a":1}', ' {"a":1}\n', '{"a":1} trailing', '{"a":1} {"b":2}', '{"a":1},{"b":2}', '{"a":1,"a":2}', "[1]", "", None]
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    found = rows.select("i", J.is_object(F.col("t"), J.parse_document(F.col("t"))).alias("ok")).orderBy("i").collect()
    assert [r["ok"] for r in found] == [True, True] + [False] * 7


def test_dates_with_a_trailing_line_break_do_not_parse(spark):
    row = spark.createDataFrame([("2014-03-01\n",)], "t string").select(parse_timestamp(F.col("t")), date_form(F.col("t"))).first()
    assert tuple(row) == (None, "other")


def test_properties_read_together_are_as_strict_as_one_alone(spark):
    texts = ['{"properties": {"a": ["x", "y"], "b": "x", "c": []}}', '{"properties": {"a": ["x", null], "b": ["1", 2], "c": ["z"]}}', "[1]", None]
    docs = spark.createDataFrame([(t,) for t in texts], "text string").select(J.parse_document(F.col("text")).alias("doc"))
    rows = docs.select(J.string_lists(F.col("doc"), ["a", "b", "c"]), F.array(*[J.string_list(F.col("doc"), p) for p in "abc"])).collect()
    assert [r[0] for r in rows] == [r[1] for r in rows] == [[["x", "y"], None, None], [None, None, ["z"]], [None] * 3, [None] * 3]
