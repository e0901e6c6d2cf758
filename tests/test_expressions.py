"""Column expressions on literal edge rows (emoji, full-width marks, blanks, bad text)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from viewcast.functions import parse, text


def one(spark, value, expr, schema="v string"):
    return spark.createDataFrame([(value,)], schema).select(expr.alias("out")).first()["out"]


def test_title_features_on_emoji_and_fullwidth(spark):
    t = "Ab?C！ 😀ⅣǅÉ"
    assert one(spark, t, text.title_length("v")) == 10
    assert one(spark, t, text.upper_count("v")) == 4
    assert one(spark, t, text.question_exclamation_count("v")) == 1
    assert one(spark, t, text.has_punct("v")) == 1
    assert one(spark, "WOW Why！", text.question_exclamation_count("v")) == 0
    assert one(spark, "WOW Why！", text.has_punct("v")) == 1


def test_empty_and_missing_titles(spark):
    assert one(spark, "", text.title_length("v")) == 0
    assert one(spark, "", text.upper_ratio("v")) == 0.0
    assert one(spark, None, text.title_length("v")) == 0
    assert one(spark, None, text.upper_ratio("v")) == 0.0


def test_tag_splitting(spark):
    assert one(spark, "a||b|", F.size(text.raw_tags("v"))) == 4
    assert one(spark, "a||b|", F.size(text.trimmed_tags("v", r"\|"))) == 2
    assert one(spark, " a, ,b,", F.size(text.trimmed_tags("v", ","))) == 2
    for missing in [None, "", "nan", "NaN", "  "]:
        assert one(spark, missing, F.size(text.trimmed_tags("v", ","))) == 0
        assert one(spark, missing, F.size(text.raw_tags("v"))) == 0


def test_tag_in_title(spark):
    df = spark.createDataFrame([("My Minecraft Day", "zoo,minecraft"), ("Plain", "zoo"), (None, "a")], "t string, g string")
    got = [r[0] for r in df.select(text.tags_in_title(text.trimmed_tags("g", ","), "t")).collect()]
    assert got == [1, 0, 0]


def test_time_periods_and_weekend(spark):
    hours = [0, 5, 6, 11, 12, 17, 18, 23, None]
    df = spark.createDataFrame([(h,) for h in hours], "h int")
    got = [r[0] for r in df.select(parse.time_period("h")).collect()]
    assert got == ["dawn", "dawn", "morning", "morning", "afternoon", "afternoon", "evening", "evening", None]
    days = spark.createDataFrame([(dt.datetime(2022, 4, 16),), (dt.datetime(2022, 4, 17),), (dt.datetime(2022, 4, 18),)], "d timestamp")
    assert [r[0] for r in days.select(parse.is_weekend("d")).collect()] == [1, 1, 0]


def test_time_parsing_layouts(spark):
    cases = {
        "2022-03-04T05:06:07Z": (dt.datetime(2022, 3, 4, 5, 6, 7), 1),
        " 2022-03-04 05:06:07 ": (dt.datetime(2022, 3, 4, 5, 6, 7), 2),
        "2022-03-04": (dt.datetime(2022, 3, 4), 3),
        "2022/03/04": (dt.datetime(2022, 3, 4), 4),
        "2022/3/4 5:06": (dt.datetime(2022, 3, 4, 5, 6), 5),
        "2022/3/4 5:06:07": (dt.datetime(2022, 3, 4, 5, 6, 7), 5),
        "x": (None, None),
        "2022-13-45": (None, None),
        "": (None, None),
        None: (None, None),
    }
    for raw, (ts, idx) in cases.items():
        assert one(spark, raw, parse.parse_time("v")) == ts, raw
        assert one(spark, raw, parse.time_format_index("v")) == idx, raw


def test_counts_and_flags(spark):
    for raw, want in [("abc", 0), ("1e3", 1000), (None, 0), (" 42 ", 42), ("1.9", 1), ("N/A", 0), ("", 0), ("-3", -3)]:
        assert one(spark, raw, parse.count_value("v")) == want, raw
    for raw, want in [("TRUE", 1), ("False", 0), ("1", 1), ("1.0", 1), ("0.0", 0), (" true ", 1), ("yes", None), (None, None)]:
        assert one(spark, raw, parse.flag("v")) == want, raw


def test_description_features(spark):
    assert one(spark, "Best tips, best guide", text.desc_keyword_count("v")) == 3
    assert one(spark, "see https://vidhub.example/x at 1:23", text.desc_has_link("v")) == 1
    assert one(spark, "see https://vidhub.example/x at 1:23", text.desc_has_timestamp("v")) == 1
    assert one(spark, "nan", text.desc_length("v")) == 0
    assert one(spark, None, text.desc_length("v")) == 0
    assert one(spark, None, text.desc_keyword_count("v")) == 0
