"""Tests for column expressions on synthetic values, many of them deliberately malformed."""

from datetime import date, datetime, timezone

import pytest

from screenlake.functions import lists, periods, text, values
from screenlake.functions.aggregates import argmax_key, sum_or_zero
from tests.comparing import assert_rows


def assert_maps(spark, column_fn, cases: dict, data_type: str = "string") -> None:
    input_df = spark.createDataFrame(
        [(value,) for value in cases], f"given {data_type}"
    )
    result_df = input_df.select(column_fn("given"))
    assert_rows(result_df, [(expected,) for expected in cases.values()], ordered=True)


def test_null_empty_string_and_null_marker_are_treated_as_missing(spark):
    cases = {None: None, "": None, "\\N": None, " ": " ", "\\n": "\\n", " \\N": " \\N"}
    assert_maps(spark, values.known_text, cases)


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_integer_parsing_accepts_only_signed_ascii_digits_within_32_bits(
    spark, configure, ansi
):
    configure({"spark.sql.ansi.enabled": ansi})
    valid = {
        "01": 1,
        " +7 ": 7,
        "-0": 0,
        "2147483647": 2**31 - 1,
        "-2147483648": -(2**31),
    }
    invalid = [
        "2147483648",
        "12.5",
        "19??",
        "1e3",
        "7\n",
        "\t7",
        "٣",
        "1 2",
        "-",
        "\\N",
        "",
        None,
    ]
    assert_maps(spark, values.whole_number, {**valid, **dict.fromkeys(invalid)})


def test_decimal_parsing_requires_digits_on_both_sides_of_the_point(spark):
    valid = {"7": 7.0, " 07.50 ": 7.5, "-1.25": -1.25}
    invalid = ["7.", ".5", "7,5", "NaN", "Infinity", "1e1", "7d", "8/10"]
    assert_maps(spark, values.decimal_number, {**valid, **dict.fromkeys(invalid)})


def test_list_elements_are_not_trimmed(spark):
    raw_list = "b,,\\N, a,b,"
    assert_maps(
        spark, lists.pieces, {raw_list: ["b", "", "\\N", " a", "b", ""], None: None}
    )
    assert_maps(spark, lists.known_pieces, {raw_list: ["b", " a", "b"], ",": []})
    assert_maps(spark, lists.distinct_pieces, {raw_list: ["b", " a"]})


def test_json_parsing_accepts_only_valid_string_arrays(spark):
    valid = {
        " [ ] ": [],
        '["a, [b]" , ""]': ["a, [b]", ""],
        r'["\"q\"\n\/\\"]': ['"q"\n/\\'],
        '["' + "x\\t" * 50_000 + '"]': ["x\t" * 50_000],
    }
    invalid = [
        "a",
        '"a"',
        '["a',
        "[1]",
        "[null]",
        "['a']",
        '[["a"]]',
        '["a"] b',
        '["a",]',
        r'["\x"]',
    ]
    assert_maps(spark, lists.json_strings, {**valid, **dict.fromkeys(invalid)})


def test_periods_floor_negative_years_and_do_not_overflow(spark):
    labels = {
        1990: "1990 - 1999",
        1999: "1990 - 1999",
        0: "0 - 9",
        -5: "-10 - -1",
        None: None,
    }
    labels[2**31 - 1] = "2147483640 - 2147483649"
    assert_maps(spark, periods.period_label, labels, "int")
    assert_maps(
        spark, lambda year: periods.period_label(year, 25), {1994: "1975 - 1999"}, "int"
    )
    with pytest.raises(ValueError, match="width"):
        periods.floor_to("year", 0)


def test_day_and_week_truncation_uses_utc(spark):
    sunday_night = datetime(2025, 1, 12, 23, 59, 59, 999_999, timezone.utc)
    monday = datetime(2025, 1, 13, tzinfo=timezone.utc)
    pre_epoch = datetime(1969, 12, 31, 12, tzinfo=timezone.utc)
    timestamps = [sunday_night, monday, pre_epoch]
    week_starts = [date(2025, 1, 6), date(2025, 1, 13), date(1969, 12, 29)]
    assert_maps(
        spark, periods.utc_day, {ts: ts.date() for ts in timestamps}, "timestamp"
    )
    assert_maps(
        spark, periods.utc_week_start, dict(zip(timestamps, week_starts)), "timestamp"
    )


def test_tokenizes_text_in_any_unicode_script(spark):
    accented = "cafe\N{COMBINING ACUTE ACCENT}"
    cases = {
        "The Road: the 2nd_road": ["the", "road", "2nd"],
        "ΟΔΟΣ οδος": ["οδοσ"],
        f"Гавань🎬ハーバー {accented}": ["гавань", "ハーバー", accented],
        "...": [],
    }
    assert_maps(spark, text.words, cases)


def test_aggregates_ignore_nulls(spark):
    rows = [
        ("a", "k2", 5),
        ("a", "k1", 5),
        ("a", "k0", None),
        ("a", "k3", 4),
        ("b", "k4", None),
    ]
    grouped = spark.createDataFrame(rows, "g string, key string, score int").groupBy(
        "g"
    )
    result = grouped.agg(argmax_key("key", "score"), sum_or_zero("score"))
    assert_rows(result, [("a", "k1", 14), ("b", None, 0)])
