"""Test the column expressions against hand-computed results."""

from __future__ import annotations

import csv
import io
import math

import pytest
from hypothesis import given
from hypothesis import settings as hypothesis_settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit, transform

from epiweave.functions import csv_text, dates, geography, measures
from epiweave.functions.columns import recode
from epiweave.functions.windows import SeriesWindow
from tests.support import day, create_df, get_physical_plan, collect_sorted_rows

SERIES = SeriesWindow(["place"])


def evaluate_over_series(spark, data_type, values, expression):
    """Evaluate ``expression`` over a daily series with ``values`` in column ``v``, returning results in date order."""
    df = create_df(
        spark,
        f"place string, date date, v {data_type}",
        [("a", day("01-01", n), v) for n, v in enumerate(values)],
    )
    return [
        value
        for _, value in collect_sorted_rows(
            df.repartition(3).select("date", expression)
        )
    ]


def check(spark, data_type, column_fn, expected: dict):
    assert (
        dict(
            zip(
                expected,
                evaluate_over_series(spark, data_type, expected, column_fn(col("v"))),
            )
        )
        == expected
    )


def test_county_codes_are_zero_padded_but_never_truncated(spark):
    codes = {
        "1001": "01001",
        "1001.0": "01001",
        "110009.0": "110009",
        "36005,36061": "36005,36061",
        None: None,
    }
    check(spark, "string", geography.county_code, codes)


def test_county_lists_are_split_and_normalized(spark):
    check(
        spark,
        "string",
        geography.county_codes,
        {"7001, 07001,,7003.0": ["07001", "07003"], " , ": [], None: None},
    )


def test_county_labels_render_null_parts_as_na(spark):
    check(
        spark,
        "string",
        lambda v: geography.county_label(v, lit("Ohio")),
        {"Lake": "Lake, Ohio", None: "NA, Ohio"},
    )


def test_recoding_does_not_chain(spark):
    check(
        spark,
        "string",
        lambda v: recode(v, {"a": "b", "b": "c"}),
        {"a": "b", "b": "c", "A": "A", None: None},
    )


def test_weeks_end_on_saturday(spark):
    check(
        spark,
        "date",
        dates.week_ending,
        {day("08-05"): day("08-05"), day("08-06"): day("08-12"), None: None},
    )


def test_seasons_start_in_october(spark):
    check(spark, "date", dates.season, {day("09-30"): 2022, day("10-01"): 2023})


def test_only_valid_dates_are_parsed(spark):
    fields = {
        "2023-05-06T00:00:00.000": day("05-06"),
        "2023-02-30": None,
        "2023-5-6": None,
        "2023": None,
    }
    check(spark, "string", csv_text.leading_date, fields)
    headers = {
        "1/9/23": day("01-09"),
        "01/09/2023": day("01-09"),
        "2/30/23": None,
        "FIPS": None,
    }
    check(spark, "string", csv_text.header_date, headers)


def test_only_valid_numbers_are_parsed(spark):
    check(
        spark,
        "string",
        csv_text.finite_number,
        {"-1.5": -1.5, "12,5": None, "NaN": None, "5d": None, "1e999": None},
    )
    integers = {
        "7": 7,
        "7.0": 7,
        "9007199254740993.0": 9007199254740993,
        "7.5": None,
        "9" * 30: None,
    }
    check(spark, "string", csv_text.whole_number, integers)


def test_strict_and_lenient_sums(spark):
    df = create_df(
        spark, "g bigint, v bigint", [(1, 1), (1, 2), (2, 1), (2, None), (3, None)]
    )
    sums_df = df.groupBy("g").agg(
        measures.strict_sum("v"),
        measures.lenient_sum("v"),
        measures.has_multiple_values("v"),
    )
    assert collect_sorted_rows(sums_df) == [
        (1, 3, 3, True),
        (2, None, 1, True),
        (3, None, 0, False),
    ]


def test_correlation_with_a_constant_is_null(spark):
    df = create_df(
        spark,
        "g bigint, x double, y double",
        [(1, 0.1, 1), (1, 0.1, 2), (2, 1, 4), (2, 2, 2), (3, 1, 1)],
    )
    assert collect_sorted_rows(df.groupBy("g").agg(measures.correlation("x", "y"))) == [
        (1, None),
        (2, -1),
        (3, None),
    ]


def test_percent_change_from_zero(spark):
    changes = evaluate_over_series(
        spark, "double", [10, 15, 0, 0, 5, 0, -5, None, 1], SERIES.percent_change("v")
    )
    assert changes == [None, 50, -100, None, math.inf, -100, -math.inf, None, None]


def test_null_propagates_only_to_rolling_windows_containing_it(spark):
    means = evaluate_over_series(
        spark, "bigint", [1, 2, 3, 4, None, 6, 7, 8], SERIES.rolling_mean("v", 3)
    )
    assert means == [None, None, 2, 3, None, None, None, 7]


def test_differences_keep_negative_corrections(spark):
    assert evaluate_over_series(
        spark, "bigint", [0, 3, 2, None, 5], SERIES.difference("v")
    ) == [None, 3, -1, None, None]


def test_forward_and_backward_fill(spark):
    values = [None, "a", None, "b", None]
    assert evaluate_over_series(spark, "string", values, SERIES.fill_forward("v")) == [
        None,
        "a",
        "a",
        "b",
        "b",
    ]
    assert evaluate_over_series(spark, "string", values, SERIES.fill_backward("v")) == [
        "a",
        "a",
        "b",
        "b",
        None,
    ]


def test_great_circle_distance_between_antipodal_points(spark):
    distance = geography.great_circle_km(lit(10.0), lit(20.0), lit(-10.0), col("v"))
    assert evaluate_over_series(spark, "double", [-160], distance) == [
        pytest.approx(math.pi * 6371)
    ]


def split_pages(spark, bodies):
    records = csv_text.records(col("v"))
    fields = transform(
        records, lambda record: transform(csv_text.fields(record), csv_text.unquote)
    )
    return evaluate_over_series(spark, "string", bodies, fields)


@hypothesis_settings(max_examples=15, deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        st.lists(st.text('ab ,"\r\né', max_size=6), min_size=2, max_size=4),
        min_size=5,
        max_size=30,
    )
)
def test_csv_text_round_trip(spark, records):
    buffer = io.StringIO()
    csv.writer(buffer).writerows(records)
    assert split_pages(spark, [buffer.getvalue()]) == [records]


def test_parses_field_with_many_escaped_quotes(spark):
    assert split_pages(spark, ['a,"' + 'x""' * 200_000 + '"']) == [
        [["a", 'x"' * 200_000]]
    ]


def test_forward_and_backward_fill_share_one_sort_on_long_series(spark):
    window = SeriesWindow(["place"], ["id"])
    df = spark.range(20_000).selectExpr(
        "id", "id div 10000 AS place", "if(id % 3000 = 0, id, NULL) AS v"
    )
    filled_df = df.select("id", window.fill_forward("v"), window.fill_backward("v"))
    fill_candidates = ((n, n - n % 3000, n + -n % 3000) for n in range(20_000))
    assert collect_sorted_rows(filled_df) == [
        (n, *(v if v // 10_000 == n // 10_000 else None for v in values))
        for n, *values in fill_candidates
    ]
    assert get_physical_plan(filled_df).count("Sort [") == 1
