"""Test column expressions against plain Python reference implementations."""

import csv
import datetime as dt
import io
from decimal import ROUND_HALF_UP, Decimal
from fractions import Fraction
from itertools import pairwise

from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import transform

from rooftree.functions.cells import (
    cell_fault,
    csv_fields,
    split_csv_lines,
    is_amount,
    is_missing,
    parse_amount,
)
from rooftree.functions.headers import DEFAULT_HEADER_RULES, HeaderRules
from rooftree.functions.money import from_cents, quotient_sort_key, to_cents
from rooftree.functions.months import (
    calendar_year,
    month_end,
    month_number,
    month_number_of,
    month_of_year,
)
from rooftree.runtime.session import create_small_dataframe
from tests import support

few_examples = settings(max_examples=8, deadline=None, derandomize=True, database=None)
MAX_CENTS = 10**12 - 1


def evaluate(spark, values, data_type, *column_fns):
    df = create_small_dataframe(
        spark, [(value,) for value in values], f"value {data_type}"
    )
    return [
        tuple(row)
        for row in df.select(
            *[column_fn(df.value) for column_fn in column_fns]
        ).collect()
    ]


@few_examples
@given(
    st.lists(
        st.from_regex(
            r" ?[+-]?[0-9]{1,12}(\.[0-9]{0,5})?([eE][+-]?[0-9])? ?", fullmatch=True
        ),
        min_size=40,
    )
)
def test_numbers_round_half_away_from_zero_or_overflow(spark, cells):
    rounded = [Decimal(cell).quantize(Decimal("0.01"), ROUND_HALF_UP) for cell in cells]
    expected = [
        (amount, True, None) if abs(amount) < 10**10 else (None, False, "overflow")
        for amount in rounded
    ]
    assert (
        evaluate(spark, cells, "string", parse_amount, is_amount, cell_fault)
        == expected
    )


def test_parses_extreme_exponents_without_expansion(spark):
    cells = [
        "0e999999999",
        "1e-999999999",
        "1e-99999999999999",
        "1e999999999",
        "1e99999999999999",
        "0" * 50 + "1",
    ]
    assert evaluate(spark, cells, "string", parse_amount, cell_fault) == [
        *[(0, None)] * 3,
        *[(None, "overflow")] * 2,
        (1, None),
    ]


@few_examples
@given(st.lists(st.text("01.eE+- naN/", max_size=5) | st.none(), min_size=60))
def test_every_cell_is_exactly_one_of_missing_valid_or_invalid(spark, cells):
    results = evaluate(
        spark,
        cells,
        "string",
        is_missing,
        is_amount,
        lambda cell: cell_fault(cell).isNotNull(),
    )
    assert all(sum(flags) == 1 for flags in results)


@few_examples
@given(
    st.lists(
        st.lists(st.text('a,"\\ é', max_size=6), min_size=1, max_size=5), min_size=20
    )
)
@example([['"' * 20_000, "x" * 100_000 + ","]])
def test_csv_fields_round_trip(spark, records):
    buffer = io.StringIO()
    csv.writer(buffer).writerows(records)
    assert evaluate(
        spark,
        [buffer.getvalue()],
        "string",
        lambda text: transform(split_csv_lines(text), csv_fields),
    ) == [(records,)]


def test_classifies_headers_by_name(spark):
    expected = {
        **dict.fromkeys(
            ["2020-01-31", "2020/01/31", "20200131", "1/31/2020"],
            ("month", dt.date(2020, 1, 31)),
        ),
        **dict.fromkeys(["2020-01", "2020"], ("month", dt.date(2020, 1, 1))),
        **dict.fromkeys(["Metro", "Jan 2020", "", "--", "2020-x"], ("id", None)),
        **dict.fromkeys(
            ["2020-13-01", "2021-02-29", "Area-Code", "202001", "0000", "001/2/2020"],
            ("bad_month", None),
        ),
    }
    assert (
        dict(
            zip(
                expected,
                evaluate(
                    spark,
                    expected,
                    "string",
                    DEFAULT_HEADER_RULES.role,
                    DEFAULT_HEADER_RULES.date,
                ),
            )
        )
        == expected
    )


def test_explicit_id_columns_and_formats_override_header_inference(spark):
    rules = HeaderRules(id_columns=("Area-Code", "2020"), extra_formats=("MMM yyyy",))
    assert evaluate(
        spark,
        ["Area-Code", "2020", "fEB 2020", "Metro"],
        "string",
        rules.role,
        rules.date,
    ) == [
        ("id", None),
        ("id", None),
        ("month", dt.date(2020, 2, 1)),
        ("bad_month", None),
    ]


def test_month_numbers_convert_back_to_calendar_dates(spark):
    days = [
        dt.date(1899, 12, 1),
        dt.date(1969, 12, 31),
        dt.date(1970, 1, 1),
        dt.date(2020, 2, 3),
        dt.date(2100, 2, 1),
    ]
    months_df = create_small_dataframe(
        spark, [(day,) for day in days], "day date"
    ).select(month_number("day").alias("month"))
    calendar_df = months_df.select(
        "month", month_end("month"), calendar_year("month"), month_of_year("month")
    )
    assert [tuple(row) for row in calendar_df.collect()] == [
        (
            month_number_of(day),
            support.month_end(day.year, day.month),
            day.year,
            day.month,
        )
        for day in days
    ]


@few_examples
@given(st.lists(st.integers(-MAX_CENTS, MAX_CENTS), min_size=100))
@example([MAX_CENTS, -MAX_CENTS, 0, 1, 29, 115])
def test_amounts_and_cents_convert_exactly(spark, cents):
    converted = evaluate(
        spark, cents, "bigint", from_cents, lambda value: to_cents(from_cents(value))
    )
    assert converted == [(Decimal(value).scaleb(-2), value) for value in cents]


@few_examples
@given(
    st.lists(
        st.tuples(*[st.integers(1, 20) | st.integers(MAX_CENTS - 20, MAX_CENTS)] * 2),
        min_size=80,
    )
)
def test_quotient_sort_key_preserves_fraction_order_and_ties(spark, pairs):
    rows = (
        create_small_dataframe(spark, pairs, "a bigint, b bigint")
        .select("a", "b", *quotient_sort_key("a", "b"))
        .collect()
    )
    ordered = sorted((Fraction(a, b), key) for a, b, *key in rows)
    for (lower, lower_key), (higher, higher_key) in pairwise(ordered):
        assert lower_key == higher_key if lower == higher else lower_key < higher_key
