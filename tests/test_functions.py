"""Tests for parsing dirty values, date arithmetic and exact rounding."""

import math
from datetime import date
from decimal import Decimal
from fractions import Fraction

import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from hirelake.functions import dates, measures, numbers, text
from hirelake.sources.exports import replace_null_tokens
from tests.support import collect_rows, create_df

# Maps each parser to its {raw input: expected output} cases.
PARSER_CASES = {
    dates.iso_date: {
        " 2024-02-29 ": date(2024, 2, 29),
        "0001-01-01": date(1, 1, 1),
        **dict.fromkeys(
            [
                "2023-02-29",
                "2024-2-9",
                "2024",
                "2024-02-09T",
                "2024-02-09\n",
                "0000-01-01",
                "9/2/2024",
                None,
            ]
        ),
    },
    dates.mixed_date: {
        **dict.fromkeys(
            ["2024-03-15", "15/03/2024", "03/15/2024", " 15/3/2024"], date(2024, 3, 15)
        ),
        "05/04/2024": date(2024, 4, 5),
        **dict.fromkeys(
            ["31/02/2024", "13/13/2024", "5/4/24", "005/4/2024", "TBD", None]
        ),
    },
    dates.is_ambiguous_date: {
        "5/4/2024": True,
        "5/5/2024": False,
        "15/4/2024": False,
        "2024-04-05": False,
        None: False,
    },
    dates.quarter_start: {
        " q4_1999": date(1999, 10, 1),
        "Q1_2031": date(2031, 1, 1),
        "Q5_2024": None,
        "Q1 2024": None,
    },
    numbers.whole_number: {
        " +4 ": 4,
        "-007": -7,
        "2147483647": 2**31 - 1,
        "2147483648": None,
        "4.0": None,
        "4\t": None,
    },
    numbers.money: {
        "12.345": Decimal("12.35"),
        "-12.345": Decimal("-12.35"),
        **dict.fromkeys(["1,000", "1e3", "9999999999.995", "confidential"]),
    },
    numbers.spreadsheet_count: {
        "50.0": 50,
        "50.7": 50,
        "50.96": 51,
        "-3.9": -3,
        "tbd": None,
        "1000000000": None,
    },
    numbers.typed_amount: {
        **dict.fromkeys(
            ["EUR52,500", "€52,500", "52.500", "52.5K", "52 500 pln", "$ 52.500"],
            Decimal(52_500),
        ),
        "52500.50": Decimal("52500.50"),
        "1,052.505": Decimal("1052.51"),
        "52.500k": Decimal(52_500),
        "1.2345649k": Decimal("1234.56"),
        **dict.fromkeys(
            ["n/a", "50-60k", "-5", "1.234.567", "99999999999", "5kk", " ", None]
        ),
    },
    text.yes_no: {" TRUE ": True, "1": False, "yes": False, None: False},
    text.folded: {" ŽYDRĖ ": "žydrė", "\tA": "\ta"},
    text.without_accents: {"žydrė öl": "zydre ol", "олена": "олена"},
    text.stage_order: {"Applied": 0, "Hired": 10, "hired": None, None: None},
}


@pytest.mark.parametrize("reader", PARSER_CASES, ids=lambda reader: reader.__name__)
@pytest.mark.parametrize("ansi", ["true", "false"])
def test_parsers_return_expected_values(spark, reader, ansi):
    session = spark.newSession()
    session.conf.set("spark.sql.ansi.enabled", ansi)
    raw_df = create_df(
        session, "cell string", [[raw_value] for raw_value in PARSER_CASES[reader]]
    )
    assert (
        dict(collect_rows(raw_df.select("cell", reader("cell").alias("value"))))
        == PARSER_CASES[reader]
    )


def test_only_exact_null_tokens_become_null(spark):
    raw_df = create_df(
        spark,
        "cell string",
        [[""], ["nan"], ["None"], ["NA"], [" "], ["NaN"], ["None "]],
    )
    assert [value for (value,) in collect_rows(replace_null_tokens(raw_df))] == [
        None,
        None,
        None,
        "NA",
        " ",
        "NaN",
        "None ",
    ]


def test_weeks_start_on_sunday_and_month_diff_counts_boundaries(spark):
    days = [
        date(2023, 1, 1),
        date(2023, 12, 31),
        date(2024, 1, 6),
        date(2024, 1, 7),
        date(2024, 2, 1),
    ]
    start_date = lit(date(2024, 1, 31))
    result_df = create_df(spark, "day date", zip(days)).select(
        dates.week_number("day").alias("week"),
        dates.month_diff(start_date, "day").alias("months"),
    )
    assert collect_rows(result_df) == [(1, -12), (53, -1), (1, 0), (2, 0), (5, 1)]


def test_shift_months_and_quarter_ends():
    assert dates.shift_months(date(2025, 8, 31), -6) == date(2025, 2, 28)
    assert dates.quarter_ends(date(2024, 12, 31), date(2025, 6, 29)) == [
        date(2024, 12, 31),
        date(2025, 3, 31),
    ]


def test_composite_keys_do_not_collide(spark):
    key_parts_df = create_df(
        spark,
        "a string, b string",
        [("ab", "c"), ("a", "bc"), ("a||", ""), ("a", "||"), ("a", None)],
    )
    keys = [
        key
        for (key,) in collect_rows(
            key_parts_df.select(text.composite_key("a", "b").alias("key"))
        )
    ]
    assert len(set(keys)) == 5 and keys[-1] is None


def _half_away(value: Fraction) -> int:
    return int(math.copysign(math.floor(abs(value) + Fraction(1, 2)), value))


@settings(max_examples=8, deadline=None, database=None)
@given(
    st.lists(
        st.tuples(
            st.integers(-(10**13), 10**13), st.integers(-(10**12), 10**12).filter(bool)
        ),
        min_size=40,
    )
)
@example(
    [
        (numerator, denominator)
        for numerator in range(-45, 46)
        for denominator in (-20, 2, 4, 20, 3)
    ]
)
@example([(10**12 * 5 + offset, 2 * 10**12) for offset in (-1, 0, 1)])
def test_rounded_ratio_matches_exact_fraction_rounding(spark, pairs):
    numerator = col("top")
    denominator = col("bottom")
    modes = [(places, half_even) for places in (0, 1) for half_even in (False, True)]
    rounded_df = create_df(spark, "top long, bottom long", pairs).select(
        *(
            measures.rounded_ratio(numerator, denominator, *mode).alias(str(mode))
            for mode in modes
        )
    )
    for pair, actual in zip(pairs, collect_rows(rounded_df), strict=True):
        expected = [
            (round if half_even else _half_away)(Fraction(*pair) * 10**places)
            / 10**places
            for places, half_even in modes
        ]
        assert list(actual) == expected


@pytest.mark.parametrize(
    ("values", "mean", "stdev"),
    [
        ([1, 2], 1, 0.7),
        ([-1, -2], -1, 0.7),
        ([7], 7, None),
        ([], None, None),
        ([1] + [0] * 15, 0, 0.3),
    ],
)
def test_truncated_mean_and_rounded_stdev(spark, values, mean, stdev):
    x = col("x")
    summary_df = create_df(spark, "x int", zip(values)).agg(
        measures.truncated_mean(x).alias("mean"),
        measures.rounded_stdev(count(x), F.sum(x), F.sum(x * x), places=1).alias(
            "stdev"
        ),
    )
    assert collect_rows(summary_df) == [(mean, stdev)]
