"""Edge-case tests for row-level column expressions."""

import math
import sys
from datetime import date

import pytest
from pyspark.sql.functions import lit

from foldwright.functions import dates, hashing, metrics, numeric, text


@pytest.fixture
def apply(spark):
    """Return a function that evaluates an expression over the given values of column ``x``."""

    def evaluate(column, data_type: str, values: list) -> list:
        df = spark.createDataFrame([(value,) for value in values], f"x {data_type}")
        return [row[0] for row in df.select(column).collect()]

    return evaluate


def test_non_finite_numbers(apply):
    values = [1.5, None, math.nan, math.inf, -math.inf]
    max_float = sys.float_info.max
    assert apply(numeric.finite_or_null("x"), "double", values) == [
        1.5,
        None,
        None,
        None,
        None,
    ]
    assert apply(numeric.nan_to_number("x"), "double", values) == [
        1.5,
        0,
        0,
        max_float,
        -max_float,
    ]


def test_division_by_zero(apply):
    values = [2.0, -2.0, 0.0, None]
    assert apply(numeric.safe_divide("x", lit(0)), "double", values) == [None] * 4
    quotient_with_inf = numeric.safe_divide("x", lit(0), infinite=True)
    assert apply(quotient_with_inf, "double", values) == [
        math.inf,
        -math.inf,
        None,
        None,
    ]


def test_leading_digits(apply):
    values = [60371066.46, -123.9, 0.4, 9999.99, 1.2345e25, None]
    prefixes = apply(numeric.leading_digits("x", 4), "double", values)
    assert prefixes == [6037, 123, 0, 9999, 1234, None]


def test_format_decimals_avoids_scientific_notation(apply):
    formatted = apply(
        numeric.format_decimals("x", 5), "double", [1e-9, -2.5, 1e7, 1e40, None]
    )
    assert formatted == [
        "0.00000",
        "-2.50000",
        "10000000.00000",
        f"1{'0' * 40}.00000",
        None,
    ]
    assert apply(numeric.format_decimals("x", 5), "long", [2**62 + 1]) == [
        f"{2**62 + 1}.00000"
    ]


def test_epoch_seconds_use_utc_regardless_of_session_time_zone(apply, as_on_a_cluster):
    epoch_seconds = [0, -1, 1478129766]
    expected_dates = [date(1970, 1, 1), date(1969, 12, 31), date(2016, 11, 2)]
    assert apply(dates.utc_date("x"), "long", epoch_seconds) == expected_dates
    assert apply(dates.utc_hour("x"), "long", epoch_seconds) == [0, 23, 23]


def test_hour_distance_wraps_around_midnight(apply):
    assert apply(
        dates.circular_hour_distance("x", lit(23)), "tinyint", [0, 11, 12, 23]
    ) == [1, 12, 11, 0]


def test_portable_fold_uses_md5_of_decimal_id(apply):
    assert apply(hashing.portable_fold("x", 5), "long", [7]) == [1]


def test_log_loss_is_finite_for_zero_probability(apply):
    losses = apply(metrics.log_loss("x"), "double", [1.0, 0.0, None])
    assert losses == [0.0, pytest.approx(-math.log(1e-15)), None]


def test_text_cleaning_rules(apply):
    # Synthetic questions, at least one for each rule.
    cases = {
        "Pay 10k now": "pay 10000 now",
        "a;b<c?d": "a;b<c d",
        "Why?": "why ",
        " \tWhat's  Bob's\n": "what is bob ",
        "I'm sure we've, they're, he'd, it'll": "i am sure we have they are he would it will ",
        "can't won't": "cannot wo not ",
        "a!b^c+d-e=f:g/h'z": "a ! b ^ c + d - e = f : g h z",
        "so e.g. the U.S. b.g. noise": "so eg the american bg noise",
        "on 9/11 an E-Mail by J K": "on911an email by jk",
        "x e  g y e ? g z": "x eg y e g z",
        "Café K İ": "caf ",
        None: "",
    }
    assert apply(text.clean_text("x"), "string", list(cases)) == list(cases.values())


def test_stop_words_are_removed_before_splitting_punctuation(apply):
    assert apply(
        text.clean_text("x", ["the", "that"]), "string", ["The cat, that?"]
    ) == ["cat that "]


def test_accents_and_ligatures_are_decomposed(apply):
    values = ["plain", "résidence", "résidence", "ﬂoor", None]
    expected = ["plain", "residence", "residence", "floor", ""]
    assert apply(text.strip_accents("x"), "string", values) == expected
