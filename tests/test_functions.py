import math
import random
from datetime import date
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql.functions import col

from ledgerloom.functions.dates import parse_date
from ledgerloom.functions.money import round_cents, round_half_even, to_integer_cents
from ledgerloom.functions.period import Days, Period
from ledgerloom.functions.text import clean_label, parse_csv_fields, null_if_marker
from ledgerloom.sources.tables import create_small_df


def evaluate(spark, expression, values, data_type="string"):
    return [
        row[0]
        for row in create_small_df(spark, zip(values), f"x {data_type}")
        .select(expression)
        .collect()
    ]


def test_parse_date_accepts_only_strict_year_month_day(spark):
    valid_dates = {
        "2024-02-29": date(2024, 2, 29),
        "2024-1-5": date(2024, 1, 5),
        "0001-01-01": date.min,
    }
    invalid_dates = [None, "", "2023-02-29", "2024-06", "24-1-5", "٢٠٢٤-1-5"]
    invalid_dates += ["2024-01-05 ", "2024-01-05\n", "2024-01-05T00"]
    assert evaluate(spark, parse_date("x"), valid_dates) == list(valid_dates.values())
    assert evaluate(spark, parse_date("x"), invalid_dates) == [None] * len(
        invalid_dates
    )


def test_clean_label_uppercases_and_trims_spaces_but_preserves_accents_and_tabs(spark):
    cases = {
        " méxico ": "MÉXICO",
        "web\t": "WEB\t",
        "   ": "",
        "a  b": "A  B",
        None: None,
    }
    assert evaluate(spark, clean_label("x"), cases) == list(cases.values())


def test_null_markers_require_exact_match(spark):
    assert evaluate(
        spark, null_if_marker("x"), ["", "NA", "#N/A", "None", "na", " NA"]
    ) == [None] * 4 + ["na", " NA"]


def test_parse_csv_fields_unquotes_values_and_rejects_malformed_quoting(spark):
    long_field = 'x"' * 50_000
    cases = {
        "a,, b": ["a", "", " b"],
        '"a,b","say ""hi""",': ["a,b", 'say "hi"', ""],
        '"' + long_field.replace('"', '""') + '"': [long_field],
        'a,"open': None,
        'a"b,c': None,
        '"a"b,c': None,
    }
    assert evaluate(spark, parse_csv_fields(col("x")), cases) == list(cases.values())


def test_cent_rounding_matches_decimal_half_up(spark):
    rng = random.Random(1)
    amounts = [
        1.005,
        -1.005,
        0.285,
        2.675,
        *(rng.randint(-(10**12), 10**12) / 1000 for _ in range(5000)),
    ]
    expected = [
        Decimal(repr(amount)).quantize(Decimal("0.01"), ROUND_HALF_UP)
        for amount in amounts
    ]
    assert evaluate(spark, round_cents("x"), amounts, "double") == [
        float(amount) for amount in expected
    ]
    assert evaluate(spark, to_integer_cents("x"), amounts, "double") == [
        int(amount * 100) for amount in expected
    ]


def test_round_half_even_ignores_floating_point_error(spark):
    midpoints = [
        midpoint + noise
        for midpoint in (43003.385, 43003.395)
        for noise in (-1e-8, 0, 1e-8)
    ]
    assert (
        evaluate(spark, round_half_even("x", 2), midpoints, "double")
        == [43003.38] * 3 + [43003.4] * 3
    )


def test_round_cents_avoids_negative_zero(spark):
    (zero,) = evaluate(spark, round_cents("x"), [-0.001], "double")
    assert math.copysign(1, zero) == 1


def test_date_string_filter_accepts_padded_and_unpadded_dates_in_range(spark):
    cases = {
        "2024-2-1": True,
        "2024-02-29": True,
        "2024-10-05": True,
        "2024-1-31": False,
        "2024-11-1": False,
    }
    assert evaluate(
        spark, Days.of_months(2024, 2, 10).may_hold_text("x"), cases
    ) == list(cases.values())


def test_period_lists_months_across_all_years():
    months = Period.of(2023, 2024).months
    assert (len(months), months[0], months[-1]) == (
        24,
        date(2023, 1, 1),
        date(2024, 12, 1),
    )


@pytest.mark.parametrize("last_day", [date(2023, 12, 31), date(2024, 6, 30)])
def test_period_rejects_reversed_range_or_partial_year(last_day):
    with pytest.raises(ValueError):
        Period(date(2024, 1, 1), last_day)
