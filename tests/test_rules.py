"""Tests for the column-level business rules, using hand-computed expected values."""

import math
from datetime import date
from decimal import ROUND_HALF_EVEN, ROUND_HALF_UP, Context, Decimal

import numpy as np
import pytest
from pyspark.sql.functions import array, col, lit

from carestrata.domain import LabTest
from carestrata.functions import labs, numbers, patients, visits
from carestrata.functions.dates import month_index_to_date, month_index
from carestrata.functions.text import fill_template
from carestrata.functions.vectors import is_valid_vector
from carestrata.operators.frames import create_local_df

AS_OF = date(2024, 12, 31)


@pytest.fixture
def evaluate(spark):
    def apply_rule(rule, data_type, values):
        df = create_local_df(
            spark, [(value,) for value in values], f"value {data_type}"
        )
        return [result for (result,) in df.select(rule(col("value"))).collect()]

    return apply_rule


def test_age_counts_calendar_years(evaluate):
    birth_dates = [date(2000, 12, 31), None]
    ages = evaluate(
        lambda dob: patients.age_years(dob, date(2024, 1, 1)), "date", birth_dates
    )
    assert ages == [24, None]


def test_tenure_counts_month_boundaries_up_to_the_as_of_date(evaluate):
    start = lit(date(2024, 1, 31))
    end_dates = [date(2024, 2, 1), date(2023, 12, 31), None]
    tenures = evaluate(
        lambda end: patients.tenure_months(start, end, AS_OF), "date", end_dates
    )
    assert tenures == [1, -1, 11]


def test_month_index_round_trips_to_month_start(evaluate):
    dates = [date(1900, 1, 31), date(2024, 12, 1)]
    month_starts = evaluate(
        lambda day: month_index_to_date(month_index(day)), "date", dates
    )
    assert month_starts == [date(1900, 1, 1), date(2024, 12, 1)]


@pytest.mark.parametrize(
    ("rule", "kind", "expected"),
    [
        (
            patients.age_band,
            "bigint",
            {
                17: "18-24",
                24: "18-24",
                25: "25-34",
                44: "35-44",
                54: "45-54",
                55: "55+",
                None: "55+",
            },
        ),
        (
            patients.tenure_cohort,
            "bigint",
            {
                -1: "0-3 months",
                3: "3-6 months",
                6: "6-12 months",
                12: "1-2 years",
                24: "2+ years",
                None: "2+ years",
            },
        ),
        (
            patients.hrt_category,
            "string",
            {
                "Testosterone + Estradiol": "Feminising HRT",
                "Testosterone (Gel/Patch)": "Masculinising HRT",
                "estradiol": "No HRT / Other",
                None: "No HRT / Other",
            },
        ),
        (
            patients.is_churned,
            "string",
            {"Canceled": True, "cancelled": False, None: False},
        ),
        (
            visits.visit_category,
            "string",
            {
                "Intake": "Onboarding",
                "Urgent HRT": "HRT Management",
                "Mental Health": "Behavioural Health",
                "Urgent": "Urgent Care",
                "Lab Review": "Administrative",
                None: "Administrative",
            },
        ),
        (
            labs.is_measured,
            "float",
            {-0.1: False, math.nan: False, 0.0: True, math.inf: True, None: None},
        ),
        (
            lambda value: labs.is_in_target(value, lit(100.0), lit(200.0)),
            "double",
            {100.0: True, 200.0: True, 200.5: False, None: False},
        ),
        (
            lambda value: labs.range_flag(value, lit(3.5), lit(5.5)),
            "double",
            {3.4: "Low", 3.5: "Normal", 5.5: "Normal", 5.6: "High"},
        ),
        (
            lambda last_lab_date: labs.is_lab_overdue(last_lab_date, AS_OF),
            "date",
            {date(2024, 10, 2): False, date(2024, 10, 1): True, None: True},
        ),
        (
            lambda flag: labs.has_out_of_range(lit("Normal"), flag),
            "string",
            {"Normal": False, "normal": True, None: False},
        ),
        (
            numbers.whole_number_text,
            "double",
            {
                82.5: "83",
                -49.5: "-50",
                -0.25: "0",
                1e10: "10000000000",
                math.inf: None,
                None: None,
            },
        ),
        (
            lambda value: numbers.whole_number_text(value, half_even=True),
            "double",
            {
                82.5: "82",
                -49.5: "-50",
                -1e22: "-10000000000000000000000",
                math.nan: None,
            },
        ),
        (
            lambda value: fill_template("{{{text}}} {value}", text=lit("{value} %s")),
            "int",
            {1: "{{value} %s} 1", None: None},
        ),
    ],
)
def test_rule_edge_cases(evaluate, rule, kind, expected):
    assert evaluate(rule, kind, expected) == list(expected.values())


@pytest.mark.parametrize("mode", [ROUND_HALF_UP, ROUND_HALF_EVEN])
def test_format_one_decimal_matches_exact_decimal_rounding(evaluate, mode):
    rng = np.random.default_rng(1)
    samples = [
        np.arange(0, 30, 0.05),
        10 ** rng.uniform(-3, 38, 400),
        [np.finfo("f4").max],
    ]
    values = np.concatenate(samples).astype(np.float32).astype(float).tolist()
    expected = [
        str(Decimal(v).quantize(Decimal("0.1"), mode, Context(prec=50))) for v in values
    ]

    def format_value(value):
        return numbers.format_one_decimal(value, half_even=mode == ROUND_HALF_EVEN)

    assert evaluate(format_value, "double", [*values, math.inf, None]) == [
        *expected,
        "inf",
        None,
    ]


def test_lab_ranges_can_be_overridden(evaluate):
    custom_tests = [LabTest("Testosterone", "ng/dL", normal=None, target=(400, 700))]
    bounds = evaluate(
        lambda c: array(*labs.lab_bounds(c, custom_tests)),
        "string",
        ["Testosterone", "x"],
    )
    assert bounds == [[None, None, 400.0, 700.0], [None] * 4]


def test_only_complete_finite_vectors_are_valid(evaluate):
    vectors = [
        [1, 2],
        [1],
        [],
        None,
        [1, None],
        [1, math.nan],
        [math.inf, 1],
        [-math.inf, 1],
    ]
    valid_flags = evaluate(
        lambda vector: is_valid_vector(vector, 2), "array<float>", vectors
    )
    assert [bool(flag) for flag in valid_flags] == [True] + [False] * 7
