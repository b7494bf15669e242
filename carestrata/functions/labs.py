"""Column expressions for lab results."""

import operator
from collections.abc import Sequence
from datetime import date
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import isnan, when

from carestrata.domain import LAB_TESTS, RECENT_DAYS, LabTest
from carestrata.functions.categories import is_true, map_values
from carestrata.functions.dates import recent_window_start


def is_measured(value: Column) -> Column:
    """Check whether a value is a valid measurement: non-negative and not NaN."""
    return (value >= 0) & ~isnan(value)


def is_abnormal(flag: Column) -> Column:
    """Check whether the laboratory flagged a result as outside its reference range."""
    return flag.isin("High", "Low")


def has_standard_unit(
    test_name: Column, unit: Column, tests: Sequence[LabTest] = LAB_TESTS
) -> Column:
    """Check whether a result is for one of ``tests`` and uses that test's standard unit."""
    return unit == map_values(test_name, {spec.name: spec.unit for spec in tests})


def lab_bounds(test_name: Column, tests: Sequence[LabTest] = LAB_TESTS) -> list[Column]:
    """Return the bounds of a test's reference and target ranges, null where undefined."""
    ranges = {
        "ref_range": {spec.name: spec.normal for spec in tests if spec.normal},
        "therapeutic_target": {spec.name: spec.target for spec in tests if spec.target},
    }
    return [
        map_values(
            test_name,
            {name: float(bounds[i]) for name, bounds in bounds_by_test.items()},
        )
        .cast("double")
        .alias(f"{prefix}_{suffix}")
        for prefix, bounds_by_test in ranges.items()
        for i, suffix in enumerate(("low", "high"))
    ]


def is_in_target(value: Column, low: Column, high: Column) -> Column:
    """Check whether a value is in the inclusive target range; false if there is no target."""
    return is_true(value.between(low, high))


def target_deviation(value: Column, low: Column, high: Column) -> Column:
    """Return the signed deviation from the target midpoint, or null if there is no target."""
    return value - (low + high) / 2


def range_flag(value: Column, low: Column, high: Column) -> Column:
    """Classify a value as ``Low``, ``High`` or ``Normal`` against an inclusive reference range."""
    return when(value < low, "Low").when(value > high, "High").otherwise("Normal")


def is_lab_overdue(
    last_lab_date: Column, as_of: date, days: int = RECENT_DAYS
) -> Column:
    """Check whether the latest lab date is null or more than ``days`` days before ``as_of``."""
    return ~is_true(last_lab_date >= recent_window_start(as_of, days))


def has_out_of_range(*flags: Column) -> Column:
    """Check whether any flag is non-null and not ``Normal``."""
    return is_true(reduce(operator.or_, (flag != "Normal" for flag in flags)))
