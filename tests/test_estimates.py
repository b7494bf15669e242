import numpy as np
import pytest

from carestrata.definitions import build_definition_sql
from carestrata.reports.queries import approx_lab_trends
from tests.support import connect_duckdb


@pytest.mark.parametrize("fixture", ["full_folder", "awkward_folder"])
def test_approx_lab_trends_stay_within_error_bounds(spark, request, fixture):
    folder = request.getfixturevalue(fixture)
    with connect_duckdb(folder) as connection:
        periods = connection.sql(build_definition_sql("exact_lab_periods")).fetchall()
    exact_by_key = {row[:3]: row[3:] for row in periods}
    estimates = approx_lab_trends(spark, folder).collect()
    assert len(estimates) == len(exact_by_key)
    for row in estimates:
        patient_count, values = exact_by_key[row[:3]]
        values = np.array(values)
        assert row.lab_count == len(values)
        assert abs(row.approx_patients - patient_count) <= max(2, 0.05 * patient_count)
        assert values.min() <= row.p05 <= row.p50 <= row.p95 <= values.max()
        for quantile, estimate in ((0.05, row.p05), (0.5, row.p50), (0.95, row.p95)):
            assert (values < estimate).sum() <= (quantile + 0.01) * len(values) + 1
            assert (values <= estimate).sum() >= (quantile - 0.01) * len(values) - 1
