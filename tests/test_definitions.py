"""Check that each query with a SQL definition matches the result of running that SQL in DuckDB."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from carestrata.cli import discover_queries
from carestrata.definitions import list_definition_names, build_definition_sql
from tests.support import LARGE_INPUT_SETTINGS, assert_matches_sql

QUERIES = discover_queries()
DEFINED_QUERY_NAMES = sorted(set(QUERIES) & list_definition_names())

# Maps each case to its folder fixture name and Spark session settings.
CASES = {
    "sample": ("sample_folder", {}),
    "awkward": ("awkward_folder", {}),
    "awkward as if large": ("awkward_folder", LARGE_INPUT_SETTINGS),
    "empty": ("empty_folder", {}),
}


@pytest.fixture(scope="module")
def comparisons(request, spark):
    """Run the selected comparisons in a thread pool, since each one leaves most cores idle."""
    folders = {
        case: request.getfixturevalue(fixture) for case, (fixture, _) in CASES.items()
    }

    def compare(name: str, case: str) -> None:
        session = spark.newSession()
        for setting, value in CASES[case][1].items():
            session.conf.set(setting, str(value))
        result_df = QUERIES[name](session, folders[case])
        if name in DEFINED_QUERY_NAMES:
            assert_matches_sql(result_df, build_definition_sql(name), folders[case])
        else:
            result_df.collect()

    selected_params = [
        item.callspec.params
        for item in request.session.items
        if item.path == request.path
    ]
    with ThreadPoolExecutor(6) as pool:
        yield {
            (p["name"], p["case"]): pool.submit(compare, **p) for p in selected_params
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", sorted(set(QUERIES) - set(DEFINED_QUERY_NAMES)))
@pytest.mark.parametrize("case", ["awkward as if large", "empty"])
def test_query_without_sql_definition_runs(comparisons, name, case):
    comparisons[name, case].result()
