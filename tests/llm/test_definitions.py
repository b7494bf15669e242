"""Check the exact operators against their SQL definitions in DuckDB. Edge-case texts are synthetic."""

import random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from carestrata.definitions import build_definition_sql
from carestrata.llm import queries
from tests.llm.support import EDGE_CASE_TEXTS, random_words
from tests.support import assert_matches_sql


@pytest.fixture(scope="module")
def odd_folder(tmp_path_factory) -> str:
    """Write an edge-case dataset: overlapping excerpts of one text, with null and duplicate IDs and rows."""
    rng = random.Random(0)
    folder = tmp_path_factory.mktemp("odd")
    words = random_words(rng, 900)
    bounds = [
        (start, start + rng.randrange(90)) for start in rng.choices(range(900), k=40)
    ]
    texts = [
        " ".join(words[start:stop]) for start, stop in bounds
    ] + EDGE_CASE_TEXTS * 2
    doc_ids = rng.choices([None, *range(30)], k=len(texts))
    benchmark_items = {
        "item_id": [10, 9, 9, None, 3, 4],
        "text": [
            "-".join(words[:300]).upper(),
            " ".join(words[100:400]),
            "a",
            "1 2",
            None,
            "?",
        ],
    }
    pq.write_table(
        pa.table({"doc_id": doc_ids, "text": texts}), folder / "documents.parquet"
    )
    pq.write_table(pa.table(benchmark_items), folder / "benchmark.parquet")
    return str(folder)


@pytest.mark.parametrize(
    "name", ["near_duplicates", "benchmark_overlap", "repeated_passages"]
)
@pytest.mark.parametrize("case", ["sample", "odd"])
def test_query_matches_sql_definition(spark, request, name, case):
    folder = request.getfixturevalue(f"{case}_folder")
    assert_matches_sql(
        getattr(queries, name)(spark, folder), build_definition_sql(name), folder
    )
