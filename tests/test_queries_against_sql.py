"""Compare queries with their DuckDB reference SQL on typical, edge-case and empty datasets."""

from __future__ import annotations

import pytest

from gridlake.queries import layers, quality, reports, sql, streams
from tests import samples
from tests.comparing import assert_matches_sql

QUERIES = [
    query
    for module in (layers, streams, quality, reports)
    for name, query in vars(module).items()
    if name in sql.names() and query.__module__ == module.__name__
]


@pytest.fixture(scope="module")
def usual(data_root):
    return data_root / "sf0.01"


@pytest.fixture(scope="module")
def awkward(tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("awkward")
    contents = {"a.csv": "é\n", "b.csv": "é", "b.txt": "é\n", "c.csv": "é\n"}
    contents |= {"d.csv": "é", "e.csv": ""}
    files = {f"data/incoming/{name}": text for name, text in contents.items()}
    datasets = {
        "reading_history": samples.edge_case_history(seed=1),
        "raw_readings": samples.edge_case_bronze(seed=1),
        "file_notices": samples.edge_case_notices(),
        "file_events": samples.edge_case_events(),
        "inbox_files": [
            {
                "file_id": index,
                "grid_id": index // 4,
                "filepath": path,
                "csv_text": text,
            }
            for index, (path, text) in enumerate(files.items())
        ],
    }
    for name, rows in datasets.items():
        samples.add_to_dataset(data_dir, name, rows[::2])
        samples.add_to_dataset(data_dir, name, rows[1::2])
    return data_dir


@pytest.fixture(scope="module")
def empty(tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("empty")
    for name in samples.SCHEMAS:
        samples.add_to_dataset(data_dir, name, [])
    return data_dir


@pytest.mark.parametrize("query", QUERIES, ids=lambda query: query.__name__)
@pytest.mark.parametrize("data", ["usual", "awkward", "empty"])
def test_query_matches_reference_sql(spark, request, data, query):
    data_dir = request.getfixturevalue(data)
    assert_matches_sql(query(spark, str(data_dir)), query.__name__, data_dir)
