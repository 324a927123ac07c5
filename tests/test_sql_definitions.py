"""Test that every query with a SQL definition returns the same rows as DuckDB, regardless of dataset or plan."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from hirelake.catalog import QUERIES
from hirelake.plans.refresh import refresh
from hirelake.settings import DEFAULTS
from hirelake.sources.lookups import Lookups
from hirelake.sources.warehouse import Warehouse
from tests.definitions import build_sql_statements
from tests.support import assert_same_rows, run_sql, write_csv_exports

DEFINITIONS = build_sql_statements(QUERIES)

# Fixture names per scenario: (Spark session, Spark query input directory, reference SQL input directory).
SCENARIOS = {
    "sample": ("spark", "sample_dir", "sample_dir"),
    "odd rows, salted": ("salting_spark", "odd_dir", "odd_dir"),
    "odd rows, from a warehouse": ("spark", "odd_warehouse_dir", "odd_dir"),
    "no rows": ("spark", "empty_dir", "empty_dir"),
}


@pytest.fixture(scope="module")
def odd_warehouse_dir(spark, odd_dir, tmp_path_factory):
    warehouse = Warehouse(spark, tmp_path_factory.mktemp("warehouse"))
    csv_dir = write_csv_exports(tmp_path_factory.mktemp("csv"), odd_dir)
    refresh(csv_dir, warehouse, DEFAULTS.as_of, lookups=Lookups(spark, odd_dir))
    return warehouse.root


@pytest.fixture(scope="module", params=SCENARIOS)
def situation(request):
    """Yield futures for the selected queries, keyed by name, and the input directory for the reference SQL.

    The queries run concurrently because each is too small to use all cores.
    """
    session, query_dir, sql_dir = map(request.getfixturevalue, SCENARIOS[request.param])
    items = (item for item in request.session.items if "situation" in item.fixturenames)
    selected_names = dict.fromkeys(item.callspec.params["name"] for item in items)

    def run_query(name):
        result_df = QUERIES[name](session, query_dir)
        return result_df.columns, result_df.collect()

    with ThreadPoolExecutor(max_workers=6) as pool:
        yield {name: pool.submit(run_query, name) for name in selected_names}, sql_dir
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", DEFINITIONS)
def test_query_matches_sql_definition(situation, name):
    futures, sql_dir = situation
    expected_columns, expected_rows = run_sql(DEFINITIONS[name], sql_dir)
    columns, rows = futures[name].result()
    assert columns == expected_columns
    assert_same_rows(rows, expected_rows)


@pytest.mark.parametrize("name", sorted(set(QUERIES) - set(DEFINITIONS)))
def test_query_without_sql_definition_runs(situation, name):
    futures, _ = situation
    columns, _ = futures[name].result()
    assert columns


@pytest.mark.parametrize("name", DEFINITIONS)
def test_sql_definition_returns_rows_for_edge_case_data(odd_dir, name):
    _, rows = run_sql(DEFINITIONS[name], odd_dir)
    assert rows, "two empty results would match without proving anything"
