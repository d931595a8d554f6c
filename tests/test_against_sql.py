"""Test that every query matches its reference SQL, if it has any, and handles empty input."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from railclock.queries.catalog import discover_queries
from railclock.queries.sql import statement, list_statement_names
from tests.comparison import assert_matches_sql, assert_same_table, run_sql

QUERIES = discover_queries()
QUERIES_WITH_SQL = [name for name in QUERIES if name in list_statement_names()]
# These queries return aggregate rows even when the input is empty.
EMPTY_INPUT_ROW_COUNTS = {
    "star_table_statistics": 6,
    "delay_frequency": 5,
    "approx_distinct_runs": 1,
}


@pytest.fixture(scope="module")
def folders(awkward_dir, empty_dir, data_root) -> dict[str, str]:
    return {
        "awkward": awkward_dir,
        "empty": empty_dir,
        "sample": str(data_root / "sf0.001"),
    }


@pytest.fixture(scope="module")
def results(request, spark, folders):
    """Provide a future per selected test case. Queries run concurrently because one small query leaves most cores idle."""

    def run_query(data: str, name: str):
        return QUERIES[name](spark, folders[data]).toArrow()

    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if request.fixturename in item.fixturenames
    ]
    with ThreadPoolExecutor(5) as pool:
        yield {
            (case["data"], case["name"]): pool.submit(run_query, **case)
            for case in selected_cases
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
@pytest.mark.parametrize("data", ["awkward", "sample"])
def test_query_matches_reference_sql(results, folders, data, name):
    expected = run_sql(statement(name), folders[data])
    assert_same_table(results[data, name].result(), expected)
    assert expected.num_rows > 0 or data == "sample"


@pytest.mark.parametrize("name", QUERIES)
@pytest.mark.parametrize("data", ["empty"])
def test_query_handles_empty_input(results, data, name):
    assert results[data, name].result().num_rows == EMPTY_INPUT_ROW_COUNTS.get(name, 0)


@pytest.mark.parametrize("table", ["time_fact", "position_fact", "route_stop_dim"])
def test_table_matches_reference_sql_excluding_hash_keys(spark, awkward_dir, table):
    df = QUERIES[f"build_{table}"](spark, awkward_dir)
    df_without_keys = df.drop(
        "train_instance_id", "train_stop_id", "train_stop_record_id"
    )
    assert_matches_sql(df_without_keys, f"{table}_without_keys", awkward_dir)
