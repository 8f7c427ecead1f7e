"""Test that every query with reference SQL returns the same rows as DuckDB."""

import inspect
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from importlib.resources import files

import pytest

from tabgauge.operators import predictive_power
from tabgauge.queries import (
    checks,
    comparisons,
    datasets,
    feeds,
    history,
    jobs,
    profiles,
    get_reference_sql,
)
from tabgauge.scale import joins, ordering
from tests import awkward
from tests.comparing import assert_rows_equal, run_sql

QUERIES = {
    name: query
    for module in (checks, comparisons, datasets, feeds, history, jobs, profiles)
    for name, query in inspect.getmembers(module, inspect.isfunction)
    if query.__module__ == module.__name__
    and (files("tabgauge.queries") / "sql" / f"{name}.sql").is_file()
}


@pytest.fixture(
    scope="module", params=["as given", "degenerate", "skewed and treated as large"]
)
def folder(request, small, tmp_path_factory) -> Iterator[str]:
    if request.param == "as given":
        yield small
    elif request.param == "degenerate":
        yield awkward.write_degenerate_dataset(
            small, tmp_path_factory.mktemp("degenerate")
        )
    else:
        with pytest.MonkeyPatch.context() as patch:
            patch.setattr(ordering, "MAX_ROWS_SORTED_TOGETHER", 20)
            patch.setattr(joins, "BROADCAST_BYTES", -1)
            patch.setattr(predictive_power, "MAX_IDENTIFIERS_SHUFFLED", 0)
            yield awkward.write_skewed_dataset(small, tmp_path_factory.mktemp("skewed"))


@pytest.fixture(scope="module")
def results(request, spark, folder):
    """Yield futures for the selected queries, run concurrently because each uses few cores."""
    module_tests = [
        item for item in request.session.items if item.module is request.module
    ]
    selected_names = {item.callspec.params["name"] for item in module_tests}
    with ThreadPoolExecutor(6) as pool:
        yield {
            name: pool.submit(lambda query: query(spark, folder).toArrow(), query)
            for name, query in QUERIES.items()
            if name in selected_names
        }


@pytest.mark.parametrize("name", QUERIES)
def test_query_matches_reference_sql(results, folder, name):
    assert_rows_equal(results[name].result(), run_sql(folder, get_reference_sql(name)))
