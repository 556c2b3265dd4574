"""Check that every query with an exact result matches its SQL or brute-force reference implementation."""

from __future__ import annotations

import pytest

from millrace.plans.catalog import all_queries
from millrace.sources.datasets import DATASETS
from tests.support import (
    add_file,
    assert_exact_answer,
    connect_to_datasets,
    has_exact_answer,
    collect_rows,
)

QUERIES = all_queries()
EXACT_QUERY_NAMES = [name for name, query in QUERIES.items() if has_exact_answer(query)]


@pytest.fixture(scope="module")
def shared_results(start_cases, spark, data_dir):
    return start_cases(
        test_on_the_shared_datasets,
        lambda name: QUERIES[name](spark, data_dir).toArrow(),
    )


@pytest.mark.parametrize("name", EXACT_QUERY_NAMES)
def test_on_the_shared_datasets(shared_results, data_dir, name):
    assert_exact_answer(
        QUERIES[name], shared_results[name].result(), connect_to_datasets(data_dir)
    )


@pytest.fixture(scope="module")
def awkward_results(start_cases, spark_at_scale, awkward_dir):
    return start_cases(
        test_on_awkward_rows,
        lambda name: QUERIES[name](spark_at_scale, awkward_dir).toArrow(),
    )


@pytest.mark.parametrize("name", EXACT_QUERY_NAMES)
def test_on_awkward_rows(awkward_results, awkward_dir, name):
    assert_exact_answer(
        QUERIES[name], awkward_results[name].result(), connect_to_datasets(awkward_dir)
    )


@pytest.fixture(scope="module")
def empty_dir(spark, tmp_path_factory):
    dataset_dir = tmp_path_factory.mktemp("empty")
    for dataset in DATASETS.values():
        add_file(dataset_dir, dataset, [])
    return str(dataset_dir)


@pytest.fixture(scope="module")
def empty_results(start_cases, spark, empty_dir):
    return start_cases(
        test_on_empty_datasets, lambda name: QUERIES[name](spark, empty_dir).toArrow()
    )


@pytest.mark.parametrize("name", QUERIES)
def test_on_empty_datasets(empty_results, empty_dir, name):
    result = empty_results[name].result()
    if name in EXACT_QUERY_NAMES:
        assert_exact_answer(QUERIES[name], result, connect_to_datasets(empty_dir))
    else:
        assert collect_rows(result) == (
            [("all", None, 0)] if name == "approx_active_devices" else []
        )
