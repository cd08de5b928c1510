"""Tests that every query runs on empty tables."""

from __future__ import annotations

import inspect

import pytest

from roadsense.plans import (
    detectors,
    feeds,
    flow,
    lifecycle,
    loading,
    models,
    places,
    reports,
    upkeep,
    volumes,
)

QUERIES = [
    function
    for module in (
        feeds,
        loading,
        models,
        upkeep,
        places,
        flow,
        detectors,
        lifecycle,
        reports,
        volumes,
    )
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
]

# These queries list the standard types, tables and views regardless of the input data.
FIXED_ROW_COUNTS = {
    loading.seed_station_types: 7,
    upkeep.persist_registry: 12,
    upkeep.publish_reports: 13,
}


@pytest.mark.parametrize("query", QUERIES)
@pytest.mark.parametrize("dataset", ["empty"])
def test_query_handles_empty_input(query, result):
    assert result.num_rows == FIXED_ROW_COUNTS.get(query, 0)
