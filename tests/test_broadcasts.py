"""Tests that loads never broadcast data that grows with the store or the landing directory."""

from __future__ import annotations

import pytest

from roadsense import Store
from roadsense.jobs.changes import upsert
from roadsense.sources import scratch
from tests.support import get_query_plan, to_sorted_tuples

LEDGER_TABLE = "ingest_ledger"


@pytest.fixture
def written_plans(monkeypatch) -> list[str]:
    """Capture the query plan of every subsequent table write, including scratch tables."""
    plans, original_write = [], scratch.write_parquet

    def explain_and_write(df, *args) -> None:
        plans.append(
            df.sparkSession.sql("EXPLAIN SELECT * FROM {rows}", rows=df).first().plan
        )
        original_write(df, *args)

    monkeypatch.setattr(scratch, "write_parquet", explain_and_write)
    return plans


def make_ledger_entries(store: Store, count: int, processed: bool):
    """Build ledger entries with synthetic digests."""
    df = store.spark.range(count).selectExpr(
        "md5(string(id)) AS digest", f"{processed} AS processed"
    )
    return df.to(store.schema(LEDGER_TABLE))


@pytest.mark.parametrize(("updated", "broadcast"), [(10, True), (20_000, False)])
def test_only_small_update_sets_are_broadcast(store, updated, broadcast):
    store.commit({LEDGER_TABLE: make_ledger_entries(store, 30_000, False)})
    store.commit(
        append=upsert(store, LEDGER_TABLE, make_ledger_entries(store, updated, True))
    )
    assert ("Broadcast" in get_query_plan(store.read(LEDGER_TABLE))) == broadcast
    assert to_sorted_tuples(store.read(LEDGER_TABLE).groupBy("processed").count()) == [
        (False, 30_000 - updated),
        (True, updated),
    ]
