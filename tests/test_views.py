"""Tests that published report views reflect the current state of the store."""

from __future__ import annotations

import pytest

from roadsense import Dataset, Store
from roadsense.jobs import views
from roadsense.plans import upkeep
from roadsense.plans.upkeep_sql import REPORT_ROWS_PER_STATION
from tests.serial_loader import SerialLoader
from tests.support import (
    DATASET_TABLES,
    assert_same_rows,
    read_rows,
    run_sql,
    table,
    to_sorted_tuples,
    write_dataset,
)


@pytest.mark.parametrize("query", [upkeep.live_reports])
@pytest.mark.parametrize("dataset", ["sample", "messy"])
def test_views_reflect_tables_before_and_after_load(data_dir, result, tmp_path):
    tables = {
        table_name: read_rows(data_dir, table_name) for table_name in DATASET_TABLES
    }
    loaded_dir = write_dataset(
        tmp_path,
        **tables | SerialLoader(data_dir).load_rows(tables["snapshot_rows"]).tables(),
    )
    stage_dirs = {"before": data_dir, "after": loaded_dir}
    assert_same_rows(
        result,
        [
            (stage, *row)
            for stage in stage_dirs
            for row in to_sorted_tuples(
                run_sql(stage_dirs[stage], REPORT_ROWS_PER_STATION)
            )
        ],
    )


def test_views_persist_across_sessions_and_reflect_commits_from_any_writer(
    spark, store, empty_dir
):
    publisher = spark.newSession()
    client = spark.newSession()
    views.publish_reports(Store(publisher, store.location))
    views.publish_reports(Dataset(publisher, empty_dir))
    views.connect(client, store.location)
    assert client.table("yearly_observations").isEmpty()

    Store(spark, store.location).commit(
        {"hourly_observations": table(spark, "hourly_observations", [(1, None, 5)])}
    )
    assert to_sorted_tuples(
        client.sql("SELECT vds_id, n FROM yearly_observations")
    ) == [(1, 5)]
    assert publisher.table("yearly_observations").isEmpty()
