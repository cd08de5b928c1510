"""End-to-end tests for multi-step procedures on a full dataset."""

from __future__ import annotations

from pyspark.sql import functions as F

from roadsense import Dataset
from roadsense.jobs import maintenance, setup
from roadsense.operators.normal_form import normalize
from roadsense.operators.stations import build_station_overview
from roadsense.schemas import SRIDS, STATION_ID_COLUMNS
from tests.serial_loader import SerialLoader
from tests.support import assert_same_rows, to_sorted_tuples


def test_migrated_tables_match_tables_created_with_long_ids(spark, store, messy_dir):
    dataset = Dataset(spark, messy_dir)
    table_names = [
        "stations",
        "station_versions",
        "station_links",
        "hourly_observations",
    ]
    int_id_tables, long_id_tables = {}, {}
    for table_name in table_names:
        df = dataset.read(table_name)
        id_column = STATION_ID_COLUMNS[table_name]
        fits_in_int = F.expr(f"{id_column} <=> try_cast({id_column} AS INT)")
        int_id_tables[table_name], long_id_tables[table_name] = df.filter(
            fits_in_int
        ).withColumn(id_column, F.col(id_column).cast("int")), df.filter(~fits_in_int)
    store.commit(int_id_tables)
    assert sorted(maintenance.widen_station_ids(store)) == sorted(table_names)
    store.commit(append=long_id_tables)
    for table_name in table_names:
        assert_same_rows(store.read(table_name), dataset.read(table_name))


def test_import_normalized_reproduces_source_registry(
    spark, store, messy_dir, tmp_path
):
    dataset = Dataset(spark, messy_dir)
    database = Dataset(spark, str(tmp_path / "database"))
    for table_name, df in normalize(
        dataset.registry(), setup.freeways(dataset), setup.station_types(dataset)
    ).items():
        df.write.parquet(database.path(table_name))
    setup.import_normalized(store, database.folder)
    assert_same_rows(
        build_station_overview(store.registry()), SerialLoader(messy_dir).overview()
    )
    assert_same_rows(
        store.read("geom_points"),
        dataset.read("geom_points").filter(f"srid IN {SRIDS}"),
    )
