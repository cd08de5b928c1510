"""Helpers for building small tables and comparing results."""

from __future__ import annotations

import io
import math
import uuid
from collections import Counter
from collections.abc import Callable, Iterable, Mapping
from contextlib import redirect_stdout
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from roadsense import Store
from roadsense.registry import REGISTRY_TABLES, Registry
from roadsense.schemas import TABLES

DATASET_TABLES = (
    "snapshot_files",
    "ingest_ledger",
    "snapshot_rows",
    "stations",
    "station_versions",
    "station_links",
    "geom_points",
    "flat_stations",
    "five_minute_stations",
    "lane_readings",
    "hourly_observations",
    "daily_counts",
)


def make_arrow_table(name: str, rows: Iterable[Mapping | tuple]) -> pa.Table:
    """Build an Arrow table with the named table's declared schema.

    Omitted columns are null. Dates, timestamps and decimals may be given as strings.
    """
    schema = to_arrow_schema(TABLES[name])

    def cast_value(value, dtype: pa.DataType):
        if value is not None and pa.types.is_decimal(dtype):
            return round(Decimal(str(value)), dtype.scale)
        if isinstance(value, str) and pa.types.is_temporal(dtype):
            return (date if pa.types.is_date(dtype) else datetime).fromisoformat(value)
        return value

    records = (
        row if isinstance(row, Mapping) else dict(zip(schema.names, row))
        for row in rows
    )
    return pa.Table.from_pylist(
        [
            {k: cast_value(v, schema.field(k).type) for k, v in row.items()}
            for row in records
        ],
        schema,
    )


def table(
    spark: SparkSession, name: str, rows: Iterable[Mapping | tuple] = ()
) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(name, rows), TABLES[name])


def registry(spark: SparkSession, **tables: Iterable[Mapping | tuple]) -> Registry:
    return Registry(
        *(table(spark, name, tables.get(name, ())) for name in REGISTRY_TABLES)
    )


def line(vdsid: int | None, **overrides) -> dict:
    """Build a snapshot line from valid defaults and the given field overrides."""
    defaults = {
        "fwy": 10,
        "dir": "E",
        "district": 7,
        "state_pm": "1",
        "abs_pm": 1.0,
        "type": "ML",
        "lanes": 3,
    }
    return {"vdsid": vdsid, "name": f"Site {vdsid}", **defaults, **overrides}


def make_snapshot_rows(
    spark: SparkSession, lines_by_day: Mapping[str, Iterable[dict]]
) -> DataFrame:
    """Build a ``snapshot_rows`` DataFrame with one source file per day."""
    numbered_lines = (
        (day, line_no, fields)
        for day, lines in lines_by_day.items()
        for line_no, fields in enumerate(lines, 2)
    )
    rows = [
        {"path": day, "line_no": line_no, "version": day, **fields}
        for day, line_no, fields in numbered_lines
    ]
    return table(spark, "snapshot_rows", rows)


def largest_partition_share(df: DataFrame) -> float:
    sizes = [
        row["count"]
        for row in df.selectExpr("spark_partition_id() AS part")
        .groupBy("part")
        .count()
        .collect()
    ]
    return max(sizes) / sum(sizes)


def get_query_plan(df: DataFrame) -> str:
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain("formatted")
    return buffer.getvalue()


def count_spark_jobs(spark: SparkSession, action: Callable[[], object]) -> int:
    job_group_id = uuid.uuid4().hex
    sc = spark.sparkContext
    sc.setLocalProperty("spark.jobGroup.id", job_group_id)
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    return len(sc.statusTracker().getJobIdsForGroup(job_group_id))


def files(store: Store, name: str) -> set[str]:
    return set(store.scan(name).inputFiles())


def count_rows_written(store: Store, action: Callable[[], object]) -> Counter:
    """Count the rows in the files that ``action`` adds to the store, per table.

    Rows written to an ``_updates`` table count towards its base table.
    """
    root = Path(store.location.removeprefix("file:"))
    files_before = set(root.glob("*/write=*/**/*.parquet"))
    action()
    row_counts = Counter()
    for file in set(root.glob("*/write=*/**/*.parquet")) - files_before:
        row_counts[
            file.relative_to(root).parts[0].removesuffix("_updates")
        ] += pq.read_metadata(file).num_rows
    return +row_counts


def write_dataset(folder: Path, **tables: Iterable[Mapping | tuple]) -> str:
    """Write a Parquet dataset to ``folder`` and return its path. Omitted tables are written empty."""
    folder.mkdir(exist_ok=True)
    for name in DATASET_TABLES:
        pq.write_table(
            make_arrow_table(name, tables.get(name, ())), folder / f"{name}.parquet"
        )
    return str(folder)


def read_rows(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def run_sql(data_dir: str, sql: str) -> pa.Table:
    """Run a DuckDB query against a dataset's tables and return the result."""
    # Parquet statistics exclude NaN, so DuckDB would wrongly optimize away filters that look redundant.
    with duckdb.connect(
        config={"disabled_optimizers": "statistics_propagation"}
    ) as connection:
        for name in DATASET_TABLES:
            connection.execute(
                f"CREATE VIEW {name} AS SELECT * FROM '{data_dir}/{name}.parquet'"
            )
        return pa.table(connection.sql(sql))


def to_sorted_tuples(
    rows: DataFrame | pa.Table | Iterable[Mapping | tuple], *columns: str
) -> list[tuple]:
    """Return the rows as sorted tuples, optionally selecting only ``columns``."""
    if isinstance(rows, DataFrame):
        rows = rows.toArrow()
    if isinstance(rows, pa.Table):
        rows = rows.to_pylist()
    tuples = [
        tuple(row[name] for name in columns or row) if isinstance(row, Mapping) else row
        for row in rows
    ]
    return sorted(tuples, key=_sort_key)


def assert_same_rows(actual, expected) -> None:
    """Assert that the rows are equal as multisets, tolerating floating-point error from summation order."""
    actual = to_sorted_tuples(actual)
    expected = to_sorted_tuples(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_equal, actual_row, expected_row)
        ), f"got {actual_row}, expected {expected_row}"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, expected {len(expected)}"


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that both tables have the same column names, column types and rows."""
    actual_schema, expected_schema = (
        [(field.name, field.type) for field in result.schema]
        for result in (actual, expected)
    )
    assert (
        actual_schema == expected_schema
    ), f"got columns {actual_schema}, expected {expected_schema}"
    assert_same_rows(actual, expected)


def _values_equal(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, (int, float)):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-8) or (
            math.isnan(a) and math.isnan(b)
        )
    if isinstance(a, dict) and isinstance(b, dict):
        return a.keys() == b.keys() and all(_values_equal(a[key], b[key]) for key in a)
    return a == b


def _sort_key(row: tuple) -> tuple:
    """Return a key that sorts by non-float values first, since float rounding may differ between results."""

    def value_key(value) -> tuple:
        if value is None:
            return (0, 0)
        if isinstance(value, dict):
            return (1, repr(value))
        return (
            (2, 0)
            if value != value
            else (1, float(f"{value:.7g}") if isinstance(value, float) else value)
        )

    return [
        (1, 0) if isinstance(value, float) else value_key(value) for value in row
    ], [value_key(value) for value in row]
