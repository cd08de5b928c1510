"""Tests for store contents after ingestion and reruns. The malformed input files are synthetic."""

from __future__ import annotations

import gzip
from datetime import date
from pathlib import Path

import pytest

from roadsense import Store, cli
from roadsense.jobs.compaction import list_superseded_folders
from roadsense.registry import REGISTRY_TABLES
from tests.messy_data import make_snapshot_bytes
from tests.support import line, to_sorted_tuples


def read_store_contents(store: Store) -> dict[str, list[tuple]]:
    return {
        name: to_sorted_tuples(store.read(name))
        for name in (*REGISTRY_TABLES, "freeways", "quarantine", "ingest_ledger")
    }


@pytest.fixture
def landing(tmp_path) -> Path:
    files = {
        "d07_text_meta_2020_01_01.txt": make_snapshot_bytes(
            [line(1, latitude=34, longitude=-118), line(None)]
        ),
        "d07_text_meta_2020_02_01.txt": make_snapshot_bytes(
            [line(2), line(3, fwy=5, type="XR"), line(4)]
        ),
        "d07_text_meta_2020_02_30.txt": make_snapshot_bytes([]),
        "d07_text_meta_2020_03_01.txt.gz": gzip.compress(
            make_snapshot_bytes([line(5)])
        )[:-4],
    }
    landing_dir = tmp_path / "landing [2019_01_01]"
    landing_dir.mkdir()
    for name, content in files.items():
        (landing_dir / name).write_bytes(content)
    return landing_dir


def test_cli_ingests_files_and_runs_sql(spark, landing, tmp_path, capsys):
    location = str(tmp_path / "store")
    output_path = str(tmp_path / "answer")
    assert cli.main(["ingest", location, str(landing)]) == 1
    assert "1 files loaded, 3 broken" in capsys.readouterr().out
    statement = "SELECT id, point_text(x, y) AS wkt FROM retired_stations"
    assert cli.main(["sql", location, statement, "--output", output_path]) == 0
    assert to_sorted_tuples(spark.read.parquet(output_path)) == [
        (1, "POINT(-118.0 34.0)")
    ]


def test_cli_handles_special_file_names_single_files_and_readings(
    spark, tmp_path, messy_dir, capsys
):
    location = str(tmp_path / "store")
    landing_dir = tmp_path / "landing"
    (landing_dir / "_old").mkdir(parents=True)
    for id_, prefix in enumerate(("_old/", ".", "_", "10:30_"), 1):
        (landing_dir / f"{prefix}d07_text_meta_2020_01_01.txt").write_bytes(
            make_snapshot_bytes([line(id_)])
        )
    (landing_dir / "d07_text_meta_2020_01_02.txt").touch()
    (landing_dir / "by hand.tsv").write_bytes(make_snapshot_bytes([line(5)]))

    assert cli.main(["watch", location, str(landing_dir)]) == 0
    assert (
        cli.main(
            ["load-file", location, str(landing_dir / "by hand.tsv"), "2020-02-02"]
        )
        == 0
    )
    for _ in range(2):
        assert (
            cli.main(
                [
                    "readings",
                    location,
                    f"{messy_dir}/lane_readings.parquet",
                    "--name",
                    "monday",
                ]
            )
            == 0
        )
    assert cli.main(["superseded", location]) == 0

    store = Store(spark, location)
    stdout_lines = capsys.readouterr().out.splitlines()
    assert (
        stdout_lines
        == ["loaded", "loaded", "already loaded", *list_superseded_folders(store)]
        and len(stdout_lines) > 3
    )
    assert to_sorted_tuples(store.read("stations"), "id") == [
        (1,),
        (2,),
        (3,),
        (4,),
        (5,),
    ]
    assert to_sorted_tuples(store.read("ingest_ledger"), "line_count", "processed") == [
        (0, True),
        *[(2, True)] * 4,
    ]
