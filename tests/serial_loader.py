"""The load rules in their plainest form: one file and one row at a time, in dictionaries."""

from __future__ import annotations

import gzip
import hashlib
import re
from collections import defaultdict
from datetime import date, datetime
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation
from itertools import groupby
from operator import itemgetter

from pyspark.sql.types import DataType, DecimalType

from roadsense.schemas import SNAPSHOT_FIELDS, STATION_TYPES
from tests.support import read_rows


def snapshot_files(data_dir: str) -> list[dict]:
    """The dataset's snapshot files in load order."""
    named = re.compile(r"d\d\d_text_meta_\d{4}_\d\d_\d\d.txt")
    files = (
        file
        for file in read_rows(data_dir, "snapshot_files")
        if named.search(file["path"])
    )
    return sorted(files, key=lambda file: file["path"])


def file_date(path: str) -> date | None:
    try:
        return datetime.strptime(
            re.search(r"\d{4}_\d\d_\d\d", path)[0], "%Y_%m_%d"
        ).date()
    except ValueError:
        return None


def decode_file_lines(file: dict) -> list[str] | None:
    try:
        content = (
            gzip.decompress(file["content"])
            if file["path"].endswith(".txt.gz")
            else file["content"]
        )
    except EOFError:
        return None
    return (
        content.decode().replace("\r\n", "\n").removesuffix("\n").split("\n")
        if content
        else []
    )


def parse_file_rows(file: dict) -> list[dict]:
    rows = []
    for line_no, line in enumerate((decode_file_lines(file) or [])[1:], start=2):
        texts = line.split("\t") + [""] * len(SNAPSHOT_FIELDS)
        values = {
            name: _parse_value(text, kind)
            for (name, kind), text in zip(SNAPSHOT_FIELDS.items(), texts)
        }
        rows.append(
            {
                "path": file["path"],
                "line_no": line_no,
                "version": file_date(file["path"]),
                **values,
            }
        )
    return rows


class SerialLoader:
    """A registry and ledger that start as those of a dataset, or empty."""

    def __init__(self, data_dir: str | None = None) -> None:
        def stored(name: str) -> list[dict]:
            return read_rows(data_dir, name) if data_dir else []

        self.stations = {row["id"]: row for row in stored("stations")}
        self.versions = {
            (row["id"], row["version"]): row for row in stored("station_versions")
        }
        self.links = {row["vds_id"]: row for row in stored("station_links")}
        self.points = stored("geom_points")
        self.ledger = {row["digest"]: row for row in stored("ingest_ledger")}
        self.freeways = {link["freeway_id"] for link in self.links.values()} - {None}
        self.known_types = set(STATION_TYPES)
        self.quarantine: dict[str, list[tuple[dict, str]]] = {}
        linked = [
            link[gid] or 0
            for link in self.links.values()
            for gid in ("gid_4269", "gid_4326")
        ]
        self.last_gid = max([0, *linked, *(point["gid"] for point in self.points)])

    def ingest(self, files: list[dict], reparse: bool = False) -> SerialLoader:
        for file in files:
            digest = hashlib.md5(file["content"]).hexdigest()
            entry = self.ledger.setdefault(digest, {"digest": digest})
            if entry.get("processed") and not reparse:
                continue
            day = file_date(file["path"])
            lines = decode_file_lines(file)
            whole = (
                self.load_file(file["path"], parse_file_rows(file))
                and day is not None
                and lines is not None
            )
            entry.update(
                filename=file["path"],
                file_date=day,
                processed=whole,
                broken_parse="" if whole else "failed",
            )
            if whole:
                entry["line_count"] = len(lines)
        return self

    def load_rows(self, rows: list[dict]) -> SerialLoader:
        for path, lines in groupby(
            sorted(rows, key=itemgetter("path", "line_no")), itemgetter("path")
        ):
            self.load_file(path, list(lines))
        return self

    def load_file(self, path: str, rows: list[dict]) -> bool:
        """Merge a file's rows up to its first fault, and return whether it has none."""
        refused = self.quarantine[path] = []
        for done, row in enumerate(rows, 1):
            if not self.load_row(row):
                refused += [
                    (row, "rejected"),
                    *((later, "abandoned") for later in rows[done:]),
                ]
                return False
            if not row["vdsid"]:
                refused.append((row, "skipped"))
        return True

    def load_row(self, row: dict) -> bool:
        """Merge one row, and return whether its file may go on."""
        if not (id_ := row["vdsid"]):
            return True
        names = [
            row[field] for field in ("name", "user_id_1", "user_id_2", "user_id_3")
        ]
        name = next(
            (name for name in names if name not in (None, "", "0")), row["user_id_4"]
        )
        cal_pm = _normalize_postmile(row["state_pm"])
        if None in (
            name,
            cal_pm,
            *(
                row[field]
                for field in ("abs_pm", "lanes", "version", "district", "fwy")
            ),
        ):
            return False
        if (
            len(name) > 64
            or len(cal_pm) > 12
            or len(row["dir"] or "") > 2
            or row["type"] not in self.known_types
        ):
            return False

        station = self.stations.setdefault(
            id_, {"id": id_, "latitude": None, "longitude": None}
        )
        was_located = station["latitude"] and station["longitude"]
        coordinates = {
            axis: row[axis] for axis in ("latitude", "longitude") if row[axis]
        }
        station.update(coordinates, name=name, cal_pm=cal_pm, abs_pm=row["abs_pm"])
        version = {
            "id": id_,
            "version": row["version"],
            "lanes": row["lanes"],
            "segment_length": row["length"] or None,
        }
        self.versions.setdefault((id_, row["version"]), version)

        link = self.links.setdefault(id_, {"vds_id": id_})
        link["type_id"] = row["type"]
        self.freeways.add(row["fwy"])
        if link.get("district_id") is None:
            link["district_id"] = row["district"]
        if link.get("freeway_id") is None:
            link.update(freeway_id=row["fwy"], freeway_dir=row["dir"])

        due = None in (link.get("gid_4269"), link.get("gid_4326")) or (
            len(coordinates) == 2 and not was_located
        )
        if due and station["latitude"] and station["longitude"]:
            for srid in (4269, 4326):
                link[f"gid_{srid}"] = self.last_gid = self.last_gid + 1
                geom = {
                    "x": float(station["longitude"]),
                    "y": float(station["latitude"]),
                    "srid": srid,
                }
                self.points.append({"gid": self.last_gid, "srid": srid, "geom": geom})
        return True

    def tables(self) -> dict[str, list[dict]]:
        return {
            "stations": list(self.stations.values()),
            "station_versions": list(self.versions.values()),
            "station_links": list(self.links.values()),
            "geom_points": self.points,
        }

    def normalized_rows(self) -> dict[tuple, dict]:
        """The rows of the normalized tables by table, id and version."""
        rows = {
            ("stations", id_, None): dict(row) for id_, row in self.stations.items()
        }
        rows |= {("station_versions", *key): row for key, row in self.versions.items()}
        rows |= {("freeways", number, None): {} for number in self.freeways}
        rows |= {
            (name, p["gid"], None): {}
            for p in self.points
            for name in ("geom_ids", f"points_{p['srid']}")
        }
        kinds = {
            "districts": ["district_id"],
            "freeways": ["freeway_id", "freeway_dir"],
            "types": ["type_id"],
        }
        for kind, columns in (
            kinds | {f"points_{srid}": [f"gid_{srid}"] for srid in (4269, 4326)}
        ).items():
            linked = {
                id_: link
                for id_, link in self.links.items()
                if link.get(columns[0]) is not None
            }
            rows |= {
                (f"station_{kind}", id_, None): {c: link[c] for c in columns}
                for id_, link in linked.items()
            }
        return rows

    def ledger_status(self) -> list[tuple]:
        columns = ("digest", "filename", "file_date", "line_count")
        return [
            (
                *map(entry.get, columns),
                bool(entry["processed"]),
                bool(entry["broken_parse"]),
            )
            for entry in self.ledger.values()
        ]

    def overview(self) -> list[tuple]:
        dates = defaultdict(list)
        for id_, version in self.versions:
            dates[id_].append(version)
        rows = []
        for id_, station in self.stations.items():
            link = self.links.get(id_, {})
            if link.get("freeway_id") is None:
                link = link | {"freeway_dir": None}
            own = map(
                station.get, ("id", "name", "cal_pm", "abs_pm", "latitude", "longitude")
            )
            linked = map(
                link.get, ("district_id", "freeway_id", "freeway_dir", "type_id")
            )
            history = len(dates[id_]), max(dates[id_], default=None)
            rows.append(
                (*own, *linked, *history, link.get("gid_4269"), link.get("gid_4326"))
            )
        return rows


def _parse_value(text: str, kind: DataType):
    if not text:
        return None
    if len(text) > 1 and text[0] == text[-1] == '"':
        text = text[1:-1].replace('""', '"')
    try:
        if isinstance(kind, DecimalType):
            number = Decimal(text).quantize(Decimal(10) ** -kind.scale, ROUND_HALF_UP)
            return number if abs(number) < 10 ** (kind.precision - kind.scale) else None
        if bits := {"integer": 31, "long": 63}.get(kind.typeName()):
            return int(text) if -(2**bits) <= int(text) < 2**bits else None
        return {"string": str, "double": float}[kind.typeName()](text)
    except (ValueError, InvalidOperation):
        return None


def _normalize_postmile(text: str | None) -> str | None:
    if not text:
        return text
    number = re.search(r"[0-9]+(\.[0-9]+)?", text)
    if not number:
        return text[:-1] + "0."
    return text[: number.start()] + str(
        Decimal(number[0]).quantize(Decimal("0.001"), ROUND_HALF_UP)
    ).rstrip("0")
