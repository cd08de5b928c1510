"""Generate a small synthetic test dataset with as many edge cases as the table key constraints allow.

It covers nulls in every optional column, NaN and infinity, exact duplicates, skew in most join keys, orphaned
foreign keys, coordinates at the antimeridian and the pole, and timestamps before 1970 and in a daylight-saving gap.
"""

from __future__ import annotations

import gzip
import hashlib
import math
import random
from datetime import date, datetime, timedelta

from roadsense.schemas import LANES, SNAPSHOT_FIELDS

HOT_ID = 7_000_000_001
IDS = [HOT_ID, *range(101, 190), 2**31 - 1, 2**31, -5]
UNKNOWN_IDS = [900, 901]
NEW_IDS = list(range(500, 530))
EDGE_CASE_POSTMILES = [
    ".5",
    "R",
    "07.25L",
    "9.9996",
    "2.0625",
    "1e3",
    "-1.5",
    "5.",
    "Ü𝟙",
    "",
    "12345678901",
    "1.23456789012",
]
SNAPSHOT_DATES_BY_DISTRICT = {
    7: [date(2020, 1, 10) + timedelta(days=110 * step) for step in range(12)],
    8: [date(1969, 12, 1), date(2021, 3, 14), date(2022, 7, 1), date(2023, 1, 1)],
}
COORDINATES = [(-118.2, 34.0), (-118.2, 34.0), (179.9995, 12.0), (40.0, 89.9995)]
BURST_START_TIMES = [
    datetime(2021, 3, 13, 21),
    datetime(2022, 12, 30, 20),
    datetime(1969, 12, 31, 22),
]


def make_snapshot_bytes(rows: list[dict], line_end: str = "\n") -> bytes:
    """Serialize rows as a tab-separated snapshot file with a header."""
    lines = [
        "\t".join(
            "" if row.get(name) is None else str(row[name]) for name in SNAPSHOT_FIELDS
        )
        for row in rows
    ]
    return "".join(
        line + line_end for line in ["\t".join(SNAPSHOT_FIELDS), *lines]
    ).encode()


def generate_messy_tables(seed: int) -> dict[str, list[dict]]:
    generator = _MessyDataGenerator(seed)
    stations = generator.stations()
    links, points = generator.links_and_points(stations)
    files, ledger = generator.files_and_ledger()
    return {
        "stations": stations,
        "station_versions": generator.versions(),
        "station_links": links,
        "geom_points": points,
        "snapshot_rows": generator.snapshot_rows(),
        "snapshot_files": files,
        "ingest_ledger": ledger,
        "flat_stations": generator.unkeyed(generator.flat_stations(stations)),
        "five_minute_stations": generator.unkeyed(
            [{"vds_id": id_} for id_ in IDS[::2] + UNKNOWN_IDS]
        ),
        "lane_readings": generator.unkeyed(generator.readings()),
        "hourly_observations": generator.unkeyed(generator.hours()),
        "daily_counts": generator.unkeyed(generator.days()),
    }


class _MessyDataGenerator(random.Random):
    def mostly(self, default, *alternatives, rate: float = 0.1):
        return self.choice(alternatives) if self.random() < rate else default

    def unkeyed(self, rows: list[dict]) -> list[dict]:
        """Add duplicates and rows with nulls, then skew the table so a third of it duplicates the first row."""
        rows_with_nulls = [
            {**row, self.choice(list(row)[:4]): None}
            for row in self.sample(rows, len(rows) // 10)
        ]
        rows = rows + rows_with_nulls + self.sample(rows, len(rows) // 10) + [{}, {}]
        rows += [rows[0]] * (len(rows) // 2)
        self.shuffle(rows)
        return rows

    def place(self) -> tuple[float, float]:
        x, y = self.choice(COORDINATES)
        if self.random() < 0.75:
            x = x + self.uniform(-0.006, 0.006)
            y = y + self.uniform(-0.003, 0.003)
        return round((x + 180) % 360 - 180, 6), round(min(y, 90), 6)

    def stations(self) -> list[dict]:
        return [
            {
                "id": id_,
                "name": self.mostly(f"Site {id_}", "", " Site "),
                "cal_pm": self.mostly(
                    "R4.5",
                    ".5.",
                    "10.",
                    "-1.5",
                    "1^2",
                    "",
                    "1.0005",
                    "9" * 16,
                    rate=0.4,
                ),
                "abs_pm": self.mostly(postmile, 0.0, math.nan, math.inf, rate=0.05),
                "longitude": self.mostly(x, None, 0, 200),
                "latitude": self.mostly(y, None, 0, -118),
            }
            for id_ in IDS
            for (x, y), postmile in [
                (self.place(), self.choice([1, 3, 9]) + self.randrange(6) * 0.0126)
            ]
        ]

    def versions(self) -> list[dict]:
        rows = []
        for id_ in IDS[:-12] + IDS[-4:] + UNKNOWN_IDS[:1]:
            dates = SNAPSHOT_DATES_BY_DISTRICT[8 if id_ % 5 == 0 else 7]
            if 130 < id_ < 180:
                start = self.randrange(0, len(dates), 2)
                dates = dates[start : start + 2]
            for version in dates:
                if self.random() < 0.93:
                    lanes = self.mostly(3, 0, 2, 9, -1, rate=0.2)
                    length = self.mostly(0.5, None, 0, 4.25, rate=0.2)
                    rows.append(
                        {
                            "id": id_,
                            "version": version,
                            "lanes": lanes,
                            "segment_length": length,
                        }
                    )
        # Simulate a snapshot truncated after three stations.
        return rows + [
            {"id": id_, "version": date(2021, 5, 2), "lanes": 3}
            for id_ in (101, 102, 105)
        ]

    def links_and_points(self, stations: list[dict]) -> tuple[list[dict], list[dict]]:
        links = []
        points = [
            {"gid": 2, "srid": 4269},
            {"gid": 9000, "srid": 3857, "geom": {"x": 1, "y": 1, "srid": 3857}},
        ]
        for index, station in enumerate(
            stations[:-8] + stations[-6:] + [{"id": UNKNOWN_IDS[0]}]
        ):
            link = {
                "vds_id": station["id"],
                "district_id": self.mostly(
                    8 if station["id"] % 5 == 0 else 7, None, rate=0.04
                ),
                "freeway_id": self.mostly(10, 5, None, rate=0.08),
                "freeway_dir": self.mostly("N", "S", "S", "n", None, rate=0.2),
                "type_id": self.mostly("ML", "OR", "OR", "FR", "ml", None, rate=0.25),
            }
            for offset, srid in enumerate((4269, 4326), start=1):
                link[f"gid_{srid}"] = self.mostly(
                    2 * index + offset, offset, offset, None, 9500, rate=0.15
                )
                x, y = self.mostly(
                    (station.get("longitude"), station.get("latitude")),
                    self.place(),
                    rate=0.2,
                )
                x = self.mostly(x, math.nan, -math.inf, rate=0.04)
                geom = {"x": x, "y": y, "srid": self.mostly(srid, None, 1, rate=0.04)}
                points.append(
                    {
                        "gid": 2 * index + offset,
                        "srid": srid,
                        "geom": self.mostly(geom, None, rate=0.04),
                    }
                )
            links.append(link)
        return links, points

    def snapshot_line(self, fault_rate: float) -> dict:
        x, y = self.place()
        row = {
            "vdsid": self.mostly(
                self.choice(IDS + UNKNOWN_IDS + NEW_IDS),
                *[HOT_ID] * 8,
                0,
                None,
                rate=0.4,
            ),
            "fwy": self.mostly(10, 5, 99),
            "dir": self.mostly("N", "S", None, ""),
            "district": self.mostly(7, 8, 9),
            "state_pm": self.mostly("R4.500", *EDGE_CASE_POSTMILES, rate=0.5),
            "abs_pm": self.choice([1.0, 3.0, 2.5]),
            "latitude": self.mostly(y, None, 0, rate=0.45),
            "longitude": self.mostly(x, None, 0, rate=0.45),
            "length": self.mostly(0.5, None, 0, 1.25, rate=0.3),
            "type": self.mostly("ML", "OR", "HV"),
            "lanes": self.mostly(3, 0, 4),
            "name": self.mostly("Alder St", None, "", "0", "𝒜" * 64, " 0", rate=0.4),
            "user_id_2": self.choice([None, "0", "cabinet 2"]),
            "user_id_4": self.choice(["0", "z4"]),
        }
        faults = [
            {"lanes": None},
            {"type": "ml"},
            {"type": "RAMPS", "dir": "NNE"},
            {"name": "x" * 65, "fwy": None},
        ]
        faults += [
            {"state_pm": "REALIGNED123"},
            {"state_pm": None, "abs_pm": None, "district": None},
        ]
        return row | self.mostly({}, *faults, rate=fault_rate)

    def snapshot_rows(self) -> list[dict]:
        rows = []
        dates = [
            *SNAPSHOT_DATES_BY_DISTRICT[7][-2:],
            date(2023, 8, 1),
            date(2023, 9, 1),
            date(2019, 1, 1),
        ]
        # The last two folder names sort in opposite orders by code point and by UTF-16 code unit.
        for index, folder in enumerate(
            ["a", "B", "a b", "a/b", "é", "z", "～", "\U0001f6a7"] * 2
        ):
            version = None if index == 3 else self.choice(dates)
            for line_no in range(2, 200 if index == 0 else 25):
                line = self.snapshot_line(fault_rate=0.03 if index else 0)
                rows.append(
                    {
                        "path": f"{folder}/{index}.txt",
                        "line_no": line_no,
                        "version": version,
                        **line,
                    }
                )
        self.shuffle(rows)
        return rows

    def files_and_ledger(self) -> tuple[list[dict], list[dict]]:
        def make_content(fault_rate: float = 0, line_end: str = "\n") -> bytes:
            return make_snapshot_bytes(
                [self.snapshot_line(fault_rate) for _ in range(30)], line_end
            )

        valid = make_content()
        processed = make_content()
        invalid = make_content(0.15)
        retried = make_content(line_end="\r\n")
        undated = make_content()
        contents = {
            "a/d07_text_meta_2023_08_01.txt": valid,
            "a/d07_text_meta_2023_08_01.txt.gz": gzip.compress(valid),
            **{
                f"copies/d07_text_meta_2023_09_{day:02}.txt": valid
                for day in range(1, 9)
            },
            "a/d07_text_meta_2023_07_01.txt": processed,
            "b+c %20/d07_text_meta_2023_10_01.txt": invalid,
            "b+c %20/d07_text_meta_2023_10_02.txt.bak": invalid,
            "[x]=y/d07_text_meta_2019_01_01.txt": retried + b"\r\n\n",
            "d07_text_meta_2023_02_30.txt": undated,
            "d07_text_meta_2023_03_01.txt": undated,
            "d07_text_meta_2023_13_01.txt": undated,
            "pull_2023_11_05/d08_text_meta_2023_11_01.txt": make_content().rstrip(
                b"\n"
            ),
            "é/d08_text_meta_2023_11_02.txt.gz": gzip.compress(make_content())[:-9],
            "é/d08_text_meta_2023_11_03.txt": make_snapshot_bytes([]),
            "é/d08_text_meta_2023_11_04.txt": b"",
            "é/D08_TEXT_META_2023_11_05.txt": make_content(),
            **{
                f"{prefix}d07_text_meta_2023_12_01.txt": make_content()
                for prefix in ("_old/", "b/.", "c/_", "d/10:30_")
            },
            "notes.txt": b"no snapshot",
        }
        files = [
            {
                "path": path,
                "content": content,
                "modified_at": datetime(2023, self.choice([9, 10]), 1),
            }
            for path, content in contents.items()
        ]
        entries = [
            (
                processed,
                {
                    "processed": True,
                    "line_count": 31,
                    "broken_parse": "",
                    "filename": "old name",
                },
            ),
            (invalid, {"line_count": 4, "broken_parse": "row refused"}),
            (retried, {"processed": False}),
            (b"gone", {"broken_parse": "row refused", "file_date": date(2020, 1, 1)}),
        ]
        return files, [
            {"digest": hashlib.md5(content).hexdigest(), **entry}
            for content, entry in entries
        ]

    def flat_stations(self, stations: list[dict]) -> list[dict]:
        return [
            station
            | {
                "freeway_dir": self.mostly("N", "S", None),
                "lanes": 3,
                "length": self.mostly(0.5, None, 0),
            }
            | {
                "last_modified": self.choice(
                    [None, datetime(2022, 1, 1), datetime(2023, 1, 1)]
                )
            }
            | self.mostly(
                {},
                {"longitude": -117, "latitude": 33},
                {"latitude": 1},
                {"longitude": 0},
                rate=0.3,
            )
            for station in stations[:70]
            + stations[:15]
            + [{"id": id_} for id_ in UNKNOWN_IDS]
        ]

    def readings(self) -> list[dict]:
        rows = []
        for id_ in [HOT_ID, HOT_ID, *IDS[1:5], *IDS[35:39], UNKNOWN_IDS[1]]:
            for ts in self.sample(BURST_START_TIMES, 2):
                ts += timedelta(hours=self.choice([1.8, 2.8, 5]))
                n_lanes = self.choice([2, 3, 3, 8])
                overrides = self.choice([{}, {"n2": 0}, {"o1": 0.9}, {"n1": -1}])
                for _ in range(self.choice([20, 130])):
                    ts += timedelta(
                        seconds=self.mostly(30, 0, 0.5, 300, 300.000001, 700, rate=0.04)
                    )
                    row = {"vds_id": id_, "ts": ts}
                    for lane in LANES[:n_lanes]:
                        row[f"n{lane}"] = self.mostly(
                            self.randrange(15), None, -1, 2**31 - 1, rate=0.06
                        )
                        row[f"o{lane}"] = self.mostly(
                            round(self.random() / 4, 4), None, 0.7, 999.999999
                        )
                        row[f"s{lane}"] = self.mostly(
                            self.uniform(20, 80),
                            None,
                            0.0,
                            120.0,
                            255.0,
                            math.nan,
                            math.inf,
                        )
                    rows.append(row | overrides)
        return rows

    def hours(self) -> list[dict]:
        rows = []
        for id_ in [*IDS[:26], *IDS[-12:], UNKNOWN_IDS[1]]:
            outage = range(
                outage_start := self.randrange(40),
                outage_start + self.choice([0, 1, 6, 7]),
            )
            for base_ts in BURST_START_TIMES[:2]:
                for hour in (hour for hour in range(54) if hour not in outage):
                    ts = base_ts + timedelta(
                        hours=hour - 24, minutes=self.mostly(0, 30, rate=0.02)
                    )
                    volume = self.mostly(
                        100 + 40 * (ts.hour * id_ % 7) + self.randrange(50),
                        None,
                        -1,
                        0,
                        rate=0.03,
                    )
                    occupancy = self.mostly(
                        self.uniform(0.01, 0.3),
                        None,
                        0.0,
                        1.0,
                        5e-324,
                        math.nan,
                        rate=0.04,
                    )
                    speed = self.mostly(
                        self.choice([20.0, 34.5, 35.0, 50.0, 64.0]),
                        None,
                        0.0,
                        255.0,
                        math.nan,
                        rate=0.04,
                    )
                    rows.append(
                        {
                            "vds_id": id_,
                            "ts": ts,
                            "n": volume,
                            "o": occupancy,
                            "s": speed,
                        }
                    )
        return rows

    def days(self) -> list[dict]:
        return [
            {
                "vds_id": id_,
                "obs_day": start_date + timedelta(days=day),
                "truckcnt": self.mostly(
                    float(self.randrange(50, 90)), None, -1.0, 5000.0
                ),
                "vehcnt": self.mostly(
                    float(self.randrange(900, 1100)),
                    None,
                    -1.0,
                    0.0,
                    9000.0,
                    *non_finite_volumes,
                ),
            }
            for id_ in [*IDS[:22], UNKNOWN_IDS[1]]
            for non_finite_volumes in [
                self.mostly([], [math.nan], [math.inf], rate=0.15)
            ]
            for start_date in (date(2021, 3, 1), date(2022, 12, 15))
            for day in range(self.choice([6, 40, 40]))
        ]
