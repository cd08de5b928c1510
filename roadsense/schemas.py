"""Schema definitions for every table the library reads or writes.

Timestamps are in local time, without a time zone. Lengths and postmiles are in miles, speeds in miles per hour
and coordinates in degrees. ``id``, ``vds_id`` and ``vdsid`` all hold a vehicle detector station (VDS) ID.
"""

from __future__ import annotations

from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
STRING = StringType()
DATE = DateType()
TIME = TimestampNTZType()
DEGREES = DecimalType(12, 8)
MILES = DecimalType(12, 6)
OCCUPANCY = DecimalType(9, 6)

LANES = range(1, 9)

# EPSG codes of the two coordinate reference systems in which every station point is stored.
NAD83 = 4269
WGS84 = 4326
SRIDS = (NAD83, WGS84)

# Station type codes and their descriptions.
STATION_TYPES = {
    "CD": "Coll/Dist",
    "CH": "Conventional Highway",
    "FF": "Fwy-Fwy",
    "FR": "Off Ramp",
    "HV": "HOV",
    "ML": "Mainline",
    "OR": "On Ramp",
}


def _build_struct(**fields: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


# The tab-separated fields of a snapshot line, in file order.
SNAPSHOT_FIELDS = {
    "vdsid": LONG,
    "fwy": INT,
    "dir": STRING,
    "district": INT,
    "county": INT,
    "city": INT,
    "state_pm": STRING,
    "abs_pm": DOUBLE,
    "latitude": DEGREES,
    "longitude": DEGREES,
    "length": MILES,
    "type": STRING,
    "lanes": INT,
    "name": STRING,
    "user_id_1": STRING,
    "user_id_2": STRING,
    "user_id_3": STRING,
    "user_id_4": STRING,
}

POINT = _build_struct(x=DOUBLE, y=DOUBLE, srid=INT)

READING = _build_struct(
    vds_id=LONG,
    ts=TIME,
    **{f"n{lane}": INT for lane in LANES},
    **{f"o{lane}": OCCUPANCY for lane in LANES},
    **{f"s{lane}": DOUBLE for lane in LANES},
)

# Row values recorded in a change log entry. Fields that belong to other tables are null.
LOGGED_VALUES = _build_struct(
    name=STRING,
    cal_pm=STRING,
    abs_pm=DOUBLE,
    latitude=DEGREES,
    longitude=DEGREES,
    lanes=INT,
    segment_length=MILES,
    district_id=INT,
    freeway_id=INT,
    freeway_dir=STRING,
    type_id=STRING,
    gid_4269=LONG,
    gid_4326=LONG,
    geom=POINT,
)

TABLES = {
    # Snapshot ingestion tables.
    "snapshot_files": _build_struct(
        path=STRING, modified_at=TIME, content=BinaryType()
    ),
    "landed_files": _build_struct(path=STRING, size_bytes=LONG),
    "snapshot_rows": _build_struct(
        path=STRING, line_no=LONG, version=DATE, **SNAPSHOT_FIELDS
    ),
    "quarantine": _build_struct(
        path=STRING,
        line_no=LONG,
        version=DATE,
        **SNAPSHOT_FIELDS,
        status=STRING,
        faulty_fields=STRING,
    ),
    "ingest_ledger": _build_struct(
        digest=STRING,
        filename=STRING,
        file_date=DATE,
        line_count=LONG,
        processed=BooleanType(),
        broken_parse=STRING,
    ),
    # Registry tables.
    "stations": _build_struct(
        id=LONG,
        name=STRING,
        cal_pm=STRING,
        abs_pm=DOUBLE,
        latitude=DEGREES,
        longitude=DEGREES,
    ),
    "station_versions": _build_struct(
        id=LONG, lanes=INT, segment_length=MILES, version=DATE
    ),
    "station_links": _build_struct(
        vds_id=LONG,
        district_id=INT,
        freeway_id=INT,
        freeway_dir=STRING,
        type_id=STRING,
        gid_4269=LONG,
        gid_4326=LONG,
    ),
    "geom_points": _build_struct(gid=LONG, srid=INT, geom=POINT),
    "freeways": _build_struct(id=INT, name=STRING),
    "type_codes": _build_struct(id=STRING, description=STRING),
    "published_reports": _build_struct(name=STRING),
    "registry_log": _build_struct(
        batch=INT,
        table_name=STRING,
        row_id=LONG,
        version=DATE,
        action=STRING,
        changed_fields=STRING,
        new=LOGGED_VALUES,
    ),
    "deliveries": _build_struct(target=STRING, name=STRING),
    # Links and points in normalized form.
    "station_districts": _build_struct(vds_id=LONG, district_id=INT),
    "station_freeways": _build_struct(vds_id=LONG, freeway_id=INT, freeway_dir=STRING),
    "station_types": _build_struct(vds_id=LONG, type_id=STRING),
    "station_points_4269": _build_struct(vds_id=LONG, gid=LONG),
    "station_points_4326": _build_struct(vds_id=LONG, gid=LONG),
    "points_4269": _build_struct(gid=LONG, geom=POINT),
    "points_4326": _build_struct(gid=LONG, geom=POINT),
    "geom_ids": _build_struct(gid=LONG),
    # Tables maintained by external systems. Keys are not guaranteed to be unique, and any column may be null.
    "flat_stations": _build_struct(
        id=LONG,
        name=STRING,
        freeway_dir=STRING,
        lanes=INT,
        length=MILES,
        cal_pm=STRING,
        abs_pm=DOUBLE,
        latitude=DEGREES,
        longitude=DEGREES,
        last_modified=TIME,
    ),
    "five_minute_stations": _build_struct(vds_id=LONG),
    "lane_readings": READING,
    "hourly_observations": _build_struct(
        vds_id=LONG, ts=TIME, n=LONG, o=DOUBLE, s=DOUBLE
    ),
    "daily_counts": _build_struct(
        vds_id=LONG, obs_day=DATE, truckcnt=DOUBLE, vehcnt=DOUBLE
    ),
    # Tables maintained by the traffic jobs and streams.
    "reading_archive": READING,
    "unidentified_readings": READING,
    "five_minute_rollup": _build_struct(
        vds_id=LONG,
        interval_start=TIME,
        reading_count=LONG,
        n=LONG,
        o=DOUBLE,
        s=DOUBLE,
        pctobs=DOUBLE,
    ),
    "versioned_vmt": _build_struct(
        vds_id=LONG,
        obs_year=INT,
        row_count=LONG,
        rows_without_length=LONG,
        truck_vmt=DOUBLE,
        veh_vmt=DOUBLE,
    ),
    "reporting_sketches": _build_struct(
        obs_day=DATE, row_count=LONG, stations=BinaryType()
    ),
    "enriched_readings": _build_struct(
        vds_id=LONG,
        ts=TIME,
        n=LONG,
        o=DOUBLE,
        lane_counts=INT,
        lanes=INT,
        segment_length=MILES,
        version=DATE,
        pctobs=DOUBLE,
    ),
    "district_hours": _build_struct(
        district=INT,
        hour_start=TIME,
        reading_count=LONG,
        station_count=LONG,
        vehicles=LONG,
    ),
    "station_status": _build_struct(
        vds_id=LONG,
        reading_count=LONG,
        first_ts=TIME,
        last_ts=TIME,
        last_volume=LONG,
        last_vehicle_ts=TIME,
    ),
    "session_pieces": _build_struct(
        vds_id=LONG, first_ts=TIME, last_ts=TIME, sample_count=LONG
    ),
    "annual_counts": _build_struct(
        vds_id=LONG, obs_year=INT, row_count=LONG, trucksum=DOUBLE, vehsum=DOUBLE
    ),
}

# The station ID column of each table that has one.
STATION_ID_COLUMNS = {
    "stations": "id",
    "station_versions": "id",
    "flat_stations": "id",
    **{name: "vds_id" for name, schema in TABLES.items() if "vds_id" in schema.names},
}
