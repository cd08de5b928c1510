"""Station history: point-in-time version lookups, deployments and retirements.

Each district sends snapshots on its own dates, which can only be inferred from its stations' versions. A station is
in service as long as it appears in its district's snapshots.

There is at most one version per station and date, and one calendar row per district and date. The window partitions
below are therefore bounded by the number of days, regardless of network size.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadsense.primitives.frames import aggregate
from roadsense.primitives.joins import skew_safe_join, join_unskewed

_STATION_WINDOW = "OVER (PARTITION BY id ORDER BY version)"
_DISTRICT_WINDOW = "OVER (PARTITION BY district ORDER BY version)"
_YEARS = range(1990, 2100)

# This many versions take 10 MB in memory, regardless of their compressed size on disk.
MAX_BROADCAST_VERSIONS = 250_000


def get_latest_versions(versions: DataFrame) -> DataFrame:
    """Return the latest version of each station."""
    return aggregate(
        versions,
        ["id"],
        "max(version) AS version",
        "max_by(lanes, version) AS lanes",
        "max_by(segment_length, version) AS segment_length",
    )


def get_versions_as_of(versions: DataFrame, as_of: datetime) -> DataFrame:
    """Return each station's effective version at local time ``as_of``. Versions take effect at midnight."""
    return get_latest_versions(
        versions.filter(f"version <= DATE '{as_of.date().isoformat()}'")
    )


def get_first_and_last_versions(versions: DataFrame) -> DataFrame:
    """Return one row per station with its first and last version."""
    return aggregate(
        versions,
        ["id"],
        "min(version) AS deployed",
        "max(version) AS last_listed",
        "min_by(lanes, version) AS deployed_lanes",
        "min_by(segment_length, version) AS deployed_length",
        "max_by(lanes, version) AS last_lanes",
        "max_by(segment_length, version) AS last_length",
    )


def asof_join_versions(
    facts: DataFrame,
    versions: DataFrame,
    time_expr: str,
    *,
    summarized: bool = False,
    measure: bool = True,
) -> DataFrame:
    """Add the ``lanes``, ``segment_length`` and ``version`` effective for ``vds_id`` as of ``time_expr``.

    This is a left join: facts that predate every version of their station get nulls. The latest version never expires.

    Args:
        time_expr: a date or timestamp SQL expression.
        summarized: whether the facts have one row per station and time bucket, so the time range bounds the rows
            per station. If a shuffle is needed, such facts are merged with the versions in a single sort.
        measure: whether to count the versions eagerly and broadcast them if small enough, to avoid shuffling facts.
    """
    broadcast_enabled = not facts.sparkSession.conf.get(
        "spark.sql.autoBroadcastJoinThreshold"
    ).startswith("-")
    if measure and broadcast_enabled and versions.count() <= MAX_BROADCAST_VERSIONS:
        return _join_by_binary_search(facts, versions, time_expr)
    return (_join_by_forward_fill if summarized else _join_by_month)(
        facts, versions, time_expr
    )


def _join_by_binary_search(
    facts: DataFrame, versions: DataFrame, time_expr: str
) -> DataFrame:
    """Broadcast each station's versions as a sorted array and binary search it for each fact's effective version."""
    histories = aggregate(
        versions,
        ["id AS vds_id"],
        "sort_array(collect_list(struct(version, lanes, segment_length))) AS _history",
        "transform(sequence(int(log2(count(*))) + 1, 0), bit -> shiftleft(1, bit)) AS _steps",
    )
    search_step = "(_at, _step) -> IF(get(_history, _at + _step).version <= _day, _at + _step, _at)"
    joined = join_unskewed(
        facts.selectExpr("*", f"date({time_expr}) AS _day"),
        F.broadcast(histories),
        ["vds_id"],
        "left",
    )
    with_version = joined.selectExpr(
        "*", f"get(_history, aggregate(_steps, -1, {search_step})) AS _in_force"
    )
    return with_version.select(
        *facts.columns,
        "_in_force.lanes",
        "_in_force.segment_length",
        "_in_force.version",
    )


def _join_by_month(facts: DataFrame, versions: DataFrame, time_expr: str) -> DataFrame:
    """Explode each version into the months it is valid in, then join facts on station and month.

    Each fact is compared with one month's versions rather than the station's full history, and a skewed station's
    rows are distributed across months. All times after the latest version share one month bucket.
    """

    def month_index(date_expr: str) -> str:
        # Clamp so that a mistyped year cannot cause a row explosion; the exact dates still determine the match.
        return f"greatest(least(12 * year({date_expr}) + month({date_expr}), {12 * _YEARS.stop}), {12 * _YEARS.start})"

    max_month = (
        versions.sort(F.desc("version"))
        .limit(1)
        .selectExpr(month_index("version"))
        .scalar()
    )
    intervals = versions.selectExpr(
        "id AS vds_id",
        "lanes",
        "segment_length",
        "version",
        f"lead(version) {_STATION_WINDOW} AS _until",
    )
    months = F.sequence(
        F.expr(month_index("version")),
        F.least(F.expr(month_index("_until")), max_month),
    )
    by_month = intervals.withColumn("_month", F.explode(months)).hint("shuffle_hash")
    keyed = facts.selectExpr("*", f"date({time_expr}) AS _day").withColumn(
        "_month", F.least(F.expr(month_index("_day")), max_month)
    )
    in_range = "version <= _day AND (_until IS NULL OR _day < _until)"
    return skew_safe_join(
        keyed, by_month, ["vds_id", "_month"], "left", where=in_range
    ).drop("_day", "_month", "_until")


def _join_by_forward_fill(
    facts: DataFrame, versions: DataFrame, time_expr: str
) -> DataFrame:
    change_expr = "struct(lanes, segment_length, version) AS _change"
    changes = versions.selectExpr("id AS vds_id", "version AS _day", change_expr)
    events = facts.selectExpr("*", f"date({time_expr}) AS _day").unionByName(
        changes, allowMissingColumns=True
    )
    running_window = "OVER (PARTITION BY vds_id ORDER BY _day, _change IS NULL ROWS UNBOUNDED PRECEDING)"
    forward_filled = events.selectExpr(
        "*", f"last(_change) IGNORE NULLS {running_window} AS _in_force"
    )
    return forward_filled.filter("_change IS NULL").select(
        *facts.columns, "_in_force.*"
    )


def with_district(versions: DataFrame, links: DataFrame) -> DataFrame:
    """Add each station's ``district``, dropping stations without a district link."""
    districts = links.filter("district_id IS NOT NULL").selectExpr(
        "vds_id AS id", "district_id AS district"
    )
    return versions.join(districts, "id")


def get_latest_snapshot_dates(versions: DataFrame, links: DataFrame) -> DataFrame:
    """Return the latest snapshot date for each district."""
    latest_versions = aggregate(versions, ["id"], "max(version) AS version")
    return aggregate(
        with_district(latest_versions, links), ["district"], "max(version) AS version"
    )


def build_district_calendar(versions: DataFrame, links: DataFrame) -> DataFrame:
    """Return each district's numbered snapshot dates, with the station count (``listed``) and ``next_version``."""
    snapshots = aggregate(
        with_district(versions, links), ["district", "version"], "count(*) AS listed"
    )
    return snapshots.selectExpr(
        "*",
        f"row_number() {_DISTRICT_WINDOW} AS snapshot_no",
        f"lead(version) {_DISTRICT_WINDOW} AS next_version",
    )


def compute_service_spans(versions: DataFrame, links: DataFrame) -> DataFrame:
    """Return the service dates, links, and first and last configuration of each station with a district.

    ``retired`` is the date of the district's first snapshot after the station's last version, or null while the
    station is in service. A station that reappears after missing some snapshots is not considered retired.
    """
    district_links = links.filter("district_id IS NOT NULL").selectExpr(
        "vds_id AS id",
        "district_id AS district",
        "freeway_id",
        "freeway_dir",
        "type_id AS vdstype",
    )
    calendar = build_district_calendar(versions, links)
    next_snapshots = calendar.selectExpr(
        "district", "version AS last_listed", "next_version AS retired"
    )
    version_ranges = district_links.join(get_first_and_last_versions(versions), "id")
    spans = skew_safe_join(
        version_ranges, next_snapshots, ["district", "last_listed"], spread_by=["id"]
    )
    return spans.selectExpr(
        *district_links.columns,
        "deployed",
        "last_listed",
        "retired",
        "deployed_lanes",
        "deployed_length",
        "last_lanes",
        "last_length",
    )


def compute_continuous_service_periods(
    versions: DataFrame, links: DataFrame
) -> DataFrame:
    """Return each station's runs of consecutive district snapshots, exposing gaps ``compute_service_spans`` ignores."""
    calendar = build_district_calendar(versions, links)
    district_versions = with_district(versions.selectExpr("id", "version"), links)
    station_snapshots = skew_safe_join(
        district_versions, calendar, ["district", "version"], spread_by=["id"]
    )
    # Gaps and islands: the number of district snapshots a station has missed is constant within a run.
    runs = aggregate(
        station_snapshots.selectExpr(
            "*", f"snapshot_no - row_number() {_STATION_WINDOW} AS missed"
        ),
        ["id", "district", "missed"],
        "min(version) AS first_listed",
        "max(version) AS last_listed",
        "count(*) AS snapshot_count",
        "max_by(next_version, version) AS ended",
    )
    run_number = "row_number() OVER (PARTITION BY id ORDER BY first_listed) AS spell"
    return runs.selectExpr(
        "id",
        run_number,
        "district",
        "first_listed",
        "last_listed",
        "snapshot_count",
        "ended",
    )


def compute_district_churn(versions: DataFrame, links: DataFrame) -> DataFrame:
    """Count the stations added, returned, dropped and retired per district and snapshot date."""
    transitions = versions.selectExpr(
        "id",
        "version",
        f"lag(version) {_STATION_WINDOW} AS came_from",
        f"lead(version) {_STATION_WINDOW} IS NULL AS is_last",
    )
    transition_counts = aggregate(
        with_district(transitions, links),
        ["district", "version", "came_from"],
        "count(*) AS stations",
        "count_if(is_last) AS leaving",
    )
    snapshot_counts = aggregate(
        transition_counts,
        ["district", "version"],
        "sum(stations) AS listed",
        "sum(IF(came_from IS NULL, stations, 0)) AS added",
        "sum(leaving) AS leaving",
        "max(came_from) AS latest_origin",
        "max_by(stations, came_from) AS from_latest_origin",
    )
    with_previous = snapshot_counts.selectExpr(
        "*",
        f"lag(version) {_DISTRICT_WINDOW} AS previous_version",
        f"lag(listed, 1, 0) {_DISTRICT_WINDOW} AS listed_before",
        f"lag(leaving, 1, 0) {_DISTRICT_WINDOW} AS retired",
    )
    retained_count = "IF(latest_origin = previous_version, from_latest_origin, 0)"
    return with_previous.selectExpr(
        "district",
        "version",
        "previous_version",
        "listed",
        "added",
        f"listed - added - {retained_count} AS returned",
        f"listed_before - {retained_count} AS dropped",
        "retired",
    )


def compute_configuration_periods(versions: DataFrame) -> DataFrame:
    """Collapse consecutive versions with the same lanes and length into periods. ``valid_to`` is exclusive."""
    unchanged = f"lanes <=> lag(lanes) {_STATION_WINDOW} AND segment_length <=> lag(segment_length) {_STATION_WINDOW}"
    flagged = versions.selectExpr("*", f"{unchanged} AS same")
    periods = aggregate(
        flagged.selectExpr("*", f"count_if(NOT same) {_STATION_WINDOW} AS period"),
        ["id", "period", "lanes", "segment_length"],
        "min(version) AS valid_from",
        "max(version) AS last_confirmed",
        "count(*) AS version_count",
    )
    valid_to = "lead(valid_from) OVER (PARTITION BY id ORDER BY valid_from) AS valid_to"
    return periods.selectExpr(
        "id",
        "valid_from",
        valid_to,
        "last_confirmed",
        "lanes",
        "segment_length",
        "version_count",
    )


def compute_lane_miles_history(versions: DataFrame, links: DataFrame) -> DataFrame:
    """Sum monitored mainline miles and lane-miles per district, freeway and snapshot date, using current links."""
    mainline = links.filter(
        "type_id = 'ML' AND district_id IS NOT NULL AND freeway_id IS NOT NULL"
    )
    return aggregate(
        versions.join(mainline.withColumnRenamed("vds_id", "id"), "id"),
        ["district_id AS district", "freeway_id", "version"],
        "count(*) AS station_count",
        "count_if(segment_length IS NULL) AS without_length",
        "coalesce(double(sum(segment_length)), 0D) AS miles",
        "coalesce(double(sum(lanes * segment_length)), 0D) AS lane_miles",
    )
