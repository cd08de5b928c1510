"""Dry-run reports on the changes a snapshot load would make and the data it would discard."""

from __future__ import annotations

from pyspark.sql import DataFrame

from roadsense.functions.values import matching_condition_names
from roadsense.operators.history import compute_service_spans
from roadsense.operators.merge import (
    MERGED_STATION,
    append_versions,
    assign_links,
    summarize_batch,
    upsert_stations,
)
from roadsense.primitives.frames import aggregate
from roadsense.primitives.joins import skew_safe_join
from roadsense.registry import Registry

_UNVERSIONED_FIELDS = ("name", "cal_pm", "type", "district", "fwy", "dir")


def build_file_report(classified_rows: DataFrame) -> DataFrame:
    """Report each file's row counts by status and its first validation error, for follow-up with the provider."""
    return aggregate(
        classified_rows,
        ["path"],
        *(
            f"count_if(status = '{status}') AS {status}"
            for status in ("accepted", "skipped", "abandoned")
        ),
        "min(IF(status = 'rejected', line_no, NULL)) AS rejected_line",
        "min(faulty_fields) AS faulty_fields",
    )


def preview_station_changes(
    accepted: DataFrame, stations: DataFrame, versions: DataFrame
) -> DataFrame:
    """Return the upsert action (insert, update or unchanged) and last source line for each station in the batch.

    ``from_older_snapshot`` flags a source line older than the station's latest known version, as happens with a
    late-arriving file.
    """
    latest_versions = aggregate(versions, ["id"], "max(version) AS newest_stored")
    stored = stations.selectExpr("*", "true AS known")
    changed = matching_condition_names(
        {name: f"NOT {name} <=> {merged}" for name, merged in MERGED_STATION.items()}
    )
    joined = (
        summarize_batch(accepted)
        .join(stored, "id", "left")
        .join(latest_versions, "id", "left")
    )
    return joined.selectExpr(
        "*", f"IF(known, {changed}, NULL) AS changed_fields"
    ).selectExpr(
        "id",
        "IF(known, IF(changed_fields IS NULL, 'unchanged', 'update'), 'insert') AS action",
        "changed_fields",
        "last_row.path AS source_path",
        "last_row.line_no AS source_line_no",
        "last_row.version < greatest(newest_version, newest_stored) AS from_older_snapshot",
    )


def find_ignored_values(
    accepted: DataFrame, versions: DataFrame, links: DataFrame
) -> DataFrame:
    """Return rows whose district, freeway or configuration is silently ignored in favour of an earlier value."""
    merged_links = assign_links(links, summarize_batch(accepted)).selectExpr(
        "vds_id AS vdsid", "district_id", "freeway_id", "freeway_dir"
    )
    merged_versions = append_versions(versions, accepted).selectExpr(
        "id AS vdsid", "version", "lanes AS kept_lanes", "segment_length AS kept_length"
    )
    merged = merged_versions.join(merged_links, "vdsid")
    flagged = skew_safe_join(accepted, merged, ["vdsid", "version"]).selectExpr(
        "path",
        "line_no",
        "vdsid",
        "NOT district <=> district_id AS district_ignored",
        "NOT (fwy <=> freeway_id AND dir <=> freeway_dir) AS freeway_ignored",
        "NOT (lanes <=> kept_lanes AND segment_length <=> kept_length) AS configuration_ignored",
    )
    return flagged.filter(
        "district_ignored OR freeway_ignored OR configuration_ignored"
    )


def compute_lifecycle_impact(accepted: DataFrame, registry: Registry) -> DataFrame:
    """Return the stations that the load would deploy, retire or reactivate.

    A new snapshot retires every station in the district that it omits, so a single corrupt or partial file can
    retire many stations.
    """

    def get_service_states(
        stations: DataFrame, versions: DataFrame, links: DataFrame
    ) -> DataFrame:
        spans = compute_service_spans(versions, links).join(stations, "id", "left_semi")
        return spans.selectExpr(
            "id",
            "district",
            "retired",
            "IF(retired IS NULL, 'active', 'retired') AS state",
        )

    stations, versions, links, _ = registry
    batch = summarize_batch(accepted)
    before = get_service_states(stations, versions, links).selectExpr(
        "id", "state AS earlier"
    )
    after = get_service_states(
        upsert_stations(stations, batch),
        append_versions(versions, accepted),
        assign_links(links, batch),
    )
    # A left join is enough: loads never delete, so every station in `before` is also in `after`.
    changed = after.join(before, "id", "left").filter("NOT earlier <=> state")
    return changed.selectExpr(
        "id",
        "district",
        "coalesce(earlier, 'absent') AS state_before",
        "state AS state_after",
        "retired",
    )


def build_attribute_history(accepted: DataFrame) -> DataFrame:
    """Build a change log, by snapshot date, of the attributes that the registry does not version."""
    field_exprs = ", ".join(
        f"string({field}) AS {field}" for field in _UNVERSIONED_FIELDS
    )
    deduplicated = aggregate(
        accepted,
        ["vdsid", "version"],
        f"min(struct(path, line_no, {field_exprs})) AS new",
    )
    window = "OVER (PARTITION BY vdsid ORDER BY version)"
    lagged = deduplicated.selectExpr(
        "*", f"lag(version) {window} AS previous_version", f"lag(new) {window} AS old"
    )
    comparisons = ", ".join(
        f"struct('{field}' AS field, previous_version, old.{field} AS old_value, new.{field} AS new_value)"
        for field in _UNVERSIONED_FIELDS
    )
    unpivoted = lagged.filter("old IS NOT NULL").selectExpr(
        "vdsid", "version", f"inline(array({comparisons}))"
    )
    return unpivoted.filter("NOT old_value <=> new_value")
