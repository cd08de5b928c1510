"""Clean and validate snapshot rows before they are loaded into the registry."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

from roadsense.functions.postmiles import normalize_postmile
from roadsense.functions.values import (
    matching_condition_names,
    resolve_name,
    text_literal,
    zero_as_null,
)
from roadsense.primitives.frames import aggregate
from roadsense.primitives.joins import skew_safe_join
from roadsense.schemas import STATION_TYPES, TABLES

# Registry column constraints: required fields and maximum string lengths.
REQUIRED_FIELDS = (
    "name",
    "cal_pm",
    "abs_pm",
    "lanes",
    "version",
    "district",
    "fwy",
    "type",
)
MAX_LENGTHS = {"name": 64, "cal_pm": 12, "dir": 2, "type": 4}

_HAS_ID = "vdsid != 0"
_ERROR_LINE_EXPR = "IF(fields IS NULL, NULL, line_no)"
_FIRST_ERROR_AGGS = (
    f"min({_ERROR_LINE_EXPR}) AS fault_line",
    f"min_by(fields, {_ERROR_LINE_EXPR}) AS fault_fields",
)
_NAME_EXPR = resolve_name("name", "user_id_1", "user_id_2", "user_id_3", "user_id_4")


@dataclass(frozen=True)
class LoadRules:
    """Configuration options for a load. The defaults are backward compatible with existing registries.

    Attributes:
        known_types: the allowed station type codes.
        bare_fractions: parse a postmile like ``.5`` as ``0.5`` rather than storing ``.5.``.
        follow_moves: assign new points whenever a station's coordinates change, not only when it is first geolocated.
    """

    known_types: tuple[str, ...] = tuple(STATION_TYPES)
    bare_fractions: bool = False
    follow_moves: bool = False


DEFAULT_RULES = LoadRules()


def filter_valid_ids(rows: DataFrame) -> DataFrame:
    """Keep rows that have a station id. Blank lines and placeholders have a null or zero id."""
    return rows.filter(_HAS_ID)


def clean_rows(rows: DataFrame, rules: LoadRules = DEFAULT_RULES) -> DataFrame:
    """Convert each row, valid or not, to the values that the registry would store.

    A missing name falls back to the user ids, zero coordinates and lengths become null, and the local postmile
    is normalized.
    """
    return rows.selectExpr(
        "path",
        "line_no",
        "vdsid",
        f"{_NAME_EXPR} AS name",
        f"{normalize_postmile('state_pm', rules.bare_fractions)} AS cal_pm",
        f"{zero_as_null('latitude')} AS latitude",
        f"{zero_as_null('longitude')} AS longitude",
        f"{zero_as_null('length')} AS segment_length",
        "abs_pm",
        "lanes",
        "version",
        "district",
        "fwy",
        "dir",
        "type",
    )


def check_columns(rows: DataFrame, rules: LoadRules = DEFAULT_RULES) -> DataFrame:
    """Return every constraint violation, labelled ``missing``, ``too_long`` or ``unknown``.

    A load stops at a file's first error. This reports all of them, so the data provider can fix them in one pass.
    """
    map_entries = ", ".join(
        f"'{field}', {expr}" for field, expr in _build_validation_exprs(rules).items()
    )
    field_results = filter_valid_ids(rows).selectExpr(
        "path", "line_no", f"explode(map({map_entries})) AS (field, problem)"
    )
    return field_results.filter("problem IS NOT NULL")


def find_first_errors(rows: DataFrame, rules: LoadRules = DEFAULT_RULES) -> DataFrame:
    """Return the ``fault_line`` and ``fault_fields`` of the first invalid row in each file that has one."""
    checked = filter_valid_ids(rows).selectExpr(
        "path", "line_no", f"{_invalid_fields_expr(rules)} AS fields"
    )
    return aggregate(checked.filter("fields IS NOT NULL"), ["path"], *_FIRST_ERROR_AGGS)


def extract_headers_and_errors(
    lines: DataFrame, rules: LoadRules = DEFAULT_RULES
) -> DataFrame:
    """Return each file's header and invalid rows. Invalid rows get a ``fault`` struct of ``line_no`` and ``fields``."""
    checked = lines.selectExpr(
        "*",
        f"IF(line_no > 1 AND {_HAS_ID}, {_invalid_fields_expr(rules)}, NULL) AS fields",
    )
    error_expr = "IF(fields IS NULL, NULL, struct(line_no, fields)) AS fault"
    return checked.filter("line_no = 1 OR fields IS NOT NULL").selectExpr(
        *lines.columns, error_expr
    )


def assign_status(rows: DataFrame) -> DataFrame:
    """Derive ``status`` and ``faulty_fields`` for rows already joined to the output of ``find_first_errors``."""
    status_expr = f"""
        CASE WHEN line_no = fault_line THEN 'rejected'
             WHEN line_no > fault_line THEN 'abandoned'
             WHEN {_HAS_ID} THEN 'accepted'
             ELSE 'skipped' END AS status"""
    reason_expr = "IF(line_no = fault_line, fault_fields, NULL) AS faulty_fields"
    return rows.selectExpr(*TABLES["snapshot_rows"].names, status_expr, reason_expr)


def classify_rows(rows: DataFrame, rules: LoadRules = DEFAULT_RULES) -> DataFrame:
    """Return every row with its original values and its validation status.

    A row without an id is ``skipped`` and processing continues. The first invalid row is ``rejected``, and since
    the file can no longer be trusted, its remaining rows are ``abandoned``. All other rows are ``accepted``.
    """
    return assign_status(
        skew_safe_join(rows, find_first_errors(rows, rules), ["path"], "left")
    )


def get_accepted_rows(
    classified_rows: DataFrame, rules: LoadRules = DEFAULT_RULES
) -> DataFrame:
    """Return the accepted rows, cleaned for loading into the registry."""
    return clean_rows(classified_rows.filter("status = 'accepted'"), rules)


def get_quarantined_rows(classified_rows: DataFrame) -> DataFrame:
    """Return the rows to quarantine, with their original values."""
    return classified_rows.filter("status != 'accepted'")


def _invalid_fields_expr(rules: LoadRules) -> str:
    return matching_condition_names(
        {
            field: f"{expr} IS NOT NULL"
            for field, expr in _build_validation_exprs(rules).items()
        }
    )


def _build_validation_exprs(rules: LoadRules) -> dict[str, str]:
    """Map each validated field to a SQL expression over a raw row that returns its cleaned value's error, or null."""
    # Normalization preserves nulls and adds at most one character, so only long postmiles need it here.
    postmile_expr = normalize_postmile("state_pm", rules.bare_fractions)
    null_check_exprs = {"name": _NAME_EXPR, "cal_pm": "state_pm"}
    length_check_exprs = {
        "name": _NAME_EXPR,
        "cal_pm": f"IF(length(state_pm) >= {MAX_LENGTHS['cal_pm']}, {postmile_expr}, '')",
    }

    cases = {field: [] for field in (*REQUIRED_FIELDS, *MAX_LENGTHS)}
    for field in REQUIRED_FIELDS:
        cases[field].append(
            f"WHEN {null_check_exprs.get(field, field)} IS NULL THEN 'missing'"
        )
    for field, max_length in MAX_LENGTHS.items():
        cases[field].append(
            f"WHEN length({length_check_exprs.get(field, field)}) > {max_length} THEN 'too_long'"
        )
    cases["type"].append(
        f"WHEN type NOT IN ({', '.join(map(text_literal, rules.known_types))}) THEN 'unknown'"
    )
    return {
        field: f"CASE {' '.join(branches)} END" for field, branches in cases.items()
    }
