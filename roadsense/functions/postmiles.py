"""Expressions for postmiles (positions along a freeway).

A local postmile is a string with an optional letter prefix, such as ``R4.5``. An absolute postmile is a number
that increases northbound and eastbound along the entire freeway.
"""

from __future__ import annotations


def normalize_postmile(state_pm: str, bare_fractions: bool = False) -> str:
    """Normalize a local postmile to its stored form: the prefix, then the number rounded half up to three decimals.

    Trailing zeros and any suffix are stripped but the decimal point is kept, so ``R4.500`` becomes ``R4.5`` and
    ``10`` becomes ``10.``. Existing registries treat a leading dot as part of the prefix and store ``.5`` as
    ``.5.``; with ``bare_fractions`` it is parsed as ``0.5``.
    """
    postmile = (
        rf"regexp_replace({state_pm}, r'^([^0-9]*)(?=\.[0-9])', r'$1\0')"
        if bare_fractions
        else state_pm
    )
    prefix = f"regexp_extract({postmile}, '(?s)^([^0-9]*).', 1)"
    # The fourth decimal place determines the rounding, so later digits are dropped and need not fit the decimal type.
    digits = rf"regexp_extract({postmile}, r'0*([0-9]+(\.[0-9]{{1,4}})?)', 1)"
    rounded = f"coalesce(string(try_cast('0' || {digits} AS DECIMAL(38, 3))), {digits} || '.')"
    return f"IF({state_pm} = '', '', {prefix} || trim(TRAILING '0' FROM {rounded}))"


def postmile_numeric(cal_pm: str) -> str:
    """Parse a stored postmile as a decimal, ignoring its prefix and sign; return null if no valid number remains."""
    return f"try_cast(regexp_replace({cal_pm}, '[^0-9.^]', '') AS DECIMAL(18, 3))"


def travel_postmile(direction: str, abs_pm: str) -> str:
    """Return a sort key that increases in the direction of travel: the postmile for N or E, otherwise its negation."""
    return f"IF({direction} IN ('N', 'E'), 0D + {abs_pm}, 0D - {abs_pm})"


def facility_label(freeway_id: str, direction: str) -> str:
    """Concatenate the freeway id and direction into a label such as ``10E``; return null if either is null."""
    return f"(string({freeway_id}) || {direction})"


def vehicle_miles(vehicle_count: str, segment_length: str) -> str:
    """Compute vehicle miles travelled (VMT) over a segment; return null if its length is unknown."""
    return f"(double({vehicle_count}) * double({segment_length}))"
