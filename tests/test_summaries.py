"""Tests for incrementally restating stored summaries after registry changes."""

from __future__ import annotations

import pytest
from roadsense.jobs import summaries
from roadsense.operators.daily import versioned_vmt
from roadsense.operators.readings import rollup_readings
from tests.support import table, to_sorted_tuples


def test_restate_requires_existing_summaries(store):
    with pytest.raises(ValueError, match="build them first"):
        summaries.restate_summaries(store)
