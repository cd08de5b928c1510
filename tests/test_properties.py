"""Property-based tests comparing parsing and validation with the serial loader. The malformed input is synthetic."""

from __future__ import annotations

from hypothesis import HealthCheck, Phase, given, settings
from hypothesis import strategies as st

from roadsense.operators import validation
from tests.serial_loader import SerialLoader
from tests.support import make_arrow_table, line, table, to_sorted_tuples

# Each example triggers several Spark jobs, so use a few examples with many lines each.
few_large_examples = settings(
    max_examples=6,
    deadline=None,
    derandomize=True,
    phases=[Phase.generate],
    suppress_health_check=list(HealthCheck),
)

postmiles = st.none() | st.text("0599..RL- é", max_size=15)
numbers = st.none() | st.text("0159.-x", max_size=12)
names = st.none() | st.text('ab0" é', max_size=5)
lines = st.lists(
    st.builds(
        line,
        st.just(1),
        state_pm=postmiles,
        latitude=numbers,
        county=numbers,
        name=names,
        user_id_4=names,
    ),
    min_size=40,
    max_size=60,
)


@few_large_examples
@given(lines)
def test_accepted_rows_match_serial_loader(spark, rows):
    rows = [
        row
        | {
            "vdsid": id_,
            "path": str(id_),
            "line_no": 2,
            "version": "2020-01-10",
            "latitude": None,
            "county": None,
        }
        for id_, row in enumerate(rows, start=1)
    ]
    loader = SerialLoader()
    for row in make_arrow_table("snapshot_rows", rows).to_pylist():
        loader.load_row(row)
    accepted_df = validation.get_accepted_rows(
        validation.classify_rows(table(spark, "snapshot_rows", rows))
    )
    assert to_sorted_tuples(accepted_df, "vdsid", "name", "cal_pm") == to_sorted_tuples(
        loader.stations.values(), "id", "name", "cal_pm"
    )
