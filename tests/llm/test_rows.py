"""Test the shared helpers for skew joins, deduplication, broadcasting and SQL literals."""

from __future__ import annotations

import re

import pytest

from roadsense.llm import rows
from roadsense.llm.expressions import quoted
from roadsense.sources.scratch import materialize
from tests.support import assert_same_rows, largest_partition_share, get_query_plan


def test_skew_join_spreads_hot_key_across_partitions(as_if_large, nothing_is_small):
    members = as_if_large.range(0, 9000, numPartitions=8).selectExpr(
        "id", "struct(nullif(id % 3, 0) * id % 50) AS key"
    )
    groups = materialize(members.groupBy("key").count())
    joined = rows.skew_join_groups(members, groups, "key", "count")
    assert_same_rows(joined, members.join(groups, "key"))
    assert largest_partition_share(members.join(groups, "key")) > 0.33
    assert largest_partition_share(joined) < 0.25


def test_deduplicates_map_side_and_shuffles_text_once(as_if_large):
    docs = materialize(
        as_if_large.range(900).selectExpr(
            "IF(id % 3 = 0, NULL, id) AS doc_id", "'same' AS text"
        )
    )
    keys = materialize(
        docs.filter("doc_id IS NULL OR doc_id = 1").selectExpr(rows.ROW_KEY).distinct()
    )
    deduplicated = rows.deduplicate_by_row_key(docs, keys)
    plan_tree = get_query_plan(deduplicated).partition("\n\n")[0]
    assert (
        re.findall("WindowGroupLimit|Exchange", plan_tree)
        == ["WindowGroupLimit", "Exchange"] * 2
    )
    assert "row_number(), 1, Partial" in get_query_plan(deduplicated)
    assert_same_rows(deduplicated, [(None, "same"), (1, "same")])


def test_does_not_broadcast_table_that_is_small_only_on_disk(spark):
    wide_df = materialize(
        spark.range(2000).selectExpr("id", "repeat('x', 10000) AS filler")
    )
    assert "Broadcast" not in get_query_plan(
        spark.range(10**9).join(rows.broadcast_if_small(wide_df), "id")
    )
    assert "Broadcast" in get_query_plan(
        spark.range(10**9).join(rows.broadcast_if_small(wide_df.select("id")), "id")
    )


@pytest.mark.parametrize(
    "text", ["", "it's", '\\x20"\\', "${spark.master}", "a{2,}$", "é😀\n"]
)
def test_quoted_literal_round_trips(spark, text):
    assert spark.range(1).selectExpr(quoted(text)).first()[0] == text
