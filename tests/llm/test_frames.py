"""Tests for running totals over keys that span multiple partitions."""

from collections import Counter

from pyspark.sql.functions import col

from barwright.llm.frames import with_running_total
from tests.builders import rows_of


def test_running_total_spans_partitions_for_hot_rare_and_null_keys(spark, set_conf):
    set_conf("spark.sql.adaptive.coalescePartitions.enabled", False)
    df = spark.range(600).selectExpr(
        "id",
        "CASE WHEN id % 3 = 0 THEN NULL WHEN id % 3 = 1 THEN 7 ELSE id % 40 END AS group",
    )

    totals_df = with_running_total(df, "before", col("id") % 5, ["id"], keys=["group"])

    running_totals, expected = Counter(), []
    for row_id, group in rows_of(df):
        expected.append((row_id, group, running_totals[group]))
        running_totals[group] += row_id % 5
    assert rows_of(totals_df) == expected
