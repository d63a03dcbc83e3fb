"""Tests for quality flags on readings with faults that span month boundaries."""

from datetime import timedelta

from skyledger.operators.cleaning import filter_valid_rows
from skyledger.plans.quality_control import with_quality_flags
from tests.building import at, feed, observation
from tests.comparing import assert_same_rows
from tests.watching import written_plans


def test_detects_faults_across_months_without_range_partitioning(
    spark, many_partitions
):
    segments = {
        "2023-01-31 22:00": [(5.0, "stuck")] * 3,
        "2023-04-10 00:00": [(5.0, "stuck")] * 3,
        "2023-04-30 23:00": [(6.0, "good"), (30.0, "spike"), (7.0, "good")],
        "2023-05-31 22:00": [(8.0, "good"), (-9.0, "spike"), (5.0, "good")],
    }
    rows = [
        observation(at(start) + timedelta(hours=n), temperature_c=value)
        for start, readings in segments.items()
        for n, (value, _) in enumerate(readings)
    ]
    origin_exprs = "'feed' AS origin", "row_id AS origin_id"
    with written_plans() as plans:
        flagged_df = with_quality_flags(
            filter_valid_rows(feed(spark, rows)).selectExpr("*", *origin_exprs)
        )
    assert "rangepartitioning" not in "".join(plans)
    expected_flags = [flag for readings in segments.values() for _, flag in readings]
    assert_same_rows(
        flagged_df.select("origin_id", "flag"), enumerate(expected_flags, 1)
    )
