"""Tests for the side table of late-arriving rows excluded from the daily means."""

from datetime import timedelta

from skyledger.sources.tables import observations
from skyledger.streaming.summaries import DailyMeansStream
from tests.building import at, observation, write_tables
from tests.comparing import assert_same_rows
from tests.watching import written_plans


def test_only_potentially_late_rows_are_reparsed_for_any_utc_offset(spark, tmp_path):
    deadlines = {
        "2023-01-10 00:00:00.000 +2359": at("2023-01-12"),
        "2023-01-10 12:00:00.000": at("2023-01-13"),
        "2023-01-10 23:59:00.000 -2359": at("2023-01-14"),
    }
    rows = [
        observation("2023-01-10")
        | {"formatted_date": text, "received_at": deadline + delay}
        for text, deadline in deadlines.items()
        for delay in (timedelta(0), timedelta(seconds=1))
    ]
    rows = [row | {"row_id": row_id} for row_id, row in enumerate(rows, 1)]
    batch_df = observations(spark, write_tables(tmp_path, observations=rows))
    job = DailyMeansStream(spark, str(tmp_path / "inbox"), str(tmp_path / "job"))
    with written_plans() as plans:
        job.process(batch_df, 0)
    assert_same_rows(job.too_late().select("row_id"), [(2,), (4,), (6,)])
    assert_same_rows(job.result().selectExpr("day(utc_day)"), [(9,), (10,), (11,)])
    pre_parse_nodes = "".join(plan.partition("RLIKE")[2] for plan in plans).splitlines()
    assert [
        node for node in pre_parse_nodes if "Filter" in node and "received_at" in node
    ]
