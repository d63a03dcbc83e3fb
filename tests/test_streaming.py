"""Tests for streaming jobs with out-of-order input and crash recovery."""

import uuid
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from skyledger.schema import DAILY_TABLE
from skyledger.streaming.alerts import GaleStream, OutlierAlertStream
from skyledger.streaming.matching import CorrectionMatchStream
from skyledger.streaming.monitoring import FeedHealthStream
from skyledger.streaming.publishing import GatedPublishStream
from skyledger.streaming.summaries import (
    DailyMeansStream,
    LatestConditionsStream,
    MonthlyTableStream,
)
from tests.building import (
    make_arrow_table,
    at,
    correction,
    assign_row_ids,
    observation,
    make_station,
    table,
)
from tests.comparing import assert_same_rows


@pytest.fixture
def new_job(spark, tmp_path):
    def make_job(job_cls, *args):
        for input_name in job_cls.inputs:
            (tmp_path / "inbox" / input_name).mkdir(parents=True)
        return job_cls(spark, str(tmp_path / "inbox"), str(tmp_path / "job"), *args)

    return make_job


def write_landing_file(job, rows, input_name="observations", first_id=1):
    path = Path(job.inbox, input_name, f"{uuid.uuid4()}.parquet")
    pq.write_table(make_arrow_table(input_name, assign_row_ids(rows, first_id)), path)


def crash_and_resume(job):
    """Fail after writing a batch but before the checkpoint commit, then restart to replay it."""
    original_process = job.process

    def process_then_crash(batch_df, batch_id):
        original_process(batch_df, batch_id)
        raise OSError("killed")

    job.process = process_then_crash
    with pytest.raises(StreamingQueryException, match="killed"):
        job.catch_up()
    job.process = original_process
    job.catch_up()


def test_late_row_is_rejected_only_after_48_hours(new_job):
    job = new_job(DailyMeansStream)
    write_landing_file(job, [observation("2024-01-01")])
    job.catch_up()
    row_at_cutoff = observation("2023-01-01 01:00", received_at=at("2023-01-04"))
    row_after_cutoff = observation(
        "2023-01-01 23:00", received_at=at("2023-01-04 00:00:00.001")
    )
    write_landing_file(job, [row_at_cutoff, row_after_cutoff], first_id=10)
    crash_and_resume(job)
    assert [row.readings for row in job.result().collect()] == [1, 1]
    assert [row.row_id for row in job.too_late().collect()] == [11]


def test_alert_is_inserted_on_first_outlier_then_updated(new_job):
    job = new_job(OutlierAlertStream)
    hot_reading = observation("2023-01-01 12:00", temperature_c=46.0)
    write_landing_file(
        job,
        [
            hot_reading,
            observation("2023-01-01", temperature_c=45.0, wind_speed_kmh=150.0),
        ],
    )
    job.catch_up()
    assert_same_rows(job.result().select("kind", "readings"), [("heat", 1)])
    write_landing_file(
        job,
        [hot_reading, observation("2023-01-01 09:00", temperature_c=48.0)],
        first_id=10,
    )
    crash_and_resume(job)
    assert_same_rows(
        job.result().drop("station_id", "utc_day"),
        [("heat", at("2023-01-01 09:00"), at("2023-01-01 12:00"), 2, 46.0, 48.0)],
    )


def test_late_gale_reading_merges_two_episodes(new_job):
    job = new_job(GaleStream)
    episode_bounds = [at("2023-01-31 12:00"), at("2023-02-01 12:00")]
    write_landing_file(
        job,
        [observation(event_time, wind_speed_kmh=80.0) for event_time in episode_bounds],
    )
    job.catch_up()
    assert job.result().count() == 2
    write_landing_file(
        job, [observation("2023-02-01", wind_speed_kmh=110.0)], first_id=10
    )
    crash_and_resume(job)
    assert_same_rows(job.result(), [(1, *episode_bounds, 3, 110.0, "Storm")])


def test_late_row_does_not_overwrite_newer_reading(spark, new_job):
    job = new_job(
        LatestConditionsStream, table(spark, "stations", [make_station(1, 0.0, 0.0)])
    )
    write_landing_file(
        job, [observation("2023-02-01", 1), observation("2023-02-01", 2)], first_id=10
    )
    job.catch_up()
    write_landing_file(
        job, [observation("2023-01-01", 1), observation("2023-02-01", 2)]
    )
    crash_and_resume(job)
    latest_df = job.result().select("station_id", "region_code", "row_id")
    assert_same_rows(latest_df, [(1, "north", 10), (2, None, 2)])


def test_held_station_retains_published_rows_until_validation_passes(new_job):
    job = new_job(GatedPublishStream)
    daily_table = job.publisher.published[DAILY_TABLE]
    write_landing_file(job, [observation("2023-01-01")], first_id=10)
    job.catch_up()
    invalid_humidity_row = observation("2023-01-02", humidity=1.25)
    write_landing_file(job, [invalid_humidity_row], first_id=20)
    job.catch_up()
    assert_same_rows(job.publisher.held_stations(), [(1, "Humidity out of range!")])
    assert_same_rows(
        daily_table.read().select("id", "formatted_date"), [(1, at("2023-01-01"))]
    )

    write_landing_file(
        job, [invalid_humidity_row, observation("2023-01-02 06:00", humidity=0.25)]
    )
    crash_and_resume(job)
    assert_same_rows(job.result(), [(1, "published", None, 2, 1, 10.0)])
    ids_df = daily_table.read().select("id", "formatted_date")
    assert_same_rows(ids_df, [(1, at("2023-01-02")), (2, at("2023-01-01"))])


def test_unmatched_result_is_retracted_when_matching_observations_arrive(new_job):
    job = new_job(CorrectionMatchStream)
    write_landing_file(
        job, [correction(1, "2023-01-01", "2023-02-01")] * 2, "corrections"
    )
    job.catch_up()
    assert_same_rows(job.result().select("row_id", "matched"), [(None, False)])
    arrival_times = [
        "2023-01-01 23:59:59",
        "2023-01-02",
        "2023-02-02",
        "2023-02-02 00:00:01",
    ]
    write_landing_file(
        job,
        [
            observation("2023-01-01", received_at=at(arrival_time))
            for arrival_time in arrival_times
        ],
    )
    crash_and_resume(job)
    assert_same_rows(job.result().select("row_id", "matched"), [(2, True), (3, True)])


def test_feed_health_counts_all_rows_despite_clock_skew_late_file_and_crash(new_job):
    job = new_job(FeedHealthStream)
    write_landing_file(
        job,
        [
            observation("2023-01-01"),
            observation("2023-01-01", received_at=at("2999-01-01")),
        ],
    )
    job.catch_up()
    write_landing_file(
        job,
        [observation("2023-01-01 00:59", humidity=None)] * 99
        + [observation("2020-01-01")],
    )
    crash_and_resume(job)
    assert_same_rows(
        job.result(),
        [
            (at("2020-01-01"), 1, 0, 0, 0),
            (at("2023-01-01"), 100, 0, 99, 0),
            (at("2999-01-01"), 1, 0, 0, 1),
        ],
    )


def test_late_rows_update_historical_monthly_mode_exactly_once(new_job):
    job = new_job(MonthlyTableStream)
    rain_row = observation("2020-01-31", precip_type="rain")
    write_landing_file(job, [rain_row, observation("2024-01-01")])
    job.catch_up()
    snow_rows = [
        observation(f"2020-01-0{day}", precip_type="snow", temperature_c=1.0)
        for day in (1, 2)
    ]
    write_landing_file(job, [rain_row, *snow_rows], first_id=10)
    crash_and_resume(job)
    monthly_df = job.result().select(
        "readings", "avg_temperature_c", "mode_precip_type"
    )
    assert_same_rows(monthly_df, [(3, 4.0, "snow"), (1, 10.0, "none")])
