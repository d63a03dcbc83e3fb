"""Tests for the number of shuffles in each job, which determines its disk usage."""

import random
from datetime import timedelta

from skyledger import session
from skyledger.analysis.quality import profile_measures
from skyledger.models.homogenise import homogenise
from skyledger.operators.cleaning import filter_valid_rows
from skyledger.operators.joins import BROADCAST_ROWS_SETTING
from skyledger.plans import incremental
from skyledger.plans.quality_control import with_quality_flags
from skyledger.plans.station_publish import StationPublisher
from skyledger.sinks.partitioned import PartitionedTable, Scope, station_bucket
from skyledger.sources.tables import observations
from tests.building import (
    at,
    make_clean_readings,
    feed,
    make_df,
    observation,
    make_station,
    table,
    write_tables,
)
from tests.comparing import assert_same_rows
from tests.watching import get_physical_plan, written_plans


def count_shuffles(plan: str) -> int:
    return plan.count("Exchange hashpartitioning") + plan.count(
        "Exchange rangepartitioning"
    )


def test_homogenise_detects_shifts_across_tiles_without_pairwise_daily_join(
    spark, monkeypatch
):
    monkeypatch.setattr("skyledger.models.homogenise.TILE_SPOTS", 2, raising=False)
    rng, start = random.Random(1), at("2022-01-01")
    rows = [
        observation(
            start + timedelta(day),
            n,
            temperature_c=rng.gauss(3 * (n == 2 and day >= 300), 0.1),
        )
        for n in range(5)
        for day in range(600)
    ]
    stations_df = table(
        spark, "stations", [make_station(n, 50 + n / 100, 8.0) for n in range(5)]
    )
    with written_plans() as plans:
        shifts_df = homogenise(make_clean_readings(spark, rows), stations_df).dropna()
    actual_df = shifts_df.selectExpr("station_id", "utc_day", "round(shift_c)")
    assert_same_rows(actual_df, [(2, start.date() + timedelta(300), 3.0)])
    assert not [
        line
        for line in "".join(plans).splitlines()
        if "centre" in line and "utc_day" in line
    ]


def test_scope_filters_many_periods_for_few_stations_without_shuffle(spark, settings):
    settings(
        {BROADCAST_ROWS_SETTING: "3", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    )
    start, rng = at("1969-06-01"), random.Random(2)
    all_rows = [
        observation(start + timedelta(day), n) for n in (1, -2) for day in range(2500)
    ]
    df, sample_df = (
        incremental.with_partition_columns(filter_valid_rows(feed(spark, rows)))
        for rows in (all_rows, rng.sample(all_rows, 150))
    )
    day_scope = incremental.get_affected_days(sample_df)
    for scope, period in (day_scope, "utc_day"), (
        day_scope.coarser("station_id", "month"),
        "month",
    ):
        selected_df = scope.within(df).select("row_id")
        assert "hashpartitioning" not in get_physical_plan(selected_df)
        assert_same_rows(
            selected_df,
            df.join(sample_df, ["station_id", period], "semi").select("row_id"),
        )


def test_reading_log_deduplicates_and_writes_batch_in_one_shuffle(spark, tmp_path):
    log = incremental.ReadingLog(spark, str(tmp_path))
    rows = [
        observation("2023-01-01", temperature_c=t, note=None)
        for t in (0.0, -0.0, 1.0, 1.0)
    ]
    log.add(filter_valid_rows(feed(spark, rows[:1])))
    with written_plans() as plans:
        log.add(filter_valid_rows(feed(spark, rows[1:])))
    assert count_shuffles(plans[-1]) == 1
    assert_same_rows(log.read().select("temperature_c"), [(0.0,), (1.0,)])


def test_monthly_rollup_of_daily_summaries_uses_one_shuffle(spark, tmp_path, settings):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    summary = incremental.MonthlySummaries(spark, str(tmp_path))
    for hour in (1, 2):
        summary.merge(
            filter_valid_rows(feed(spark, [observation(f"2023-01-01 0{hour}:00")])),
            hour,
        )
    monthly_df = (
        summary.days.read().groupBy("station_id", "month").sum("readings").drop("month")
    )
    assert count_shuffles(get_physical_plan(monthly_df)) == 1
    assert_same_rows(monthly_df, [(1, 2)])


def test_summary_upsert_into_few_buckets_does_not_shuffle(spark, tmp_path):
    target = incremental.open_station_table(
        spark, str(tmp_path), "station_id bigint", ["station_id"]
    )
    with written_plans() as plans:
        target.upsert(
            make_df(spark, station_id=range(30)).select("*", station_bucket())
        )
    assert count_shuffles(plans[-1]) == 0
    assert target.read().count() == 30


def test_profile_rebalances_by_station_before_aggregating(spark):
    plan = get_physical_plan(profile_measures(feed(spark, [observation("2023-01-01")])))
    _, rebalance, upstream_plan = plan.partition("REBALANCE_PARTITIONS_BY_COL")
    assert rebalance and "Aggregate" not in upstream_plan


def test_quality_flags_are_added_to_history_without_shuffle(spark, settings):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    start = at("2023-01-01 20:00")
    values = [5.0] * 7 + [6.0, 30.0, 7.0]
    rows = [
        observation(start + timedelta(hours=n), temperature_c=t)
        for n, t in enumerate(values)
    ]
    origin_exprs = "'feed' AS origin", "row_id AS origin_id"
    flagged_df = with_quality_flags(
        filter_valid_rows(feed(spark, rows)).selectExpr("*", *origin_exprs)
    )
    assert count_shuffles(get_physical_plan(flagged_df)) == 0
    expected_flags = ["stuck"] * 7 + ["good", "spike", "good"]
    assert_same_rows(
        flagged_df.select("origin_id", "flag"), enumerate(expected_flags, 1)
    )


def test_publish_shuffles_readings_and_digest_once_but_not_daily_rows(spark, tmp_path):
    df = feed(spark, [observation("2023-01-02"), observation("2023-01-01")])
    publisher = StationPublisher(spark, str(tmp_path))
    with written_plans() as plans:
        publisher.publish_observations(df, 1)
    assert count_shuffles(plans[0]) == 2
    assert not any(count_shuffles(plan) for plan in plans if "run_no#" in plan)
    daily_df = publisher.published["daily_weather"].read()
    assert_same_rows(daily_df.selectExpr("id", "day(formatted_date)"), [(1, 2), (2, 1)])


def test_feed_split_size_is_capped_unless_configured(
    spark, settings, monkeypatch, tmp_path
):
    data_dir = write_tables(tmp_path, observations=[observation("2023-01-01")])
    monkeypatch.setattr(session, "SPLIT_SIZE", "1k")
    settings({session.SPLIT_SETTING: "1g", "spark.sql.files.minPartitionNum": "1"})
    assert observations(spark, data_dir).rdd.getNumPartitions() == 1
    spark.conf.unset(session.SPLIT_SETTING)
    assert observations(spark, data_dir).rdd.getNumPartitions() > 1


def test_rows_with_new_ids_are_appended_in_one_shuffle(spark, settings, tmp_path):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    target = PartitionedTable(spark, str(tmp_path), "part bigint, key bigint", "part")
    target.create(make_df(spark, part=[1], key=[1]))
    df = make_df(spark, part=[1, 1, 1], key=[1, 2, 2])
    with written_plans() as plans:
        target.append_new(df, ["key"], Scope.of(df, ["key"], "part"))
    assert count_shuffles(plans[-1]) == 1
    assert_same_rows(target.read(), df)
