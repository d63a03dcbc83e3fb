"""Quality control: correct and flag the merged history, then average its good readings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.analysis.faults import spikes, find_stuck_runs
from skyledger.functions.times import month_start, utc_day
from skyledger.functions.values import all_of
from skyledger.operators.corrections import (
    READING_KEY,
    get_upserted_readings,
    get_valid_corrections,
    get_latest_corrections,
)
from skyledger.operators.joins import broadcast_if_within_limits
from skyledger.plans.quarantine import READING_RANGES
from skyledger.schema import CORE_MEASURES, STATION_ID
from skyledger.sinks.versions import new_version
from skyledger.workspace import materialise, scratch_scope

QUALITY_FLAGS = ("good", "range", "stuck", "spike")
_READING_COLUMNS = (*READING_KEY, "origin", "origin_id", "precip_type", *CORE_MEASURES)


def apply_history_corrections(merged: DataFrame, corrections: DataFrame) -> DataFrame:
    """Apply the latest valid corrections to the output of `merge_sources`, regardless of origin."""
    latest_corrections = materialise(
        get_latest_corrections(get_valid_corrections(corrections))
    )
    unchanged = merged.join(latest_corrections, list(READING_KEY), "left_anti")
    return unchanged.select(*_READING_COLUMNS).union(
        get_upserted_readings(latest_corrections).select(*_READING_COLUMNS)
    )


def with_quality_flags(history: DataFrame) -> DataFrame:
    """Add a `flag` column with the first match of: out of range, stuck run, spike, or else good.

    `history` must be unique by station and timestamp, and is scanned three times. Each check runs
    on all readings, including those flagged by another check. Stuck runs and spikes are rare, so
    they are combined and joined back once on station and day.
    """
    # Timestamps are unique per station, so no ID tiebreaker is needed and station-months are bounded in size.
    readings = history.withColumn("row_id", F.lit(0))
    month = month_start()
    run_days = F.sequence(
        F.col("run_start").cast("date"), F.col("run_end").cast("date")
    )
    run_interval = F.struct("run_start", "run_end").alias("run")
    stuck_runs = find_stuck_runs(readings, period=month)
    spike_readings = spikes(readings, period=month)
    runs_by_day = stuck_runs.select(
        STATION_ID, F.explode(run_days).alias("utc_day"), run_interval
    )
    spikes_by_day = spike_readings.select(
        STATION_ID, utc_day(), F.col("observed_at").alias("spike")
    )
    faults = materialise(
        runs_by_day.unionByName(spikes_by_day, allowMissingColumns=True)
        .groupBy(STATION_ID, "utc_day")
        .agg(
            F.collect_list("run").alias("runs"), F.collect_list("spike").alias("spikes")
        )
    )
    observed_at = F.col("observed_at")
    in_range = all_of(
        F.col(name).between(*bounds) for name, bounds in READING_RANGES.items()
    )
    flag = (
        F.when(~in_range, "range")
        .when(
            F.exists(
                "runs", lambda run: observed_at.between(run.run_start, run.run_end)
            ),
            "stuck",
        )
        .when(F.array_contains("spikes", observed_at), "spike")
        .otherwise("good")
    )
    return (
        history.select("*", utc_day())
        .join(broadcast_if_within_limits(faults), [STATION_ID, "utc_day"], "left")
        .select(*_READING_COLUMNS, flag.alias("flag"))
    )


def summarise_flags_by_month(flagged: DataFrame) -> DataFrame:
    """Count readings by flag and origin, and average the good readings, per station and month."""
    flag, origin = F.col("flag"), F.col("origin")
    return flagged.groupBy(STATION_ID, month_start()).agg(
        *(F.count_if(flag == name).alias(f"n_{name}") for name in QUALITY_FLAGS),
        F.count_if(origin.isin("archive", "csv")).alias("from_logs"),
        F.count_if(origin == "correction").alias("corrected"),
        *(
            F.avg(F.when(flag == "good", F.col(name))).alias(f"avg_{name}")
            for name in CORE_MEASURES
        ),
    )


def publish_quality_controlled_history(
    spark: SparkSession, merged: DataFrame, corrections: DataFrame, output_path: str
) -> DataFrame:
    """Publish the `readings` and `months` tables together as a new version of `output_path`.

    Returns the monthly summary, read back from storage.
    """
    with scratch_scope(spark), new_version(spark, output_path) as version_path:
        flagged = with_quality_flags(
            materialise(apply_history_corrections(merged, corrections))
        )
        flagged.write.parquet(f"{version_path}/readings")
        monthly_summary = summarise_flags_by_month(
            spark.read.schema(flagged.schema).parquet(f"{version_path}/readings")
        )
        monthly_summary.write.parquet(f"{version_path}/months")
    return spark.read.schema(monthly_summary.schema).parquet(f"{version_path}/months")
