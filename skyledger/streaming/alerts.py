"""Streaming jobs that detect severe weather. Only readings that breach a threshold are stored."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skyledger.functions.times import hours_interval
from skyledger.functions.values import is_above, any_of, below
from skyledger.functions.wind import is_gale, wind_strength
from skyledger.operators.cleaning import filter_valid_rows
from skyledger.operators.outliers import (
    COLD_LIMIT_C,
    HEAT_LIMIT_C,
    unusual_humidity,
    unusual_wind,
)
from skyledger.plans.incremental import (
    STATION_DAY_KEY,
    IncrementalSummary,
    open_station_table,
)
from skyledger.schema import STATION_KEY, STATION_ID
from skyledger.sinks.partitioned import Scope
from skyledger.streaming.job import StreamJob

EPISODE_GAP_HOURS = 12

_SPAN_FIELDS = "first_at timestamp_ntz, last_at timestamp_ntz, readings bigint"


def _span_aggregates() -> list[Column]:
    return [
        F.min("observed_at").alias("first_at"),
        F.max("observed_at").alias("last_at"),
        F.count("*").alias("readings"),
    ]


def _alert_conditions() -> dict[str, tuple[str, Column]]:
    """Map each alert kind to its measure column and trigger condition."""
    return {
        "cold": ("temperature_c", below("temperature_c", COLD_LIMIT_C)),
        "heat": ("temperature_c", is_above("temperature_c", HEAT_LIMIT_C)),
        "humidity": ("humidity", unusual_humidity("humidity")),
        "wind": ("wind_speed_kmh", unusual_wind("wind_speed_kmh")),
    }


class Alerts(IncrementalSummary):
    """Incremental summary with one alert per station, day and kind."""

    schema = (
        f"station_id bigint, utc_day date, kind string, {_SPAN_FIELDS}, "
        "lowest double, highest double"
    )

    def summarise(self, readings_df: DataFrame) -> DataFrame:
        values = {
            kind: F.when(condition, F.col(name))
            for kind, (name, condition) in _alert_conditions().items()
        }
        return (
            readings_df.withColumns(values)
            .unpivot([*STATION_DAY_KEY, "observed_at"], list(values), "kind", "value")
            .filter(F.col("value").isNotNull())
            .groupBy(*STATION_DAY_KEY, "kind")
            .agg(
                *_span_aggregates(),
                F.min("value").alias("lowest"),
                F.max("value").alias("highest"),
            )
        )


class OutlierAlertStream(StreamJob):
    """Creates an alert on the first outlier reading and updates it with each later one."""

    @property
    def alerts(self) -> Alerts:
        return Alerts(self.spark, self.folder)

    def stream(self) -> DataFrame:
        is_outlier = any_of(condition for _, condition in _alert_conditions().values())
        return self.watch("observations").filter(is_outlier)

    def process(self, batch_df: DataFrame, batch_no: int) -> None:
        self.alerts.merge(filter_valid_rows(batch_df), batch_no)

    def result(self) -> DataFrame:
        return self.alerts.read()


class GaleEpisodes(IncrementalSummary):
    """Aggregates gale readings by half day and sessionises the aggregates into episodes.

    A half day is too short to contain a session gap, so episodes can be recomputed without
    re-reading individual readings.
    """

    schema = f"station_id bigint, utc_day date, {_SPAN_FIELDS}, peak_wind_kmh double"

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        fields = f"station_id bigint, {_SPAN_FIELDS}, peak_wind_kmh double, wind_strength string"
        self.episodes = open_station_table(
            spark, f"{folder}/episodes", fields, STATION_KEY
        )

    def summarise(self, readings_df: DataFrame) -> DataFrame:
        half_day = F.floor(F.hour("observed_at") / EPISODE_GAP_HOURS)
        return readings_df.groupBy(*STATION_DAY_KEY, half_day).agg(
            *_span_aggregates(), F.max("wind_speed_kmh").alias("peak_wind_kmh")
        )

    def store(
        self, updates_df: DataFrame, affected_scope: Scope, batch_no: int
    ) -> None:
        super().store(updates_df, affected_scope, batch_no)
        affected_stations = affected_scope.coarser(STATION_ID, "station_bucket")
        window = Window.partitionBy(STATION_ID).orderBy("first_at")
        follows_gap = F.col("first_at") > F.lag("last_at").over(
            window
        ) + hours_interval(EPISODE_GAP_HOURS)
        episodes_df = (
            self.days.read_within(affected_stations)
            .withColumn("follows_gap", follows_gap)
            .withColumn("episode", F.count_if("follows_gap").over(window))
            .groupBy(STATION_ID, "station_bucket", "episode")
            .agg(
                F.min("first_at").alias("first_at"),
                F.max("last_at").alias("last_at"),
                F.sum("readings").alias("readings"),
                F.max("peak_wind_kmh").alias("peak_wind_kmh"),
            )
        )
        self.episodes.replace(
            episodes_df.select("*", wind_strength("peak_wind_kmh")), affected_stations
        )


class GaleStream(StreamJob):
    """Maintains episodes of gale-force wind. A late reading can extend or merge them at any time."""

    @property
    def gales(self) -> GaleEpisodes:
        return GaleEpisodes(self.spark, self.folder)

    def stream(self) -> DataFrame:
        return self.watch("observations").filter(is_gale("wind_speed_kmh"))

    def process(self, batch_df: DataFrame, batch_no: int) -> None:
        self.gales.merge(filter_valid_rows(batch_df), batch_no)

    def result(self) -> DataFrame:
        return self.gales.episodes.read().drop("station_bucket")
