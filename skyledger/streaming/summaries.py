"""Streaming jobs that keep daily means, monthly summaries and current conditions up to date."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.functions.times import hours_interval, utc_day, parse_local_date
from skyledger.functions.wind import wind_strength
from skyledger.operators.cleaning import filter_valid_rows
from skyledger.operators.rollups import DAILY_MEASURES, MONTHLY_VALUE_COLUMNS
from skyledger.plans.incremental import DailyMeans, MonthlySummaries, open_station_table
from skyledger.schema import STATION_KEY, STATION_ID
from skyledger.sinks.partitioned import station_bucket
from skyledger.streaming.job import StreamJob
from skyledger.workspace import run_concurrently


class DailyMeansStream(StreamJob):
    """Maintains each station's daily means from rows received within the allowed lateness.

    Lateness is measured per row, from the end of its UTC day to `received_at`. No watermark is
    used, so one station's fast clock cannot cause other stations' rows to be treated as late.
    """

    allowed_lateness_hours = 48

    @property
    def means(self) -> DailyMeans:
        return DailyMeans(self.spark, self.folder)

    def process(self, batch_df: DataFrame, batch_no: int) -> None:
        valid_df = filter_valid_rows(batch_df)
        deadline = utc_day().cast("timestamp_ntz") + hours_interval(
            24 + self.allowed_lateness_hours
        )
        is_late = F.col("received_at") > deadline
        # UTC offsets are under a day, so the local date shows that most rows are on time without
        # parsing the full timestamp.
        local_date = parse_local_date(F.col("formatted_date")).cast("timestamp_ntz")
        may_be_late = F.col("received_at") > local_date + hours_interval(
            self.allowed_lateness_hours
        )
        late_df = filter_valid_rows(batch_df.filter(may_be_late)).filter(is_late)
        late_rows_path = f"{self.folder}/too_late/batch_no={batch_no}"
        run_concurrently(
            self.spark,
            partial(self.means.merge, valid_df.filter(~is_late), batch_no),
            partial(late_df.write.parquet, late_rows_path, mode="overwrite"),
        )

    def result(self) -> DataFrame:
        return self.means.read()

    def too_late(self) -> DataFrame:
        return self.spark.read.parquet(f"{self.folder}/too_late")


class MonthlyTableStream(StreamJob):
    """Maintains each station's monthly means and precipitation mode, with no lateness limit."""

    @property
    def months(self) -> MonthlySummaries:
        return MonthlySummaries(self.spark, self.folder)

    def process(self, batch_df: DataFrame, batch_no: int) -> None:
        self.months.merge(filter_valid_rows(batch_df), batch_no)

    def result(self) -> DataFrame:
        return self.months.read().select(
            STATION_ID, "month", "readings", *MONTHLY_VALUE_COLUMNS
        )


class LatestConditionsStream(StreamJob):
    """Maintains each station's latest reading. Streaming state is one row per station."""

    output_mode = "update"

    def __init__(
        self, spark: SparkSession, inbox: str, folder: str, stations: DataFrame
    ):
        super().__init__(spark, inbox, folder)
        self.registry = stations.select(STATION_ID, "station_name", "region_code")
        self.board = open_station_table(
            spark,
            f"{folder}/board",
            "station_id bigint, station_name string, region_code string, row_id bigint, "
            "observed_at timestamp_ntz, precip_type string, temperature_c double, "
            "humidity double, wind_speed_kmh double, wind_strength string",
            STATION_KEY,
        )

    def stream(self) -> DataFrame:
        reading = F.struct("row_id", "observed_at", "precip_type", *DAILY_MEASURES)
        sort_key = F.struct("observed_at", F.bitwise_not("row_id"))
        valid_df = filter_valid_rows(self.watch("observations"))
        latest_df = valid_df.groupBy(STATION_ID).agg(
            F.max_by(reading, sort_key).alias("newest")
        )
        return latest_df.select(STATION_ID, "newest.*")

    def process(self, batch_df: DataFrame, batch_no: int) -> None:
        updates_df = batch_df.join(self.registry, STATION_ID, "left").select(
            "*", wind_strength("wind_speed_kmh"), station_bucket()
        )
        self.board.upsert(updates_df)

    def result(self) -> DataFrame:
        return self.board.read().drop("station_bucket")
