"""Volume and data quality metrics for the feed, grouped by the hour in which rows were received."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.filesystem import read_parquet_or_empty
from skyledger.functions.times import epoch_hour, from_epoch_hour, hours_interval
from skyledger.operators.cleaning import has_core_measures, parse_rows
from skyledger.streaming.job import StreamJob

_COUNT_COLUMNS = ("raw_rows", "bad_time", "missing_measure", "over_a_day_late")


class FeedHealthStream(StreamJob):
    """Counts rows, invalid timestamps, missing measures and rows over a day late, per arrival hour.

    Each batch writes its counts to its own partition, and they are summed on read. There is no
    state or watermark, so late files and future-dated rows never cause rows to be dropped.
    """

    def process(self, batch_df: DataFrame, batch_no: int) -> None:
        received_at = F.col("received_at")
        by_hour = parse_rows(batch_df).groupBy(from_epoch_hour(epoch_hour(received_at)))
        counts_df = by_hour.agg(
            F.count("*"),
            F.count_if(F.isnull("observed_at")),
            F.count_if(~has_core_measures()),
            F.count_if(received_at > F.col("observed_at") + hours_interval(24)),
        )
        partition_path = f"{self.folder}/hours/batch_no={batch_no}"
        counts_df.toDF("hour_at", *_COUNT_COLUMNS).write.parquet(
            partition_path, mode="overwrite"
        )

    def result(self) -> DataFrame:
        schema = "hour_at timestamp_ntz, " + ", ".join(
            f"{name} bigint" for name in _COUNT_COLUMNS
        )
        counts_df = read_parquet_or_empty(self.spark, f"{self.folder}/hours", schema)
        return counts_df.groupBy("hour_at").agg(
            *(F.sum(name).alias(name) for name in _COUNT_COLUMNS)
        )
