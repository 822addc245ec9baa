"""Active visitors per country in 30-minute event-time windows, from the event stream.

Exact distinct counts cannot be kept by a streaming aggregation, and a watermark would
drop late events. Instead each micro-batch writes its distinct (window, country, visitor)
triples to a table partitioned by window day; the per-window count is a batch aggregation
over that table whenever it is read. A replayed batch only repeats triples, which a
distinct count ignores, so restarts neither lose nor double count; nothing is held in
streaming state.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidemark.schemas import WEB_EVENTS

WINDOW = "30 minutes"


def visitor_windows(events: DataFrame) -> DataFrame:
    w = F.window(F.timestamp_micros("event_timestamp"), WINDOW)
    return events.select(w.start.alias("window_start"), w.end.alias("window_end"),
                         F.col("geo.country").alias("country"), "user_pseudo_id")


def start_active_users(spark: SparkSession, landed: str, sink: str, checkpoint: str,
                       files_per_batch: int | None = None, available_now: bool = True) -> StreamingQuery:
    reader = spark.readStream.schema(WEB_EVENTS)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    triples = visitor_windows(reader.parquet(landed))

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        (batch.distinct().withColumn("window_day", F.to_date("window_start"))
         .write.mode("append").partitionBy("window_day").parquet(sink))

    writer = triples.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def active_users(triples: DataFrame) -> DataFrame:
    return (triples.groupBy("window_start", "window_end", "country")
            .agg(F.countDistinct("user_pseudo_id").alias("active_users")))


def read_active_users(spark: SparkSession, sink: str) -> DataFrame:
    return active_users(spark.read.parquet(sink))


def active_users_batch(events: DataFrame) -> DataFrame:
    """The same report computed from the whole table at once."""
    return active_users(visitor_windows(events))
