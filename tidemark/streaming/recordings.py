"""The table of recordings, kept current from the recorder's signed webhook messages.

Each micro-batch stores its genuine messages in a folder of its own number, which a repeated batch
replaces. A message counts if no earlier one has its id. Of a recording's messages the one that was
sent last holds, so neither a restart nor the order of arrival changes the table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidemark.functions.signatures import verify_webhooks
from tidemark.sources.warehouse import Warehouse

# A delivery as it was received; ``timestamp`` holds the sender's epoch seconds.
DELIVERY = "webhook_id string, timestamp string, payload string, signature string, received_at timestamp"
PAYLOAD = ("recording_id long, title string, meeting_title string, created_at string, url string, recorded_by struct<email: string>, "
           "summary string, action_items array<string>")
TABLE = "recordings"


def genuine_messages(deliveries: DataFrame, secret: str) -> DataFrame:
    """Messages of the deliveries that are signed with the secret and name a recording."""
    good = verify_webhooks(deliveries, secret).filter("valid").withColumn("m", F.from_json("payload", PAYLOAD))
    return good.filter("m.recording_id IS NOT NULL").select(
        "m.recording_id", "m.title", "m.meeting_title", "m.created_at", "m.url", F.col("m.recorded_by.email").alias("recorded_by_email"), "m.summary",
        F.coalesce(F.size("m.action_items"), F.lit(0)).alias("action_items"), "webhook_id",
        F.timestamp_seconds(F.col("timestamp").try_cast("bigint")).alias("sent_at"), "received_at")


def receive(wh: Warehouse, deliveries: DataFrame, batch: int, secret: str) -> None:
    """Merge a batch of deliveries into the stored recordings."""
    folder = wh.data_path("messages")
    genuine_messages(deliveries, secret).write.mode("overwrite").parquet(f"{folder}/batch={batch}")
    messages = wh.spark.read.parquet(folder)
    own, earlier = messages.filter(F.col("batch") == batch), messages.filter(F.col("batch") < batch)
    columns = [c for c in own.columns if c not in ("batch", "received_at")]
    first = own.groupBy("webhook_id").agg(F.min_by(F.struct(*columns), F.struct("received_at", "sent_at")).alias("m"))
    new = first.join(earlier.select("webhook_id").distinct(), "webhook_id", "left_anti").select("m.*")
    stored = wh.read(TABLE)
    every = new if stored is None else stored.unionByName(new)
    latest = every.groupBy("recording_id").agg(F.max_by(F.struct(*columns), F.struct("sent_at", "webhook_id")).alias("m"))
    wh.publish(TABLE, latest.select("m.*"))


def start_receiving(spark: SparkSession, landed: str, warehouse: str, checkpoint: str, secret: str,
                    files_per_batch: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Take in the deliveries that land in a folder, from where the last run stopped."""
    reader, wh = spark.readStream.schema(DELIVERY), Warehouse(spark, warehouse)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    writer = reader.parquet(landed).writeStream.foreachBatch(lambda rows, batch: receive(wh, rows, batch, secret))
    writer = writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
