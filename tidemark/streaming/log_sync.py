"""Continuous append of newly landed request-log files to the warehouse log table.

The file source tracks which landed files were read (its checkpoint offsets), and the
Parquet file sink commits each micro-batch through its own metadata log, so a stopped and
restarted job neither loses nor repeats rows. Readers of the target go through the sink's
log and see committed batches only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tidemark.schemas import REQUEST_LOG


def start_log_sync(spark: SparkSession, landed: str, target: str, checkpoint: str,
                   files_per_batch: int | None = None, available_now: bool = True,
                   schema: str = REQUEST_LOG) -> StreamingQuery:
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    stream = reader.parquet(landed)
    writer = (stream.writeStream.format("parquet").option("path", target)
              .option("checkpointLocation", checkpoint).outputMode("append"))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_log_table(spark: SparkSession, target: str, schema: str = REQUEST_LOG) -> DataFrame:
    return spark.read.schema(schema).parquet(target)
