"""Streaming sources for Kafka topics and Parquet files."""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quirelake.sources.inputs import SCHEMAS, input_path

BYTES_PER_BATCH = 64 * 1024**3


def read_kafka_stream(
    spark: SparkSession,
    brokers: str,
    topics: Sequence[str],
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Stream topics from their earliest offsets. Needs Spark's Kafka connector on the classpath."""
    kafka_options = {
        "kafka.bootstrap.servers": brokers,
        "subscribe": ",".join(topics),
        "startingOffsets": "earliest",
        "maxOffsetsPerTrigger": "50000000",
        **(options or {}),
    }
    return as_change_messages(
        spark.readStream.format("kafka").options(**kafka_options).load()
    )


def as_change_messages(records: DataFrame) -> DataFrame:
    """Convert Kafka source records to the `change_messages` schema."""
    epoch = F.lit("1970-01-01").cast("timestamp_ntz")
    utc_timestamp = F.timestamp_add("MICROSECOND", F.unix_micros("timestamp"), epoch)
    return records.select(
        "topic", "partition", "offset", utc_timestamp.alias("timestamp"), "key", "value"
    )


def read_parquet_stream(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream existing and new Parquet files under a path in micro-batches of bounded size."""
    reader = spark.readStream.schema(schema).option("recursiveFileLookup", "true")
    if files_per_batch:
        return reader.option("maxFilesPerTrigger", files_per_batch).parquet(path)
    return reader.option("maxBytesPerTrigger", BYTES_PER_BATCH).parquet(path)


def read_input_stream(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table as a stream without copying it."""
    # The file source rejects a path to a single file, but accepts a glob that matches it.
    return read_parquet_stream(
        spark, input_path(data_dir, "{" + name + "}"), SCHEMAS[name]
    )


def create_backfill_stream(
    history_df: DataFrame, landing_dir: str, key: str, n_batches: int
) -> DataFrame:
    """Write historical rows to a new landing directory and stream them to backfill a consumer.

    The rows arrive in about `n_batches` micro-batches, or more if needed to keep each within
    BYTES_PER_BATCH. Files added to the landing directory later are picked up by the same
    stream.
    """
    spark = history_df.sparkSession
    batch_index = F.pmod(F.xxhash64(key), F.lit(n_batches))
    history_df.withColumn("batch", batch_index).write.partitionBy("batch").parquet(
        landing_dir
    )
    files = spark.read.format("binaryFile").load(landing_dir)
    n_files, max_file_bytes = files.agg(F.count("*"), F.max("length")).first()
    files_per_batch = min(
        math.ceil(n_files / n_batches), BYTES_PER_BATCH // (max_file_bytes or 1)
    )
    return read_parquet_stream(
        spark, landing_dir, history_df.schema, max(files_per_batch, 1)
    )
