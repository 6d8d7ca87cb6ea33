"""Readers and writers for the landed topic and the two output tables.

Paths are full Hadoop URIs (``s3a://``, ``hdfs://``, ``file:``); nothing here
names a particular folder.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, StreamingQuery

from sensorlake.contract import (
    DEAD_LETTER_COLUMNS,
    DEAD_LETTER_TABLE_SCHEMA,
    MESSAGE_SCHEMA,
    NEW_FIELDS_TABLE_SCHEMA,
    READINGS_COLUMNS,
    READINGS_TABLE_SCHEMA,
)

# Session setting: tasks that parse a scan; unset, a task parses what it has read.
SPREAD_SETTING = "sensorlake.spread"


def table_path(base: str, name: str) -> str:
    """Path of a named Parquet table under a base folder."""
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(base, name))


def spread(df: DataFrame) -> DataFrame:
    """Deal the rows of a scan over as many tasks as the session asks for, before they are parsed.

    Parsing is CPU-bound, and a table stored as a few large row groups is
    parsed by as few tasks.  Where that is so, set ``sensorlake.spread`` to a
    number of tasks; without it no shuffle is added.
    """
    tasks = df.sparkSession.conf.get(SPREAD_SETTING, None)
    return df.repartition(int(tasks)) if tasks else df


def _hadoop_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath


def is_file(spark: SparkSession, path: str) -> bool:
    fs, hpath = _hadoop_path(spark, path)
    return bool(fs.exists(hpath) and fs.getFileStatus(hpath).isFile())


def stream_input_path(spark: SparkSession, path: str) -> str:
    """A path the file stream source accepts.

    The source lists a folder; a table kept as one file is turned into a
    glob that matches exactly that file.
    """
    if is_file(spark, path) and not path.endswith("]"):
        return f"{path[:-1]}[{path[-1]}]"
    return path


def message_stream(
    spark: SparkSession,
    path: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Landed messages under ``path`` as a stream, with the declared schema."""
    reader: DataStreamReader = spark.readStream.schema(MESSAGE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(stream_input_path(spark, path))


def kafka_message_stream(
    spark: SparkSession,
    bootstrap_servers: str,
    topic: str,
    starting_offsets: str = "latest",
    max_offsets_per_trigger: int | None = None,
    options: dict[str, str] | None = None,
) -> DataFrame:
    """A Kafka topic as a stream of messages in the landed layout.

    Needs the ``spark-sql-kafka`` package on the cluster.  ``msg_id`` is null:
    a live topic has no landing sequence number.
    """
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", topic)
        .option("startingOffsets", starting_offsets)
    )
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", str(max_offsets_per_trigger))
    for key, value in (options or {}).items():
        reader = reader.option(key, value)
    return reader.load().selectExpr(
        "CAST(NULL AS BIGINT) AS msg_id",
        "topic",
        "partition AS kafka_partition",
        "offset AS kafka_offset",
        "timestamp AS kafka_ts",
        "key AS msg_key",
        "value",
    )


def write_partitioned_stream(
    df: DataFrame,
    path: str,
    checkpoint: str,
    partitions: Sequence[str],
    trigger: dict,
    name: str | None = None,
) -> StreamingQuery:
    """Append a stream to a partitioned Parquet table with its own checkpoint."""
    writer = (
        df.writeStream.format("parquet")
        .outputMode("append")
        .option("path", path)
        .option("checkpointLocation", checkpoint)
        .partitionBy(*partitions)
        .trigger(**trigger)
    )
    if name:
        writer = writer.queryName(name)
    return writer.start()


def read_readings(spark: SparkSession, path: str) -> DataFrame:
    """The readings table from its committed files, in table column order."""
    return spark.read.schema(READINGS_TABLE_SCHEMA).parquet(path).select(*READINGS_COLUMNS)


def read_dead_letters(spark: SparkSession, path: str) -> DataFrame:
    """The dead-letter table from its committed files, in table column order."""
    return spark.read.schema(DEAD_LETTER_TABLE_SCHEMA).parquet(path).select(*DEAD_LETTER_COLUMNS)


def read_new_fields(spark: SparkSession, path: str) -> DataFrame:
    """The table of payload fields beyond the reading schema, from its committed files."""
    return spark.read.schema(NEW_FIELDS_TABLE_SCHEMA).parquet(path)


def write_kafka(df: DataFrame, bootstrap_servers: str, topic: str) -> None:
    """Publish a ``value`` column to a Kafka topic, unkeyed (batch write)."""
    (
        df.select("value")
        .write.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("topic", topic)
        .save()
    )


def write_kafka_stream(
    df: DataFrame, bootstrap_servers: str, topic: str, checkpoint: str, trigger: dict
) -> StreamingQuery:
    """Publish a stream's ``value`` column to a Kafka topic, unkeyed."""
    return (
        df.select("value")
        .writeStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("topic", topic)
        .option("checkpointLocation", checkpoint)
        .trigger(**trigger)
        .start()
    )
