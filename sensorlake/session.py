"""Session settings the jobs rely on, and the shared folder they write to."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

# SQL settings every job needs: UTC so that dates and partitions do not depend
# on the machine, and adaptive execution so that joins against small sides
# turn into broadcasts only after their real size is known and skewed shuffle
# partitions are split.
JOB_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
}


# State store for stateful streams: RocksDB keeps state on local disk with
# bounded memory and checkpoints it incrementally, so large state (such as
# every payload seen) does not have to fit in executor memory.
STATE_STORE_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


def use_disk_state(spark: SparkSession) -> None:
    """Select the RocksDB state store for stateful streams started afterwards.

    A query that resumes from a checkpoint keeps the store it was started
    with.
    """
    spark.conf.set("spark.sql.streaming.stateStore.providerClass", STATE_STORE_PROVIDER)


def configure(spark: SparkSession) -> SparkSession:
    """Apply the job settings to a session and return it."""
    for key, value in JOB_SETTINGS.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Jobs keep written tables and streaming checkpoints under it, so that they
    survive the loss of any executor.
    """
    folder = spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        found = spark.sparkContext.getCheckpointDir()
        folder = found if found else None
    if not folder:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a shared folder "
            "(HDFS, S3, ...) before running jobs that write tables"
        )
    return folder.rstrip("/")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` inside the shared folder."""
    return f"{shared_dir(spark)}/{job}/{uuid.uuid4().hex}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise a DataFrame that later steps read several times.

    Written as a table to a fresh folder in the shared folder, so later passes
    read the stored rows instead of recomputing them, and a lost executor does
    not force a recomputation from the source.  Raises an error where no such
    folder is configured.

    Spark takes the size of the files for the size of the rows when it decides
    whether a join may broadcast them.  They are therefore written plain,
    neither compressed nor as dictionaries.  A ``checkpoint()`` would keep the
    size guessed from the query, which for parsed payloads is so far too small
    that whole topics were broadcast through the driver.
    """
    spark = df.sparkSession
    folder = new_run_dir(spark, "stored_rows")
    df.write.option("compression", "none").option("parquet.enable.dictionary", "false").parquet(folder)
    return spark.read.schema(df.schema).parquet(folder)
