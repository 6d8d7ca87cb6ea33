"""The streaming ingestion: one message stream into a readings table and a
dead-letter table, as two concurrent queries with their own checkpoints.

Each message lands in exactly one table because the routing rule is never
null.  The file sink's commit log plus the checkpoint make a restart resume
where the last committed micro-batch ended: nothing is lost or written twice.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sensorlake.contract import DEAD_LETTER_PARTITIONS, READINGS_PARTITIONS
from sensorlake.operators.messages import (
    accepted_rows,
    dead_letter_table,
    new_fields_table,
    parse_messages,
    readings_table,
    rejected_rows,
)
from sensorlake.sources.tables import _hadoop_path, write_partitioned_stream

DEFAULT_INTERVAL = "30 seconds"
_OWNER_FILE = "_output_path"


@dataclass(frozen=True)
class IngestionPaths:
    """Where one ingestion writes: two tables, each with its own checkpoint."""

    readings: str
    readings_checkpoint: str
    dead_letters: str
    dead_letters_checkpoint: str

    @classmethod
    def under(cls, root: str) -> "IngestionPaths":
        root = root.rstrip("/")
        return cls(
            readings=f"{root}/readings",
            readings_checkpoint=f"{root}/_checkpoints/readings",
            dead_letters=f"{root}/dead_letters",
            dead_letters_checkpoint=f"{root}/_checkpoints/dead_letters",
        )


def processing_time(interval: str = DEFAULT_INTERVAL) -> dict:
    """Micro-batch every ``interval`` (30 s by default)."""
    return {"processingTime": interval}


def run_to_end() -> dict:
    """Process all input available now, in as many batches as needed, then stop."""
    return {"availableNow": True}


def _inside(a: str, b: str) -> bool:
    a, b = a.rstrip("/") + "/", b.rstrip("/") + "/"
    return a.startswith(b) or b.startswith(a)


def check_paths(paths: IngestionPaths) -> None:
    """Refuse layouts where an output or checkpoint overlaps another."""
    named = {
        "readings": paths.readings,
        "readings checkpoint": paths.readings_checkpoint,
        "dead letters": paths.dead_letters,
        "dead-letter checkpoint": paths.dead_letters_checkpoint,
    }
    items = list(named.items())
    for i, (name_a, a) in enumerate(items):
        for name_b, b in items[i + 1 :]:
            if _inside(a, b):
                raise ValueError(f"{name_a} path {a} overlaps {name_b} path {b}")


def claim_checkpoint(spark: SparkSession, checkpoint: str, output: str) -> None:
    """Tie a checkpoint to its output path, refusing one owned by another path.

    A checkpoint reused for a different output would skip batch ids already
    committed there and silently drop rows.  A new checkpoint for an output
    that a stream has written before is refused too: its batches would be
    numbered from 0 again, and the output skips the numbers it holds.
    """
    fs, owner = _hadoop_path(spark, f"{checkpoint.rstrip('/')}/{_OWNER_FILE}")
    target = output.rstrip("/")
    if fs.exists(owner):
        stream = fs.open(owner)
        try:
            reader = spark.sparkContext._jvm.java.io.BufferedReader(
                spark.sparkContext._jvm.java.io.InputStreamReader(stream, "UTF-8")
            )
            recorded = reader.readLine()
        finally:
            stream.close()
        if recorded != target:
            raise ValueError(
                f"checkpoint {checkpoint} belongs to output {recorded}, not {target}"
            )
        return
    written_fs, written = _hadoop_path(spark, f"{target}/_spark_metadata")
    if written_fs.exists(written):
        raise ValueError(
            f"output {output} was written with another checkpoint than {checkpoint}; "
            "a new one would lose rows"
        )
    out = fs.create(owner, False)
    try:
        out.write(bytearray(target.encode("utf-8")))
    finally:
        out.close()


def start_ingestion(
    messages: DataFrame,
    paths: IngestionPaths,
    trigger: dict | None = None,
    rule: str = "gate",
    name: str = "ingest",
    spread: int | None = None,
) -> tuple[StreamingQuery, StreamingQuery]:
    """Start the readings query and the dead-letter query on one message stream.

    ``rule`` picks the routing rule: ``gate`` (the default ingestion),
    ``record_rules`` or ``contract`` (the strict variants).  Both queries read
    the source independently, so each resumes from its own checkpoint.
    ``spread`` redistributes each micro-batch over that many tasks before
    parsing; use it only for sources with fewer partitions than cores.
    """
    spark = messages.sparkSession
    check_paths(paths)
    claim_checkpoint(spark, paths.readings_checkpoint, paths.readings)
    claim_checkpoint(spark, paths.dead_letters_checkpoint, paths.dead_letters)
    trigger = trigger or processing_time()
    source = messages.select("value")
    if spread:
        source = source.repartition(spread)
    parsed = parse_messages(source)
    readings = readings_table(accepted_rows(parsed, rule))
    dead = dead_letter_table(rejected_rows(parsed, rule))
    good = write_partitioned_stream(
        readings,
        paths.readings,
        paths.readings_checkpoint,
        READINGS_PARTITIONS,
        trigger,
        f"{name}_readings",
    )
    try:
        bad = write_partitioned_stream(
            dead,
            paths.dead_letters,
            paths.dead_letters_checkpoint,
            DEAD_LETTER_PARTITIONS,
            trigger,
            f"{name}_dead_letters",
        )
    except Exception:
        good.stop()
        raise
    return good, bad


def start_new_fields(
    messages: DataFrame, path: str, checkpoint: str, trigger: dict | None = None, name: str | None = None
) -> StreamingQuery:
    """Start a query that stores the payload fields beyond the reading schema, by day."""
    claim_checkpoint(messages.sparkSession, checkpoint, path)
    accepted = accepted_rows(parse_messages(messages.select("msg_id", "value")))
    return write_partitioned_stream(
        new_fields_table(accepted, ["msg_id"]), path, checkpoint, ["event_date"], trigger or processing_time(), name
    )


def await_all(queries: tuple[StreamingQuery, ...] | list[StreamingQuery]) -> None:
    """Wait until every query has ended; if one fails, stop the rest and raise.

    A failed output must end the job with an error, never as a clean exit.
    """
    queries = list(queries)
    try:
        while True:
            # Activity is read first, so a query that fails in between is still seen.
            active = [q for q in queries if q.isActive]
            for q in queries:
                if q.exception() is not None:
                    raise RuntimeError(f"streaming query {q.name} failed: {q.exception()}")
            if not active:
                return
            active[0].awaitTermination(1)
    finally:
        for q in queries:
            if q.isActive:
                q.stop()
