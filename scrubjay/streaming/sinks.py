"""Exactly-once output for streaming jobs without a transactional table format.

``foreachBatch`` writes each micro-batch to a fresh folder and then drops a
commit marker named after the batch id. A batch replayed after a restart
(same id, same rows, as Structured Streaming guarantees with a checkpoint)
lands in another folder; readers keep one committed folder per batch id, so
nothing is lost or counted twice.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scrubjay.sources import storage

_DONE = "_DONE-"


def run_available(stream: DataFrame, out_dir: str, output_mode: str = "append",
                  per_batch: Callable[[DataFrame], DataFrame] | None = None) -> None:
    """Process everything the source holds now, then stop.

    ``per_batch`` transforms each micro-batch before it is written (for
    instance a partial aggregate). The query checkpoints to
    ``out_dir/checkpoint``; calling again resumes from there and only reads
    files that arrived since.
    """
    spark = stream.sparkSession

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        if per_batch is not None:
            batch = per_batch(batch)
        stamp = f"{batch_id:012d}-{time.time_ns():020d}{uuid.uuid4().hex[:8]}"
        batch.write.mode("errorifexists").parquet(f"{out_dir}/batches/{stamp}")
        storage.mark(spark, f"{out_dir}/progress", f"{_DONE}{stamp}")

    query = (stream.writeStream.outputMode(output_mode)
             .option("checkpointLocation", f"{out_dir}/checkpoint")
             .foreachBatch(write_batch)
             .trigger(availableNow=True)
             .start())
    query.awaitTermination()


def committed_batches(spark: SparkSession, out_dir: str) -> list[tuple[int, str]]:
    """``(batch_id, folder)`` for each committed batch, one folder per id."""
    chosen: dict[int, str] = {}
    for name in sorted(storage.list_names(spark, f"{out_dir}/progress")):
        if name.startswith(_DONE):
            stamp = name[len(_DONE):]
            chosen.setdefault(int(stamp.split("-", 1)[0]), f"{out_dir}/batches/{stamp}")
    return sorted(chosen.items())


def read_batches(spark: SparkSession, out_dir: str, schema) -> DataFrame:
    """All committed batch outputs in one scan, with their ``_batch_id``."""
    paths = [path for _, path in committed_batches(spark, out_dir)]
    if not paths:
        return spark.createDataFrame([], schema).withColumn("_batch_id", F.lit(0).cast("long"))
    batch_id = F.regexp_extract(F.col("_metadata.file_path"), r"/batches/([0-9]{12})-", 1)
    return spark.read.schema(schema).parquet(*paths).withColumn("_batch_id",
                                                                 batch_id.cast("long"))
