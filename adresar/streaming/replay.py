"""Replay a stored table through a streaming job, for backfills or testing.

All rows are delivered, split into waves by arrival time. After each wave the job processes all
available data and stops, so every wave after the first restarts from the checkpoint.
"""

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, percentile_approx

from adresar.sources.dump_files import unpack_archive
from adresar.sources.location import Location
from adresar.sources.scratch import ScratchFolder
from adresar.streaming.batches import MicroBatchJob, Stopped
from adresar.streaming.dumps import DumpImporter

NUM_WAVES = 3


def _with_wave(df: DataFrame, arrival_col: str, num_waves: int) -> DataFrame:
    """Add `wave`, the zero-based approximate quantile bucket of each row's arrival time."""
    arrival_seconds = col(arrival_col).cast("timestamp").cast("double")
    quantiles = [wave / num_waves for wave in range(1, num_waves)]
    cutoffs = (
        df.agg(percentile_approx(arrival_seconds, quantiles, 100)).first()[0] or []
    )
    return df.withColumn(
        "wave",
        sum(((arrival_seconds > cutoff).cast("int") for cutoff in cutoffs), lit(0)),
    )


def _run_until_caught_up(
    job: MicroBatchJob, stream_df: DataFrame, checkpoint: Location
) -> None:
    try:
        job.start(stream_df, checkpoint.uri).awaitTermination()
    except StreamingQueryException as error:
        # The JVM returns the job's exception only as text, so match on its class name.
        if f"{Stopped.__module__}.{Stopped.__name__}" not in str(error):
            raise
        _run_until_caught_up(job, stream_df, checkpoint)


def replay_rows(
    df: DataFrame, arrival_col: str, job: MicroBatchJob, num_waves: int = NUM_WAVES
) -> None:
    """Replay rows into a job through a file stream, in waves ordered by `arrival_col`."""
    spark = df.sparkSession
    staging, inbox, checkpoint = (ScratchFolder(spark) for _ in range(3))
    _with_wave(df, arrival_col, num_waves).write.parquet(
        staging.uri, "append", partitionBy="wave"
    )
    stream_df = spark.readStream.schema(df.schema).parquet(
        inbox.uri, recursiveFileLookup=True
    )
    for partition_dir in (name for name in staging.names() if name.startswith("wave=")):
        (staging / partition_dir).move_to(inbox / partition_dir.replace("=", "-"))
        _run_until_caught_up(job, stream_df, checkpoint)


def replay_files(
    archive_df: DataFrame, importer: DumpImporter, num_waves: int = NUM_WAVES
) -> None:
    """Replay archived files through an importer's inbox, in waves ordered by `modified_at`."""
    checkpoint = ScratchFolder(archive_df.sparkSession)
    waves_df = _with_wave(archive_df, "modified_at", num_waves)
    for wave in range(num_waves):
        unpack_archive(waves_df.filter(col("wave") == wave), importer.inbox)
        _run_until_caught_up(importer, importer.arrivals(), checkpoint)
    importer.sweep()
