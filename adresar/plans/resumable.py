"""Batch import that can resume after an interruption at any point.

Files are loaded in numbered batches. Each batch first saves its file list to `import_plan`, then
writes to each table atomically and exactly once, and finally commits its files to `import_log`.
A restart completes the planned batch, then continues with files that are missing from the log or
were logged as malformed and have since been repaired.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from adresar.operators.joins import union_by_name
from adresar.operators.validation import MALFORMED_FILE
from adresar.plans.loading import Delivery, load
from adresar.plans.warehouse import Warehouse
from adresar.schema import HIERARCHY
from adresar.sources.dump_records import FILE_KEY, scan_files
from adresar.sources.scratch import materialize, scratch_scope
from adresar.sources.table import BatchId

FILES_PER_BATCH = 10_000

_WRITER = "import"


def _find_repaired_files(files: DataFrame, log: DataFrame) -> DataFrame:
    """Return the log entries of previously malformed files that are now well-formed."""
    failed_entries = log.join(log.filter("status = 'loaded'"), FILE_KEY, "left_anti")
    failed_files = files.join(failed_entries, FILE_KEY, "left_semi")
    if failed_files.isEmpty():
        return log.limit(0)
    repaired_files = failed_files.join(
        scan_files(failed_files, limit=0).filter("malformed"), FILE_KEY, "left_anti"
    )
    return materialize(log.join(repaired_files, FILE_KEY, "left_semi"))


def _import_next_batch(
    warehouse: Warehouse, files: DataFrame, repaired_entries: DataFrame, size: int
) -> bool:
    plan = warehouse.table("import_plan")
    log = warehouse.table("import_log")
    batch = BatchId(_WRITER, log.last_batch(_WRITER) + 1)
    if plan.last_batch(_WRITER) < batch.number:
        pending_files = files.join(
            log.read().exceptAll(repaired_entries), FILE_KEY, "left_anti"
        )
        if pending_files.isEmpty():
            return False
        ordered_files = pending_files.orderBy(col("table_name") == HIERARCHY, *FILE_KEY)
        plan.overwrite(ordered_files.limit(size), batch)

    delivery = Delivery.of_tables_in(plan.read())
    load(warehouse, delivery, batch=batch)
    log.append(delivery.file_statuses(), batch)
    return True


def import_files(
    warehouse: Warehouse,
    files: DataFrame,
    files_per_batch: int = FILES_PER_BATCH,
    max_batches: int | None = None,
) -> int:
    """Load the routed files not yet committed and return the number of completed batches."""
    repaired_entries = _find_repaired_files(files, warehouse.table("import_log").read())
    batch_count = 0
    while batch_count != max_batches:
        with scratch_scope(warehouse.spark):
            if not _import_next_batch(
                warehouse, files, repaired_entries, files_per_batch
            ):
                break
        batch_count += 1
    return batch_count


def build_import_report(warehouse: Warehouse) -> DataFrame:
    """Report the `status` and the loaded and rejected row counts of each committed file."""
    loaded = warehouse.records().selectExpr(*FILE_KEY, "1 AS loaded")
    quarantined = warehouse.table("dump_quarantine").read().select(*FILE_KEY, "reasons")
    rejected = quarantined.filter(col("reasons") != MALFORMED_FILE)
    return (
        union_by_name([warehouse.table("import_log").read(), loaded, rejected])
        .groupBy(*FILE_KEY)
        .agg(
            F.max("status").alias("status"),
            count("loaded").alias("rows_loaded"),
            count("reasons").alias("rows_rejected"),
        )
        .filter("status IS NOT NULL")
    )
