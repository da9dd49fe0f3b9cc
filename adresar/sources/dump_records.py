"""Read records from XML files of any size, splitting large files across tasks.

A malformed file yields no records, so a truncated delivery is never partially loaded. Large files
take two passes: the first validates all byte ranges in parallel without building records, and the
second parses them. Records may appear at any depth and after any prolog. A file falls back to
being streamed through a single task only if a split boundary lands inside a comment, or inside
elements other than the ancestors of its first record.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_join,
    coalesce,
    col,
    concat_ws,
    explode,
    greatest,
    isnotnull,
    least,
    lit,
    map_entries,
    min_by,
    nullif,
    sequence,
    sort_array,
    transform,
    when,
)

from adresar.functions.values import ColumnOrName
from adresar.sources import xml_tasks
from adresar.sources.scratch import materialize

MIN_PIECE_BYTES = 1 << 20
MAX_PIECE_BYTES = 64 << 20
FILE_KEY = ["file_path", "table_name"]

_FILE_COLUMNS = [*FILE_KEY, "location", "record_tag", "size_bytes"]
_ENVELOPE_SCHEMA = "struct<first_record: bigint, opening: binary, closing: binary>"
_RECORD_SCHEMA = """
    file_path string, table_name string, piece bigint, piece_record_no bigint,
    fields map<string, string>,
    children array<struct<tag: string, attributes: map<string, string>>>
"""


def _split_into_byte_ranges(
    files: DataFrame, piece_bytes: Column, num_partitions: int
) -> DataFrame:
    last_byte = greatest(col("size_bytes") - 1, lit(0))
    return (
        files.withColumn("start", explode(sequence(lit(0), last_byte, piece_bytes)))
        .withColumn("end", least(col("start") + piece_bytes, "size_bytes"))
        .repartition(num_partitions, "file_path", "start")
    )


def _validate_large_files(
    large_files: DataFrame, piece_bytes: int, num_partitions: int
) -> DataFrame:
    """Add each file's `envelope` and a `verdict` based on its first failing range, if any."""
    with_envelopes = large_files.repartition(num_partitions, "file_path").mapInArrow(
        xml_tasks.find_envelopes,
        f"{large_files.schema.toDDL()}, envelope {_ENVELOPE_SCHEMA}",
    )
    range_size = when(isnotnull("envelope"), piece_bytes).otherwise(col("size_bytes"))
    ranges = _split_into_byte_ranges(with_envelopes, range_size, num_partitions)
    validated = ranges.mapInArrow(
        xml_tasks.check_pieces, f"{ranges.schema.toDDL()}, verdict string"
    )
    first_failure = min_by(
        "verdict", when(col("verdict") != xml_tasks.SOUND, col("start"))
    )
    verdict = coalesce(first_failure, lit(xml_tasks.SOUND))
    return validated.groupBy(*with_envelopes.columns).agg(
        nullif(verdict, lit(xml_tasks.UNSPLITTABLE)).alias("verdict")
    )


def scan_files(
    files: DataFrame, piece_bytes: int | None = None, limit: int = -1
) -> DataFrame:
    """Parse routed files into one row per record, plus one `malformed` row per invalid file.

    A record is an element with the route's tag, in any namespace, and at least one attribute.
    `fields` maps column names to raw values. `children` lists the nested elements that have
    attributes. `piece` and `piece_record_no` give the order within the file.
    By default `piece_bytes` is sized to use all cores. With a `limit`, files are still validated
    in full, but at most that many records are built per byte range.
    """
    files = files.select(*_FILE_COLUMNS)
    total_bytes, max_file_bytes = (
        files.agg(F.sum("size_bytes"), F.max("size_bytes")).fillna(0).first()
    )
    parallelism = files.sparkSession.sparkContext.defaultParallelism
    piece_bytes = piece_bytes or min(
        max(total_bytes // parallelism, MIN_PIECE_BYTES), MAX_PIECE_BYTES
    )
    num_partitions = max(parallelism, total_bytes // piece_bytes)

    is_large = col("size_bytes") > piece_bytes
    null_columns = {
        "envelope": lit(None).cast(_ENVELOPE_SCHEMA),
        "verdict": lit(None).cast("string"),
    }
    with_verdicts = files.filter(~is_large).withColumns(null_columns)
    if max_file_bytes > piece_bytes:
        with_verdicts = with_verdicts.unionByName(
            _validate_large_files(files.filter(is_large), piece_bytes, num_partitions)
        )
    is_splittable = isnotnull("envelope") & (col("verdict") == xml_tasks.SOUND)
    range_size = when(is_splittable, piece_bytes).otherwise(col("size_bytes") + 1)
    read_ranges = partial(xml_tasks.read_pieces, limit=limit)
    records = _split_into_byte_ranges(
        with_verdicts, range_size, num_partitions
    ).mapInArrow(read_ranges, _RECORD_SCHEMA)
    return records.withColumn("malformed", col("piece_record_no") == 0)


def read_records(
    files: DataFrame, piece_bytes: int | None = None, limit: int = -1
) -> DataFrame:
    """Read records from routed files, skipping malformed files; see `scan_files`."""
    return (
        scan_files(files, piece_bytes, limit).filter("NOT malformed").drop("malformed")
    )


def limit_records_per_file(records: DataFrame, limit: int) -> DataFrame:
    """Return the first `limit` records per file (all if -1), with a 1-based `record_no`."""

    def within_limit(column_name: str) -> Column:
        return lit(True) if limit < 0 else col(column_name) <= limit

    candidates = materialize(records.filter(within_limit("piece_record_no")))
    cumulative_window = Window.partitionBy(*FILE_KEY).orderBy("piece")
    offsets = (
        candidates.groupBy(*FILE_KEY, "piece")
        .count()
        .withColumn("earlier", F.sum("count").over(cumulative_window) - col("count"))
    )
    return (
        candidates.join(offsets, [*FILE_KEY, "piece"])
        .withColumn("record_no", col("earlier") + col("piece_record_no"))
        .filter(within_limit("record_no"))
        .drop("count", "earlier")
    )


def format_attributes(attributes: ColumnOrName) -> Column:
    """Format an attribute map as name=value|name=value, sorted by name."""
    entries = sort_array(map_entries(attributes))
    formatted = transform(entries, lambda entry: concat_ws("=", entry.key, entry.value))
    return array_join(formatted, "|")


def group_children_by_tag(
    records: DataFrame, exclude_tags: Sequence[str] = ()
) -> DataFrame:
    """Return one row per record and `child_tag`, with `children` filtered to that tag."""
    excluded = lit(list(exclude_tags)).cast("array<string>")
    exploded = records.withColumn(
        "child_tag", explode(array_except("children.tag", excluded))
    )
    return exploded.withColumn(
        "children", F.filter("children", lambda child: child.tag == col("child_tag"))
    )
