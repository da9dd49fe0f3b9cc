"""The command line: import and merge deliveries, and search the result."""

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, struct, to_json

from adresar import session
from adresar.operators.versions import union_dictionaries
from adresar.plans import loading, merging, resumable
from adresar.plans.search_tables import SearchTables
from adresar.plans.warehouse import Warehouse
from adresar.search.matching import match_requests
from adresar.sources import word_lists
from adresar.sources.dump_files import select_latest_files, list_routed_files


def _run_import(warehouse: Warehouse, options: argparse.Namespace) -> None:
    """Load the files that are not loaded yet, then build the search tables."""
    spark = warehouse.spark
    files = list_routed_files(spark, options.folders)
    files = select_latest_files(files) if options.latest_only else files
    resumable.import_files(warehouse, files, options.files_per_batch)
    if options.stop_words:
        lines = word_lists.read_word_lists(spark, options.stop_words)
        lines = lines.union(word_lists.load_default_stop_words(spark))
    else:
        lines = word_lists.build_default_word_lists(union_dictionaries(warehouse))
    analyzer = word_lists.build_analyzer(lines, options.all_tokens)
    SearchTables(warehouse, indexed=True).rebuild(warehouse, analyzer)
    report = resumable.build_import_report(warehouse).groupBy("table_name", "status")
    row_totals = (F.sum(name).alias(name) for name in ("rows_loaded", "rows_rejected"))
    report.agg(count("*").alias("files"), *row_totals).orderBy(
        "table_name", "status"
    ).show()


def _run_merge(warehouse: Warehouse, options: argparse.Namespace) -> None:
    """Upsert a delivery and bring the search tables up to date."""
    delivery = loading.Delivery.read(
        warehouse.spark, options.folders, merging.MERGED_TABLES
    )
    actions = merging.merge_delivery(warehouse, delivery)
    merging.refresh_search(warehouse, SearchTables(warehouse))
    actions.groupBy("table_name", "action").count().orderBy(
        "table_name", "action"
    ).show()


def _search(warehouse: Warehouse, options: argparse.Namespace) -> None:
    """Print the addresses matching a query, best first, as JSON lines."""
    hits = SearchTables(warehouse).search(options.text, options.limit, options.regions)
    output_struct = struct(
        "place", "rank", "objectid", "fulladdress", "geocoder_text", "fts"
    )
    for (line,) in hits.select(to_json(output_struct)).toLocalIterator():
        print(line)


def _run_match(warehouse: Warehouse, options: argparse.Namespace) -> None:
    """Write the best address for each row of a Parquet table of request_id and request_text."""
    index = SearchTables(warehouse).matching_index()
    matches = match_requests(warehouse.spark.read.parquet(options.requests), index)
    matches.write.parquet(options.answers)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="adresar", description=__doc__)
    subparsers = parser.add_subparsers(required=True)

    def add_command(name: str, job) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=job.__doc__, description=job.__doc__
        )
        subparser.add_argument("warehouse", help="the folder of the stored tables")
        subparser.set_defaults(job=job)
        return subparser

    import_parser = add_command("import", _run_import)
    import_parser.add_argument(
        "folders", nargs="+", help="delivery folders with XML files"
    )
    import_parser.add_argument(
        "--stop-words", nargs="+", help="word lists to use as the type words"
    )
    import_parser.add_argument(
        "--all-tokens", action="store_true", help="also index 7а, 4/2, Latin"
    )
    import_parser.add_argument(
        "--latest-only", action="store_true", help="a table's last file only"
    )
    import_parser.add_argument(
        "--files-per-batch", type=int, default=resumable.FILES_PER_BATCH
    )

    add_command("merge", _run_merge).add_argument(
        "folders", nargs="+", help="delivery folders"
    )

    search_parser = add_command("search", _search)
    search_parser.add_argument("text", help='words, "a phrase", -excluded, or')
    search_parser.add_argument(
        "--limit", type=int, help="the most hits to print; by default all"
    )
    search_parser.add_argument(
        "--regions", nargs="+", help="region codes to search; by default all"
    )

    match_parser = add_command("match", _run_match)
    match_parser.add_argument("requests", help="the Parquet table to read")
    match_parser.add_argument("answers", help="a new folder to write")
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run a CLI command, starting a Spark session if none is given."""
    options = _build_parser().parse_args(argv)
    options.job(Warehouse(spark or session.start(), options.warehouse), options)
