"""Inverted index for matching tables of requests to addresses in batch.

Joining requests to addresses on individual words does not scale: a region name or the number 1
occurs in a large share of all addresses. Two optimizations keep the cost close to the number of
actual hits.

- Search rows with identical terms are deduplicated into one *entry*.
- Entries with the same set of words, effectively one street, form a *group*. There are far fewer
  groups than entries, so a request is first joined to groups on its rarest word. Only groups that
  may contain its numbers are then joined to entries, on group and house number.

Entries are also grouped by their set of numbers, for requests with no words or only common ones.

A search for a town or a bare number matches many entries, most of them equivalent for that query.
To count them or find the top hit, they are aggregated map-side and only the totals are shuffled.

`entry_id` is computed from the leading sort keys instead of by a global sort. This avoids
shuffling the text columns and keeps adjacent rows together, where they compress well.
"""

import json
from collections.abc import Sequence
from decimal import Decimal
from functools import cached_property, partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_except,
    array_join,
    bit_or,
    call_function,
    coalesce,
    col,
    concat,
    count,
    count_if,
    every,
    explode,
    expr,
    first,
    forall,
    isnotnull,
    isnull,
    lit,
    posexplode,
    regexp_extract_all,
    row_number,
    split,
    struct,
    transform,
    trim,
    when,
    xxhash64,
)

from adresar.functions.ranking import get_tiebreak_keys
from adresar.functions.terms import (
    GAP,
    Analyzer,
    contains_all_lexemes,
    lexemes,
    format_term_vector,
)
from adresar.functions.values import ColumnOrName, hash_text
from adresar.operators.joins import (
    KeySet,
    BloomFilter,
    lookup,
    materialize_with_join_hint,
    split_by_key_frequency,
    union_by_name,
)
from adresar.session import PARQUET_CODEC, run_concurrently
from adresar.sources.location import Location
from adresar.sources.scratch import materialize, materialize_compact

_TEXT_COLUMNS = ["fulladdress", "geocoder_text", "record_json"]
ROW_COLUMNS = ["id_", "objectid", "regioncode", *_TEXT_COLUMNS]
MAX_TOP_ENTRIES = 512
SETTINGS_FILE = "index.json"

_SORT_COLUMNS = {
    "entries": ["entry_id"],
    "postings": ["lexeme", "group"],
    "frequencies": ["lexeme"],
    "filed": ["group", "number", "entry_id"],
    "leaders": ["entry_id"],
}
_NUMBER_PATTERN = r"(?<![^ ])[^ 0-9]*+[0-9][^ ]*+"
# Sentinel `number` values for probes that use only words or only numbers.
_WORDS_ONLY, _NUMBERS_ONLY = "w", "n"
_MAX_TIES = 10**9
_MERGE_AGGREGATES = {
    "entry_id": F.min,
    "objectid": F.min,
    "max_objectid": F.max,
    "row_count": F.sum,
    "active_count": F.sum,
}


def _numbers(sorted_lexemes: ColumnOrName) -> Column:
    return regexp_extract_all(array_join(sorted_lexemes, " "), lit(_NUMBER_PATTERN), 0)


def _bloom_filter(numbers: ColumnOrName) -> Column:
    """Build a 64-bit Bloom filter from an array of numbers."""
    return aggregate(
        numbers,
        expr("0L"),
        lambda acc, x: acc.bitwiseOR(call_function("shiftleft", expr("1L"), F.hash(x))),
    )


def _is_determined_by_key(term: Column) -> Column:
    """Check whether the (`group`, `number`) key alone determines if an entry contains the term."""
    is_group_term = term.rlike("[0-9]") == (col("number") == _NUMBERS_ONLY)
    return (term != GAP) & (is_group_term | (term == col("number")))


def _pack_sort_key(major: Column, minor: Column) -> Column:
    """Pack a 32-bit and a 64-bit integer into one order-preserving sort key, nulls first."""
    low = coalesce(minor, lit(-(2**63))).cast("decimal(38)")
    return coalesce(major, lit(-1)).cast("decimal(38)") * lit(Decimal(2**64)) + low


class AddressIndex:
    """Address `entries`, ranked by `entry_id`, and the tables used to look them up by lexeme.

    `postings` maps each `lexeme` to the groups that contain it, and `frequencies` counts its
    `groups` and `entries`. Requests must be parsed with the index's own `analyzer`, which is saved
    and loaded with it.
    """

    def __init__(
        self,
        entries: DataFrame,
        postings: DataFrame,
        frequencies: DataFrame,
        analyzer: Analyzer,
    ):
        self.entries = entries
        self.postings = postings
        self.frequencies = frequencies
        self.analyzer = analyzer

    @staticmethod
    def of(
        entries: DataFrame,
        analyzer: Analyzer,
        sort_key: Column,
        tiebreak_keys: Sequence[ColumnOrName],
        found_by: ColumnOrName = "terms",
    ) -> "AddressIndex":
        """Index materialized rows by the lexemes of `found_by`.

        Entry ids increase with the integer `sort_key`, with ties broken by `tiebreak_keys`.
        """
        unique, tied = split_by_key_frequency(
            entries.withColumn("lead", sort_key), ["lead"]
        )
        row_num = row_number().over(Window.partitionBy("lead").orderBy(*tiebreak_keys))
        with_ids = (
            union_by_name(
                [unique.withColumn("tie", lit(1)), tied.withColumn("tie", row_num)]
            )
            .withColumn("entry_id", col("lead") * _MAX_TIES + col("tie"))
            .withColumn("all", lexemes(found_by))
            .withColumn("numbers", _numbers("all"))
            .withColumn("words", array_join(array_except("all", "numbers"), " "))
            .withColumns(
                {
                    "bits": _bloom_filter("numbers"),
                    "numbers": array_join("numbers", " "),
                }
            )
        )
        entries = materialize_compact(with_ids.drop("all", "lead", "tie"))
        groups = materialize_compact(
            entries.select(explode(array("words", "numbers")).alias("group"), "bits")
            .groupBy("group")
            .agg(count("*").alias("group_size"), bit_or("bits").alias("group_bits"))
        )
        postings = groups.withColumn("lexeme", explode(split("group", " ")))
        count_aggs = count("*").alias("groups"), F.sum("group_size").alias("entries")
        frequencies = materialize_compact(postings.groupBy("lexeme").agg(*count_aggs))
        return AddressIndex(entries, postings, frequencies, analyzer)

    @cached_property
    def filed(self) -> DataFrame:
        """Entries without text columns, exploded to one row per (`group`, `number`) join key.

        The group is hashed to keep the key small, since it is copied to every candidate request.
        """
        keys = split(
            trim(concat(lit(f"{_WORDS_ONLY} {_NUMBERS_ONLY} "), "numbers")), " "
        )
        group = when(col("number") == _NUMBERS_ONLY, col("numbers")).otherwise(
            col("words")
        )
        keyed = self.entries.withColumn("number", explode(keys)).withColumn(
            "group", group
        )
        keyed = keyed.filter("group != ''").withColumn("group", xxhash64("group"))
        return keyed.drop("words", "numbers", "bits", *_TEXT_COLUMNS)

    @cached_property
    def leaders(self) -> DataFrame:
        """The first `MAX_TOP_ENTRIES` entries of each region, by `entry_id`."""
        row_num = row_number().over(
            Window.partitionBy("regioncode").orderBy("entry_id")
        )
        top_entries = self.entries.withColumn("place", row_num).filter(
            col("place") <= MAX_TOP_ENTRIES
        )
        return top_entries.select("regioncode", "entry_id", "objectid", "terms")

    @cached_property
    def totals(self) -> dict[str, int]:
        """The sum of each `counts` column over all entries."""
        sums = self.entries.agg(*(F.sum(name).alias(name) for name in self.counts))
        return sums.fillna(0).first().asDict()

    @property
    def counts(self) -> list[str]:
        """Names of the columns that count the search rows an entry represents."""
        return [
            name
            for name in ("row_count", "active_count")
            if name in self.entries.columns
        ]

    def save(self, location: Location) -> "SavedIndex":
        """Write the index and all its tables to a new directory, for jobs that search it often."""

        def write_table(name: str) -> None:
            # Key lookups use Parquet page statistics, so key ranges may overlap between files.
            rows = getattr(self, name).sortWithinPartitions(*_SORT_COLUMNS[name])
            rows.write.parquet((location / name).uri, compression=PARQUET_CODEC)

        run_concurrently(
            location.spark, *(partial(write_table, name) for name in _SORT_COLUMNS)
        )
        settings = {"analyzer": self.analyzer.settings(), "totals": self.totals}
        (location / SETTINGS_FILE).publish_text(json.dumps(settings))
        return SavedIndex(location)

    def pruned(self, keys: DataFrame, *tables: DataFrame) -> Sequence[DataFrame]:
        """Return the tables unchanged. Subclasses may prune rows that do not match `keys`."""
        return tables

    def _filed_group(self) -> Column:
        """Return a posting's join key into `filed`. Older saved indexes store it unhashed."""
        is_unhashed = dict(self.filed.dtypes)["group"] == "string"
        return col("group") if is_unhashed else xxhash64("group")

    def locate(self, probes: DataFrame, key: str, lexemes_col: str) -> DataFrame:
        """Join each probe, unique by `key`, to the groups that may contain all of `lexemes_col`.

        The lookup starts from the groups of the probe's rarest word, or from the entries of its
        rarest number if those are fewer. Adds `group` and `number` and materializes the result for
        `fetch`.
        """
        exploded = probes.select(
            key, struct("*").alias("probe"), posexplode(lexemes_col)
        ).selectExpr(key, "if(pos = 0, probe, NULL) AS probe", "col AS lexeme")
        frequencies, postings = self.pruned(
            exploded.select("lexeme"), self.frequencies, self.postings
        )
        is_number = col("lexeme").rlike("[0-9]")
        probe_stats = (
            lookup(exploded, frequencies, "lexeme")
            .groupBy(key)
            .agg(
                first("probe", ignorenulls=True).alias("probe"),
                every(isnotnull("groups")).alias("all_known"),
                F.min(when(~is_number, struct("groups", "lexeme"))).alias("word"),
                F.min(when(is_number, struct("entries", "lexeme"))).alias("figure"),
            )
        )
        numbers = _numbers(lexemes_col)
        by_word = expr("word.groups <= coalesce(figure.entries, word.groups)")
        number = when(by_word, coalesce("figure.lexeme", lit(_WORDS_ONLY)))
        lookup_cols = {
            "head": when(by_word, array_except(lexemes_col, numbers)).otherwise(
                numbers
            ),
            "lexeme": when(by_word, col("word.lexeme")).otherwise(col("figure.lexeme")),
            "number": number.otherwise(_NUMBERS_ONLY),
            "bits": _bloom_filter(numbers),
        }
        keyed = (
            probe_stats.filter("all_known")
            .select("probe.*", "word", "figure")
            .withColumns(lookup_cols)
        )
        keyed = materialize(
            keyed.withColumn("head_key", hash_text(array_join("head", " ")))
        )
        # The join buffers each row's right-side matches in memory, so groups go on the left.
        candidates = (
            BloomFilter(keyed.select("lexeme"))
            .passing(postings)
            .hint("merge")
            .join(keyed.select("head_key", "head", "lexeme").distinct(), "lexeme")
            .filter(contains_all_lexemes(split("group", " "), "head"))
            .select("head_key", self._filed_group().alias("group"), "group_bits")
            .join(keyed.hint("merge"), "head_key")
            .filter("(group_bits & bits) = bits")
        )
        return materialize_with_join_hint(
            candidates.select(*probes.columns, "group", "number")
        )

    def fetch(
        self, probes: DataFrame, probe_filter: BloomFilter | None = None
    ) -> DataFrame:
        """Join probes from `locate` to entries: one row per match, plus a few false positives.

        If `probe_filter` is given, only the probes that pass it are joined.
        """
        (keyed_entries,) = self.pruned(probes.select("group"), self.filed)
        if probe_filter:
            probes = materialize_with_join_hint(probe_filter.passing(probes))
        keys = ["group", "number"]
        return (
            BloomFilter(probes.select(*keys))
            .passing(keyed_entries)
            .join(probes, keys)
            .drop(*keys)
        )

    def fetch_merged(
        self, probes: DataFrame, query_terms: Column, apart_by: Sequence[str] = ()
    ) -> DataFrame:
        """Like `fetch`, but may merge entries that share `apart_by` and are equivalent for a probe.

        Only a probe's `query_terms` and their relative positions matter; any other term may be
        returned as a gap. A merged entry has the summed counts and min/max ids of its sources.
        """
        (keyed_entries,) = self.pruned(probes.select("group"), self.filed)
        keys = ["group", "number", "merged"]
        flagged_probes = probes.withColumn(
            "merged", forall(query_terms, _is_determined_by_key)
        )
        bloom = BloomFilter(flagged_probes.select(*keys))
        unmerged, mergeable = (
            bloom.passing(keyed_entries.withColumn("merged", lit(m)))
            for m in (False, True)
        )
        agg_cols = [name for name in _MERGE_AGGREGATES if name in keyed_entries.columns]
        masked = transform(
            "terms", lambda term: when(_is_determined_by_key(term), term).otherwise(GAP)
        )
        grouped = mergeable.groupBy(
            *keys, *apart_by, trim(array_join(masked, " ")).alias("terms")
        )
        entries = [
            unmerged.select(
                *keys, *apart_by, array_join("terms", " ").alias("terms"), *agg_cols
            ),
            grouped.agg(
                *(_MERGE_AGGREGATES[name](name).alias(name) for name in agg_cols)
            ),
        ]
        joined = union_by_name(entries).join(flagged_probes, keys).drop(*keys)
        return joined.withColumn("terms", split("terms", " "))


class SavedIndex(AddressIndex):
    """An index written by `save`. Nothing is recomputed, and selective lookups read few pages."""

    def __init__(self, location: Location):
        settings = json.loads((location / SETTINGS_FILE).read_text())
        tables = (
            location.spark.read.parquet((location / name).uri) for name in _SORT_COLUMNS
        )
        entries, postings, frequencies, self.filed, self.leaders = tables
        self.totals = settings["totals"]
        analyzer = Analyzer.from_settings(settings["analyzer"])
        super().__init__(entries, postings, frequencies, analyzer)

    def pruned(self, keys: DataFrame, *tables: DataFrame) -> Sequence[DataFrame]:
        """Prune the tables to skip files and pages that cannot contain any of the keys."""
        key_set = KeySet(keys)
        return tables if key_set.listed is None else list(map(key_set.prune, tables))


def counting_index(rows: DataFrame, analyzer: Analyzer) -> AddressIndex:
    """Build an index for counting hits, with entries ordered by their minimum `objectid`."""
    materialized = materialize_compact(
        rows.select("regioncode", "terms", "objectid", "isactive")
    )
    unique, duplicates = split_by_key_frequency(
        materialized, ["regioncode", "terms"], once=True
    )
    counts = "1L AS row_count", "if(isactive, 1L, 0L) AS active_count"
    unique = unique.selectExpr(
        "regioncode", "terms", *counts, "objectid", "objectid AS max_objectid"
    )
    merged = duplicates.groupBy("regioncode", "terms").agg(
        count("*").alias("row_count"),
        count_if("isactive").alias("active_count"),
        F.min("objectid").alias("objectid"),
        F.max("objectid").alias("max_objectid"),
    )
    sort_key = _pack_sort_key(lit(0), col("objectid"))
    tiebreak_keys = ["objectid", F.hash("terms")]
    return AddressIndex.of(
        union_by_name([unique, materialize_compact(merged)]),
        analyzer,
        sort_key,
        tiebreak_keys,
    )


def _deduplicate_rows(rows: DataFrame, apart_by: Sequence[str]) -> DataFrame:
    keys = ["regioncode", "terms", *apart_by]
    first_row = F.min(struct(*get_tiebreak_keys(fts=None))).alias("first")
    return (
        rows.groupBy(*keys)
        .agg(first_row, count("*").alias("row_count"))
        .select(
            *keys,
            *(f"first.{name}" for name in ROW_COLUMNS if name not in keys),
            "row_count",
        )
    )


def _split_duplicate_candidates(
    rows: DataFrame, apart_by: Sequence[str] = (), few: int = 1
) -> tuple[DataFrame, DataFrame]:
    """Split rows into single-row entries and rows whose key may occur more than `few` times."""
    materialized = materialize_compact(
        rows.select(*dict.fromkeys([*ROW_COLUMNS, "terms", *apart_by]))
    )
    unmerged, duplicates = split_by_key_frequency(
        materialized, ["regioncode", "terms", *apart_by], few, once=True
    )
    return unmerged.withColumn("row_count", expr("1L")), duplicates


def _build_ordered_index(
    unmerged: DataFrame,
    merged: DataFrame,
    analyzer: Analyzer,
    found_by: ColumnOrName = "terms",
) -> AddressIndex:
    entries = union_by_name([unmerged, materialize_compact(merged)])
    major = 2 * F.length("fulladdress") + isnull("id_").cast("int")
    sort_key = _pack_sort_key(major, coalesce("id_", "objectid"))
    return AddressIndex.of(
        entries,
        analyzer,
        sort_key,
        get_tiebreak_keys(format_term_vector("terms")),
        found_by,
    )


def matching_index(
    rows: DataFrame,
    analyzer: Analyzer,
    apart_by: Sequence[str] = (),
    found_by: ColumnOrName = "terms",
) -> AddressIndex:
    """Build an index for finding top hits, with entry ids in tiebreak order.

    Each entry is the first of the `row_count` rows with the same region, terms and `apart_by`.
    """
    unique, duplicates = _split_duplicate_candidates(rows, apart_by)
    return _build_ordered_index(
        unique, _deduplicate_rows(duplicates, apart_by), analyzer, found_by
    )


def shortlist_index(rows: DataFrame, analyzer: Analyzer, length: int) -> AddressIndex:
    """Build a matching index that can return the top `length` distinct entities."""
    window = Window.partitionBy("regioncode", "terms").orderBy(
        *get_tiebreak_keys(fts=None)
    )
    unmerged, duplicates = _split_duplicate_candidates(rows, few=length)
    ranked = _deduplicate_rows(duplicates, ["objectid"]).withColumn(
        "place", row_number().over(window)
    )
    top_entries = ranked.filter(col("place") <= length).drop("place")
    return _build_ordered_index(unmerged, top_entries, analyzer)
