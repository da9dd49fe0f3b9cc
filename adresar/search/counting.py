"""Count the search rows that match each query in a DataFrame.

Each query is decomposed into *probes*: the positive part of each clause, alone and combined with
each of its exclusions. Probes are applied from least to most selective. Each one changes the result
only for its own hits, based only on which earlier probes they match. Each such *step* is aggregated
once for all queries with the same probe prefix. As a result, the first probe needs a single sum,
an exclusion that matches no address adds no step, and query variants share all but their last step.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    array_contains,
    array_distinct,
    array_min,
    array_position,
    array_prepend,
    array_union,
    arrays_overlap,
    coalesce,
    col,
    collect_list,
    exists,
    expr,
    first,
    flatten,
    inline,
    isnotnull,
    lit,
    max_by,
    min_by,
    posexplode,
    size,
    sort_array,
    stack,
    struct,
    transform,
    when,
)

from adresar.functions.query_syntax import (
    parse_alternatives,
    build_clause,
    matches_condition,
)
from adresar.functions.terms import lexemes
from adresar.operators.joins import BloomFilter, lookup, union_by_name
from adresar.search.clauses import (
    explode_clauses,
    demand,
    is_open,
    hash_key,
    find_candidate_groups,
    merged_hits,
    explode_plain_clauses,
    single_hits,
)
from adresar.search.first_hits import first_hits
from adresar.search.index import AddressIndex
from adresar.session import run_concurrently
from adresar.sources.scratch import materialize


def _clause_probes(asked: Column) -> Column:
    """Return a clause's positive part (null if open), then that part combined with each exclusion."""

    def build_exclusion_probe(exclusion: Column) -> Column:
        merged_fields = (
            array_union(asked[field], exclusion[field])
            for field in ("lexemes", "phrases")
        )
        return build_clause(*map(sort_array, merged_fields))

    positive_probe = when(~is_open(asked), demand(asked))
    return array_prepend(
        transform(asked.excluded, build_exclusion_probe), positive_probe
    )


def _first_matching_slot(matched_steps: Column) -> Column:
    """Return the slot of the first clause in `plan` satisfied when only the given steps match."""

    def slot_if_matched(steps: Column, slot: Column) -> Column:
        matches_positive = coalesce(array_contains(matched_steps, steps[0]), lit(True))
        return when(
            matches_positive
            & ~arrays_overlap(matched_steps, F.slice(steps, 2, size(steps))),
            slot,
        )

    return array_min(transform("plan", slot_if_matched))


def _build_probe_steps(probes: DataFrame, hit_counts: DataFrame) -> DataFrame:
    """Return one row per query and one-based `step`, with the `earlier` probes and the `plan`.

    The plan lists the step numbers of each clause's probes, using 0 for a probe with no hits.
    """
    selectivity = hit_counts.groupBy("clause_key").agg(
        (-F.sum("row_count")).alias("narrowness")
    )
    sortable_probe = when(
        isnotnull("narrowness"), struct("narrowness", "clause_key", "clause")
    )
    ordered_probes = (
        lookup(probes, selectivity, "clause_key")
        .groupBy("query_key")
        .agg(
            sort_array(collect_list(sortable_probe)).alias("order"),
            first("probes", ignorenulls=True).alias("probes"),
        )
    )
    plan_expr = "transform(probes, own -> transform(own, one -> int(array_position(order.clause, one))))"
    plans = ordered_probes.selectExpr("query_key", "order", f"{plan_expr} AS plan")
    position = col("place")
    return (
        materialize(plans)
        .select("*", posexplode("order.clause_key").alias("place", "clause_key"))
        .withColumns(
            {
                "step": position + 1,
                "earlier": F.slice("order.clause", 1, position),
                "step_key": hash_key(F.slice("order.clause_key", 1, position + 1)),
            }
        )
    )


def compute_signed_counts(
    queries: DataFrame,
    index: AddressIndex,
    carry: Sequence[str] = (),
    kind: Column | None = None,
) -> DataFrame:
    """Return deltas that sum, per `query_key` and `slot`, to the rows first matched by that clause.

    The sums omit the baseline of all rows for a query's first open clause. Counts are also grouped
    by `kind`, an expression over the index entry and the query columns listed in `carry`.
    """
    sum_exprs = [F.sum(name).alias(name) for name in index.counts]
    distinct_probes = array_distinct(array_compact(flatten("probes")))
    probes = materialize(
        queries.select("query_key", "query", *carry)
        .distinct()
        .select("query_key", *carry, transform("query", _clause_probes).alias("probes"))
        .select("*", posexplode(distinct_probes).alias("place", "clause"))
        .withColumn("probes", expr("if(place = 0, probes, NULL)"))
        .withColumn("clause_key", hash_key("clause", *carry))
    )
    candidate_groups = find_candidate_groups(index, probes, carry)
    fetch_hits, kind = (merged_hits, lit(0)) if kind is None else (single_hits, kind)
    hits = fetch_hits(index, candidate_groups).withColumn("kind", kind)
    totals = materialize(hits.groupBy("clause_key", "kind").agg(*sum_exprs))
    steps = _build_probe_steps(probes, totals)
    matched_steps = transform(
        "earlier", lambda probe, i: when(matches_condition("terms", probe), i + 1)
    )
    join_keys = ["clause_key", "later"]
    shared_steps = steps.withColumn("later", col("step") > 1).select(
        *join_keys, "step_key", "earlier"
    )
    # The first step only needs its probe's total, so fetch individual hits for later steps only.
    later_probe_filter = BloomFilter(shared_steps.filter("later").select("clause_key"))
    later_hits = single_hits(index, candidate_groups, only=later_probe_filter)
    later_hits = later_hits.select(
        "clause_key", kind.alias("kind"), "terms", *index.counts
    )
    step_counts = (
        union_by_name(
            [
                totals.selectExpr("*", "false AS later"),
                later_hits.selectExpr("*", "true AS later"),
            ]
        )
        .join(shared_steps.distinct().hint("merge"), join_keys)
        .groupBy("step_key", "kind", array_compact(matched_steps).alias("met"))
        .agg(*sum_exprs)
    )
    new_slot = _first_matching_slot(array_append("met", col("step")))
    old_slot = _first_matching_slot(col("met"))
    return (
        lookup(
            steps.select("query_key", "plan", "step", "step_key"),
            step_counts,
            "step_key",
            "inner",
        )
        .select(
            "*",
            stack(lit(2), new_slot, lit(1), old_slot, lit(-1)).alias("slot", "sign"),
        )
        .filter("slot IS NOT NULL")
        .selectExpr(
            "query_key",
            "slot",
            "kind",
            *(f"sign * {name} AS {name}" for name in index.counts),
        )
    )


class HitCounter:
    """Counts hits for the `query` in each row of a materialized DataFrame."""

    def __init__(self, asked: DataFrame, index: AddressIndex):
        self._asked = asked.withColumn("query_key", hash_key("query"))
        self._index = index

    def _with_default(
        self, delta_col: str, count_name: str, needs_baseline: Column
    ) -> Column:
        baseline = when(needs_baseline, self._index.totals[count_name]).otherwise(0)
        return coalesce(delta_col, lit(0)) + baseline

    def per_query(self) -> DataFrame:
        """Return the input rows with `hit_count`, plus `active_hit_count` for a `counting_index`."""
        output_names = {"row_count": "hit_count", "active_count": "active_hit_count"}
        count_cols = self._index.counts
        has_open = exists("query", is_open)
        sum_exprs = (F.sum(name).alias(name) for name in count_cols)
        net_counts = (
            compute_signed_counts(self._asked, self._index)
            .groupBy("query_key")
            .agg(*sum_exprs)
        )
        return lookup(self._asked, net_counts, "query_key").withColumns(
            {
                output_names[name]: self._with_default(name, name, has_open)
                for name in count_cols
            }
        )

    def per_clause(self) -> DataFrame:
        """Return one row per input row and `slot`, with `clause_hits` and `min_objectid`.

        `added_hits` counts the hits not matched by any earlier clause of the query.
        """
        clauses = explode_clauses(self._asked).filter("clause IS NOT NULL")
        clauses = clauses.withColumn("alone_key", hash_key(array("clause")))
        clause_queries = clauses.selectExpr(
            "alone_key AS query_key", "array(clause) AS query"
        )

        def compute_net_counts() -> DataFrame:
            deltas = compute_signed_counts(
                union_by_name(
                    [self._asked.select(*clause_queries.columns), clause_queries]
                ),
                self._index,
            )
            slot_counts = deltas.groupBy("query_key", "slot").agg(
                F.sum("row_count").alias("n")
            )
            return materialize(slot_counts)

        fetch_first_hits = partial(first_hits, self._index, clauses, merged=True)
        net_counts, hits = run_concurrently(
            clauses.sparkSession, compute_net_counts, fetch_first_hits
        )
        min_object_ids = hits.groupBy("clause_key").agg(
            F.min("objectid").alias("min_objectid")
        )
        is_first_open = col("slot") + 1 == array_position(
            transform("query", is_open), True
        )
        return (
            lookup(clauses, min_object_ids, "clause_key")
            .join(
                net_counts.selectExpr("query_key AS alone_key", "n AS own"),
                "alone_key",
                "left",
            )
            .join(net_counts, ["query_key", "slot"], "left")
            .withColumns(
                {
                    "clause_hits": self._with_default(
                        "own", "row_count", is_open(col("clause"))
                    ),
                    "added_hits": self._with_default("n", "row_count", is_first_open),
                }
            )
        )


def count_hits_by_region(parsed_requests: DataFrame, index: AddressIndex) -> DataFrame:
    """Return the hit count and `objectid` range for each plain request and region with hits."""
    clauses = explode_plain_clauses(parsed_requests)
    region_stats = (
        merged_hits(index, find_candidate_groups(index, clauses), ["regioncode"])
        .groupBy("clause_key", "regioncode")
        .agg(
            F.sum("row_count").alias("hit_count"),
            F.min("objectid").alias("min_objectid"),
            F.max("max_objectid").alias("max_objectid"),
        )
    )
    return lookup(clauses, region_stats, "clause_key", "inner").select(
        "request_id", *region_stats.columns[1:]
    )


def count_alternative_gains(
    parsed_requests: DataFrame, index: AddressIndex
) -> DataFrame:
    """Count total and incremental hits for each clause of every multi-clause request."""
    queries = parsed_requests.filter("size(query) > 1").select(
        "request_id", "query", "clause_nos"
    )
    counts = HitCounter(queries, index).per_clause()
    return counts.selectExpr(
        "request_id",
        "clause_nos[slot] AS clause_no",
        "clause_hits",
        "added_hits",
        "min_objectid",
    )


def count_exclusion_losses(
    parsed_requests: DataFrame, index: AddressIndex
) -> DataFrame:
    """For each request with exclusions, count its hits and the rows its exclusions filter out."""
    query_variants = (
        parsed_requests.filter("size(flatten(query.excluded)) > 0")
        .withColumn("lenient", transform("query", demand))
        .select(
            "request_id", posexplode(array("query", "lenient")).alias("way", "query")
        )
    )
    return (
        HitCounter(query_variants, index)
        .per_clause()
        .groupBy("request_id")
        .agg(
            expr("sum(added_hits) FILTER (WHERE way = 0) AS hit_count"),
            expr("sum(if(way = 0, -added_hits, added_hits)) AS excluded_count"),
            expr("min(min_objectid) FILTER (WHERE way = 0) AS min_objectid"),
        )
    )


def count_phrase_hits(requests: DataFrame, index: AddressIndex) -> DataFrame:
    """For each quoted phrase in isolation, count phrase matches and rows containing all its words."""
    phrase_lexemes = lexemes("terms")
    clause_variants = array(
        build_clause(phrase_lexemes, array("terms")), build_clause(phrase_lexemes)
    )
    atoms = flatten(parse_alternatives("request_text", index.analyzer).atoms)
    phrase_queries = (
        requests.select("request_id", inline(atoms))
        .filter("phrase")
        .select("request_id", "atom_no", clause_variants.alias("query"))
    )
    clauses = explode_clauses(materialize(phrase_queries))
    totals = (
        merged_hits(index, find_candidate_groups(index, clauses))
        .groupBy("clause_key")
        .agg(F.sum("row_count").alias("hits"), F.min("objectid").alias("min_objectid"))
    )
    return (
        lookup(clauses, totals, "clause_key")
        .fillna({"hits": 0})
        .groupBy("request_id", "atom_no")
        .agg(
            min_by("hits", "slot").alias("phrase_hits"),
            max_by("hits", "slot").alias("word_hits"),
            min_by("min_objectid", "slot").alias("min_objectid"),
        )
    )
