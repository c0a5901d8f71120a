"""Exact Jaccard self-join of shingle sets, using prefix filtering with multiple global orderings.

Under any global ordering of shingles, two similar sets must share a shingle among their first few
elements, their *prefixes*. This holds for every ordering, and dissimilar sets that pass the filter
under one ordering rarely pass under another. The join has three stages:

1. Generate candidate pairs from an inverted index of frequency-ordered prefixes, which gives the
   shortest posting lists.
2. Keep pairs whose prefixes also overlap under every random ordering.
3. Verify the remaining pairs against the full sets.

Identical sets are deduplicated into one node. When computing connected components, pairs already
known to be connected are skipped, so a large cluster of near-duplicates costs about one comparison
per member.
"""

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, coalesce, col, expr, greatest, least, lit

from foldwright.functions.expressions import alias_columns
from foldwright.llm.components import connected_components
from foldwright.llm.rows import column, row_key
from foldwright.llm.shingle_sets import (
    SKETCH_COLUMNS,
    ShingleSets,
    Similarity,
    build_shingle_sets,
)
from foldwright.operators.joins import lookup_join
from foldwright.runtime.workspace import materialize, working_tables

# Posting lists are compared in tiles with approximately this many entries per side.
TILE_ENTRIES = 1024

# While the mean number of unresolved candidates per set exceeds this threshold, verify only the
# best candidate for each set first.
CROWDED = 64

# Pointer-jumping rounds for label propagation. Two rounds resolve leader chains of length four.
LABEL_JUMPS = 2

Store = Callable[[DataFrame], DataFrame]


def _shingle_documents(
    documents: DataFrame, id_column: str, text_column: str, similarity: Similarity
) -> ShingleSets:
    text = coalesce(column(text_column), lit(""))
    key = row_key(id_column, text_column)
    texts = documents.select(
        *alias_columns(id=column(id_column).cast("bigint"), **key, text=text)
    )
    return build_shingle_sets(texts, similarity)


def _index(sets: DataFrame, percent: int, store: Store) -> DataFrame:
    """Build an inverted index with one entry per set and ``shingle`` in its frequency prefix.

    If a shingle is the first that two sets share, their overlap is limited to the shingles from
    that position on. ``reach`` is the resulting upper bound on the other set's size. Entries that
    cannot satisfy this bound in one direction or the other within their posting list are pruned.
    Each entry includes its list's ``leader``: the set with the most slack (``reach - size``),
    which among near-duplicates is the least modified one.
    """
    entries = sets.selectExpr("*", "posexplode(rarest) AS (place, shingle)")
    max_match_size = f"(size - skipped - place) * {100 + percent} DIV {percent} - size"
    entries = entries.selectExpr(
        "shingle", "node", "size", f"{max_match_size} AS reach", *SKETCH_COLUMNS
    )
    posting_stats = entries.groupBy("shingle").agg(
        *alias_columns(
            entries="count(*)",
            least_size="min(size)",
            most_reach="max(reach)",
            leader="max(struct(reach - size AS spare, node, size, reach))",
        )
    )
    entries_with_stats = lookup_join(
        entries, store(posting_stats.filter("entries > 1")), ["shingle"], "inner"
    )
    eligible_entries = entries_with_stats.filter(
        "reach >= least_size AND size <= most_reach"
    )
    return store(eligible_entries.select(*entries.columns, "leader"))


def _pair_with_leaders(index: DataFrame) -> DataFrame:
    """Return one candidate pair per set, using the best leader across its posting lists."""
    return (
        index.filter(
            "node <> leader.node AND size <= leader.reach AND leader.size <= reach"
        )
        .groupBy(col("node").alias("left"))
        .agg(expr("max(leader).node AS right"))
    )


def _find_unresolved_entries(
    index: DataFrame, labels: DataFrame | None, store: Store
) -> DataFrame:
    """Return the entries of posting lists that contain more than one distinct ``label``.

    Each row includes its list's most frequent label (``commonest``), its entry count (``entries``)
    and the number of entries with any other label (``seekers``).
    """
    entries = index.drop("leader")
    if labels is None:
        entries = entries.withColumn("label", col("node"))
    else:
        entries = entries.join(labels, "node", "left")
        entries = entries.withColumn("label", coalesce("label", "node"))
    agg_exprs = alias_columns(
        commonest="max(struct(count, label)).label",
        entries="sum(count)",
        seekers="sum(count) - max(count)",
    )
    posting_stats = (
        entries.groupBy("shingle", "label").count().groupBy("shingle").agg(*agg_exprs)
    )
    unresolved_lists = store(posting_stats.filter("seekers > 0"))
    return store(
        lookup_join(entries, unresolved_lists, ["shingle"], "inner", key_source=index)
    )


def _generate_candidate_pairs(entries: DataFrame, percent: int) -> DataFrame:
    """Pair entries that share a posting list but have different labels.

    ``left`` excludes entries with the list's most frequent label; ``right`` can be any entry.
    Long lists are split into a grid of tiles to limit the work per task. Pairs that fail the size
    or sketch ``distance`` filters are pruned within the join.
    """

    def build_join_side(
        df: DataFrame, prefix: str, hashed_axis: str, replicated_axis: str
    ) -> DataFrame:
        return df.selectExpr(
            "shingle",
            f"pmod(xxhash64(node), ceil({hashed_axis} / {TILE_ENTRIES})) AS {hashed_axis}",
            f"explode(sequence(0, ceil({replicated_axis} / {TILE_ENTRIES}) - 1)) AS {replicated_axis}",
            *(
                f"{name} AS {prefix}_{name}"
                for name in ("node", "label", "size", "reach", *SKETCH_COLUMNS)
            ),
        )

    join_keys = ["shingle", "seekers", "entries"]
    num_partitions = int(entries.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    left_entries = build_join_side(
        entries.filter("label <> commonest"), "a", "seekers", "entries"
    )
    right_entries = build_join_side(entries, "b", "entries", "seekers")
    hamming_distance = " + ".join(
        f"bit_count(a_{name} ^ b_{name})" for name in SKETCH_COLUMNS
    )
    return (
        left_entries.repartition(num_partitions, *join_keys)
        .join(
            right_entries.repartition(num_partitions, *join_keys).hint("merge"),
            join_keys,
        )
        .filter("a_label <> b_label AND a_size <= b_reach AND b_size <= a_reach")
        .filter(
            f"({hamming_distance}) * {100 + percent} <= (a_size + b_size) * {100 - percent}"
        )
        .select(
            *alias_columns(left="a_node", right="b_node", distance=hamming_distance)
        )
    )


def _deduplicate_pairs(pairs: DataFrame) -> DataFrame:
    canonical_pair = alias_columns(
        left=least("left", "right"), right=greatest("left", "right")
    )
    return pairs.select(*canonical_pair).distinct()


def _join_pair_field(pairs: DataFrame, sets: DataFrame, field: str) -> DataFrame:
    """Add ``left_<field>`` and ``right_<field>`` to materialized pairs; node keys may be skewed."""

    def join_side(df: DataFrame, side: str) -> DataFrame:
        lookup = sets.selectExpr(f"node AS {side}", f"{field} AS {side}_{field}")
        return lookup_join(df, lookup, [side], "inner", key_source=pairs)

    return reduce(join_side, ("left", "right"), pairs)


def _links(
    candidates: DataFrame, sets: DataFrame, percent: int, store: Store
) -> DataFrame:
    """Return candidates that pass all remaining prefix filters and meet the Jaccard threshold."""
    prefix_overlaps = (
        "zip_with(left_prefixes, right_prefixes, (a, b) -> arrays_overlap(a, b))"
    )
    filtered_pairs = _join_pair_field(
        store(candidates.select("left", "right")), sets, "prefixes"
    ).filter(f"forall({prefix_overlaps}, met -> met)")
    overlap_counts = _join_pair_field(
        store(filtered_pairs.select("left", "right")), sets, "shingles"
    ).selectExpr(
        "left",
        "right",
        "bigint(size(array_intersect(left_shingles, right_shingles))) AS n_common",
        "bigint(size(left_shingles)) + size(right_shingles) - n_common AS n_union",
    )
    return store(overlap_counts).filter(f"100 * n_common >= {percent} * n_union")


def _labels(sets: DataFrame, percent: int) -> DataFrame:
    """Return the connected component ``label`` of every ``node`` with at least one edge.

    Early passes verify one candidate per set, solely to merge labels and reduce the number of
    unresolved pairs. The final pass verifies all remaining pairs, so no connection is missed.
    """
    with working_tables(sets.sparkSession) as store:

        def verify_candidates(candidates: DataFrame) -> DataFrame:
            return _links(candidates, sets, percent, store).select("left", "right")

        def exceeds_candidate_threshold(df: DataFrame, candidates: str) -> bool:
            return bool(df.agg(avg(candidates) > CROWDED).first()[0])

        index = _index(sets, percent, store)
        edges = verify_candidates(_pair_with_leaders(index))
        labels = edges.toDF("node", "label")
        for _ in range(LABEL_JUMPS):
            next_labels = lookup_join(
                labels, labels.toDF("label", "further"), ["label"]
            )
            labels = store(
                next_labels.selectExpr("node", "coalesce(further, label) AS label")
            )

        while exceeds_candidate_threshold(
            entries := _find_unresolved_entries(index, labels, store), "seekers"
        ):
            nearest_expr = "min(struct(distance, xxhash64(left, right), right)).right"
            pairs_by_left = _generate_candidate_pairs(entries, percent).groupBy("left")
            best_pairs = store(
                pairs_by_left.agg(
                    *alias_columns(right=nearest_expr, candidates="count(*)")
                )
            )
            if (
                not exceeds_candidate_threshold(best_pairs, "candidates")
                or (new_edges := verify_candidates(best_pairs)).isEmpty()
            ):
                break
            labels = connected_components(edges.union(new_edges))
            edges = labels.toDF("left", "right")
        new_edges = verify_candidates(
            _deduplicate_pairs(_generate_candidate_pairs(entries, percent))
        )
        return connected_components(edges.union(new_edges))


def jaccard_components(
    documents: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    similarity: Similarity = Similarity(),
) -> DataFrame:
    """Return each row's ID, ``n_shingles`` and ``component_id`` (the minimum ID in its component).

    Each text is represented by the 64-bit hashes of its distinct shingles, after ASCII lowercasing.
    Two rows are connected if their Jaccard similarity is greater than or equal to the threshold.
    Texts are never truncated. A text that is null or has no words has an empty set and matches
    nothing. Duplicate rows and rows sharing an ID are treated as separate documents. Rows with null
    IDs can be connected but never supply the component ID, so a component with only null IDs has a
    null ``component_id``. Other columns are ignored, and empty input produces an empty DataFrame.
    """
    members, classes, sets = _shingle_documents(
        documents, id_column, text_column, similarity
    )
    class_labels = classes.join(_labels(sets, similarity.percent), "node", "left")
    class_labels = materialize(
        class_labels.selectExpr("digest", "least", "coalesce(label, node) AS label")
    )
    min_ids = materialize(
        class_labels.groupBy("label").agg(*alias_columns(first="min(least)"))
    )
    components = materialize(
        lookup_join(class_labels, min_ids, ["label"]).select("digest", "first")
    )
    return lookup_join(members, components, ["digest"]).select(
        col("id").alias(id_column),
        *alias_columns(n_shingles="size", component_id="coalesce(first, id)"),
    )


def jaccard_join(
    documents: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    similarity: Similarity = Similarity(),
) -> tuple[DataFrame, DataFrame]:
    """Return all similar pairs of distinct shingle sets and a mapping from rows to sets.

    Rows with identical sets form a class, identified by its minimum ID. The first DataFrame has
    ``left_class``, ``right_class``, ``n_common`` and ``n_union`` for each pair of similar classes.
    The second has each row's ID, ``n_shingles`` and ``class_id``. Input rows are handled as in
    :func:`jaccard_components`. The pair count is quadratic in the size of a near-duplicate cluster;
    computing components avoids enumerating these pairs.
    """
    members, classes, sets = _shingle_documents(
        documents, id_column, text_column, similarity
    )
    with working_tables(documents.sparkSession) as store:
        entries = _find_unresolved_entries(
            _index(sets, similarity.percent, store), None, store
        )
        pairs = _deduplicate_pairs(
            _generate_candidate_pairs(entries, similarity.percent)
        )
        edges = _join_pair_field(
            _links(pairs, sets, similarity.percent, store), classes, "least"
        )
        edges = materialize(
            edges.withColumn(
                "ends", expr("array_sort(array(left_least, right_least))")
            ).select(
                *alias_columns(left_class="ends[0]", right_class="ends[1]"),
                "n_common",
                "n_union",
            )
        )
    return edges, lookup_join(
        members, classes.select("digest", "least"), ["digest"]
    ).select(
        col("id").alias(id_column),
        *alias_columns(n_shingles="size", class_id="coalesce(least, id)"),
    )
