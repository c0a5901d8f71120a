"""A trie of shared conversation prefixes, built by van Emde Boas recursion.

All conversations are cut at half the trie's height, and the prefix above each cut is identified by
a 128-bit hash. The upper halves form a trie of half the height. The lower halves form a forest,
with one tree per hash. Both are split recursively within the same table until each segment is a
single turn between two hashes: an edge. Identical edges are merged into one node.

Subtree totals are then propagated upward. Exactly one cut in the recursion separates a node from
any given descendant, so the totals of each cut's lower tree are added to the nodes of the upper
segment leading to that cut. Each turn is associated with up to one cut per level, and all levels
are aggregated at once, so the number of shuffles does not grow with depth and no subtree is ever
collected.
"""

import hashlib
from collections.abc import Iterator
from itertools import batched, groupby
from operator import itemgetter
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat,
    explode,
    expr,
    lit,
    octet_length,
    sha2,
    shiftright,
    substring,
)

from foldwright.functions.expressions import alias_columns
from foldwright.llm.rows import column
from foldwright.llm.texts import word_count
from foldwright.operators.joins import lookup_join
from foldwright.operators.ordering import with_row_numbers
from foldwright.runtime.workspace import materialize, working_tables

NODE_HASH_BYTES = 16

# Maximum turns per row; must be a power of two. Longer segments span multiple rows.
TURNS_PER_ROW = 1024

# Ids that differ only in this many low-order bits are sorted and serialized together.
_ID_BITS = 14


class PrefixTrie(NamedTuple):
    """A trie's ``nodes``, plus ``ends``, which maps each ``conv_id`` to its terminal ``node``."""

    nodes: DataFrame
    ends: DataFrame


def _node_hash_sql(*parts: str) -> str:
    return (
        f"substring(unhex(sha2(concat({', '.join(parts)}), 256)), 1, {NODE_HASH_BYTES})"
    )


def _build_initial_segments(hashed_turns: DataFrame, row_turns: int) -> DataFrame:
    """Build the recursion's initial segments from each turn's ``symbol`` and ``depth``.

    A segment holds the ``symbols`` and ``words`` of consecutive turns starting at ``depth``.
    ``top`` is the hash of the preceding prefix, and ``bottom`` is the hash at the segment's end if
    it is full height. ``above`` lists the cuts whose lower trees contain the segment, and ``below``
    lists the cuts it leads to.
    """
    empty_array = "CAST(array() AS array<binary>)"
    return (
        hashed_turns.groupBy(
            "conv_id", expr(f"depth DIV {row_turns} * {row_turns}").alias("first")
        )
        .agg(expr("sort_array(collect_list(struct(depth, symbol, words))) AS turns"))
        .select(
            "conv_id",
            *alias_columns(
                depth="first",
                symbols="unhex(concat_ws('', turns.symbol))",
                words="turns.words",
                top="X''",
                bottom="CAST(NULL AS binary)",
                above=empty_array,
                below=empty_array,
            ),
        )
    )


def _split_within_rows(segments: DataFrame, half: int) -> DataFrame:
    """Split single-row segments after ``half`` turns, without a shuffle."""
    upper_symbols = f"substring(symbols, 1, {half * NODE_HASH_BYTES})"
    upper = (
        f"struct(depth, {upper_symbols} AS symbols, slice(words, 1, {half}) AS words, top,"
        " cut AS bottom, above, if(is_cut, array_append(below, cut), below) AS below)"
    )
    lower = (
        f"struct(depth + {half} AS depth, substring(symbols, {half * NODE_HASH_BYTES + 1}) AS symbols,"
        f" slice(words, {half + 1}, {half}) AS words, cut AS top, bottom,"
        " array_append(above, cut) AS above, below)"
    )
    return segments.selectExpr(
        "*",
        f"if(size(words) >= {half}, {_node_hash_sql('top', upper_symbols)}, NULL) AS cut",
        f"size(words) > {half} AS is_cut",
    ).selectExpr(
        "conv_id", f"inline(if(is_cut, array({upper}, {lower}), array({upper})))"
    )


def _split_across_rows(segments: DataFrame, half: int) -> DataFrame:
    """Split segments that may span rows, aggregating each cut's hash from the rows above it."""
    rows = segments.selectExpr(
        "*", f"depth DIV {2 * half} AS piece", f"depth & {half} = 0 AS upper"
    )
    digests = [
        f"bit_xor(if(upper, xxhash64({seed}, depth, symbols), 0))" for seed in (0, 1)
    ]
    combined_digest = f"binary(concat_ws(' ', {', '.join(digests)}))"
    cuts = (
        rows.groupBy("conv_id", "piece", "top")
        .agg(
            *alias_columns(
                cut=_node_hash_sql("top", combined_digest), turns="sum(size(words))"
            )
        )
        .filter(f"turns >= {half}")
        .selectExpr("conv_id", "piece", "cut", f"turns > {half} AS is_cut")
    )
    updated_columns = alias_columns(
        top="if(upper, top, cut)",
        bottom="if(upper, cut, bottom)",
        above="if(upper, above, array_append(above, cut))",
        below="if(upper AND is_cut, array_append(below, cut), below)",
    )
    joined = lookup_join(rows, materialize(cuts), ["conv_id", "piece"])
    return joined.select("conv_id", "depth", "symbols", "words", *updated_columns)


def _edges(segments: DataFrame, height: int, row_turns: int, store) -> DataFrame:
    """Recursively split segments of at most ``height`` turns into single-turn edges."""
    if height == 1:
        return segments
    half = height // 2
    if height > row_turns:
        return _edges(_split_across_rows(store(segments), half), half, row_turns, store)
    return _edges(_split_within_rows(segments, half), half, row_turns, store)


def _aggregate_subtrees(nodes: DataFrame, edges: DataFrame, store) -> DataFrame:
    """Add each node's child count and roll its metrics up into subtree totals."""
    totals = alias_columns(n_leaves="sum(n_leaves)", saved_tokens="sum(saved_tokens)")
    lower_trees = store(
        nodes.select("*", explode("above").alias("cut"))
        .groupBy("cut")
        .agg(*totals, expr("count_if(cut = parent) AS n_children"))
    )
    upper_segments = edges.select("node", explode("below").alias("cut"))
    cut_totals = lookup_join(
        upper_segments.distinct(),
        lower_trees,
        ["cut"],
        "inner",
        key_source=upper_segments,
    )
    cut_totals = cut_totals.withColumn(
        "n_children", expr("if(cut = node, n_children, 0)")
    )
    descendant_totals = cut_totals.groupBy("node").agg(
        *alias_columns(
            children="sum(n_children)",
            leaves="sum(n_leaves)",
            saved="sum(saved_tokens)",
        )
    )
    return nodes.join(descendant_totals, "node", "left").select(
        *("node", "parent", "conv_id", "depth", "n_convs"),
        *alias_columns(
            n_children="coalesce(children, 0)",
            n_leaves="n_leaves + coalesce(leaves, 0)",
            saved_tokens="saved_tokens + coalesce(saved, 0)",
        ),
    )


def build_prefix_trie(
    turns: DataFrame,
    id_column: str = "conv_id",
    turn_column: str = "turn",
    role_column: str = "role",
    text_column: str = "text",
    *,
    conversations: DataFrame | None = None,
    row_turns: int = TURNS_PER_ROW,
) -> PrefixTrie:
    """Build a trie with one node per distinct conversation prefix, including its token savings.

    The root is at depth 0. A node's members are the conversations that start with its prefix. Each
    node has its own hash ``node`` and its ``parent`` hash; ``conv_id``, the smallest member id,
    whose ``depth``-th turn is the node's last; ``parent_conv_id``; ``n_convs``, the member count;
    and ``n_children``. ``n_leaves`` and ``saved_tokens`` are totals over the subtree, including the
    node itself. ``saved_tokens`` counts the words in each node's last turn once for every member
    but one, which is what a prefix cache avoids reprocessing.

    Turns match when both role and full text are equal; nulls are treated as empty strings. Turns
    are ordered by ``turn_column``, nulls first, with ties broken by role and a digest of the text.
    Duplicate rows count as repeated turns. Rows with a null id are dropped and other columns are
    ignored. With no conversations, the trie is empty and has no root. Texts are hashed before any
    shuffle.

    Args:
        conversations: additional ids, in ``id_column``. Those without turns end at the root.
        row_turns: maximum number of turns stored per row; does not affect the result.
    """
    if row_turns < 1 or row_turns & (row_turns - 1):
        raise ValueError("row_turns must be a power of two")
    conv_id = column(id_column).cast("bigint").alias("conv_id")
    role, text = (
        coalesce(column(name), lit("")) for name in (role_column, text_column)
    )
    serialized_turn = concat(octet_length(role).cast("string"), lit(":"), role, text)
    symbol = substring(sha2(serialized_turn, 256), 1, 2 * NODE_HASH_BYTES)
    turn_fields = alias_columns(
        turn=column(turn_column), role=role, symbol=symbol, words=word_count(text)
    )

    with working_tables(turns.sparkSession) as store:
        hashed_turns = store(
            turns.select(conv_id, *turn_fields).filter("conv_id IS NOT NULL")
        )
        (max_turns,) = (
            hashed_turns.groupBy("conv_id").count().agg(F.max("count")).first()
        )
        ids = hashed_turns.select("conv_id")
        if conversations is not None:
            ids = ids.union(conversations.select(conv_id).dropna())
        # Represent the root as an empty turn at the start of every conversation.
        roots = ids.distinct().select(
            "*",
            *alias_columns(depth="0L", symbol=lit("00" * NODE_HASH_BYTES), words="0L"),
        )
        hashed_turns = with_row_numbers(
            hashed_turns, ["conv_id"], ["turn", "role", "symbol"], "depth"
        )
        segments = _build_initial_segments(
            roots.union(hashed_turns.select(*roots.columns)), row_turns
        )

        # No conversation reaches the full height, so every prefix gets a hash from some cut.
        height = 2 ** ((max_turns or 0) + 1).bit_length()
        edges = store(
            _edges(segments, height, row_turns, store).select(
                *alias_columns(
                    node="bottom", parent="nullif(top, X'')", words="words[0]"
                ),
                *("conv_id", "depth", "above", "below"),
            )
        )
        node_metrics = alias_columns(
            conv_id="min(conv_id)",
            n_convs="count(*)",
            n_leaves="bigint(max(size(below)) = 0)",
            saved_tokens="(count(*) - 1) * max(words)",
        )
        nodes = store(
            edges.groupBy("node", "parent", "depth", "above").agg(*node_metrics)
        )
        parents = nodes.filter("n_leaves = 0").selectExpr(
            "node parent", "conv_id parent_conv_id"
        )
        enriched_nodes = lookup_join(
            _aggregate_subtrees(nodes, edges, store),
            parents,
            ["parent"],
            key_source=nodes,
        )
        ends = edges.filter("size(below) = 0").select("node", "conv_id")
        return PrefixTrie(materialize(enriched_nodes), materialize(ends))


def _compute_end_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def hash_ids(group: Iterator[tuple[bytes, bytes]]) -> str:
        hasher = hashlib.sha256(next(group)[1])
        for _, ids in group:
            hasher.update(b"," + ids)
        return hasher.hexdigest()

    columns = (
        [array.to_numpy(zero_copy_only=False) for array in batch] for batch in batches
    )
    rows = (row for nodes, ids in columns for row in zip(nodes, ids))
    digests = ((node, hash_ids(group)) for node, group in groupby(rows, itemgetter(0)))
    for chunk in batched(digests, 10_000):
        yield pa.record_batch(list(map(list, zip(*chunk))), ["node", "ends_sha256"])


def with_end_digests(trie: PrefixTrie) -> DataFrame:
    """Add ``ends_sha256``, a hash of the ascending, comma-separated ids that end at each node.

    Id ranges are sorted and serialized in parallel. SHA-256 itself is sequential, so each node's
    ranges are then streamed through one hash, using constant memory regardless of their number.
    """
    ids = expr("binary(array_join(sort_array(collect_list(conv_id)), ',')) AS ids")
    digests = (
        trie.ends.groupBy("node", shiftright("conv_id", _ID_BITS).alias("range"))
        .agg(ids)
        .repartition("node")
        .sortWithinPartitions("node", "range")
        .select("node", "ids")
        .mapInArrow(_compute_end_digests, "node binary, ends_sha256 string")
    )
    return trie.nodes.join(digests, "node", "left").fillna(
        {"ends_sha256": hashlib.sha256().hexdigest()}
    )
