"""Pack documents into training sequences using first-fit decreasing bin packing.

Documents are hash-partitioned into groups of a few megabytes. Each group is tokenized and packed
independently, longest chunk first, with each chunk placed in the first sequence that fits it. A
tournament tree over the remaining capacities finds that sequence in logarithmic time. A group fills
hundreds of sequences, and packing it independently wastes only about half a sequence.

Texts are shuffled once. Token ids, which are larger, are not shuffled during packing.
"""

import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, octet_length, pmod, xxhash64

from foldwright.functions.expressions import alias_columns
from foldwright.llm.rows import column, row_key
from foldwright.llm.texts import ranks_within_groups, to_valid_utf8
from foldwright.llm.tokenizing import (
    TextEncoder,
    default_tokenizer_path,
    broadcast_encoder,
)
from foldwright.operators.ordering import with_row_numbers

GROUP_BYTES = 4 * 2**20

# Per-row overhead added to the text size, so that groups of empty texts are also bounded.
ROW_BYTES = 64

_PIECE_SCHEMA = "copy long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"


class CapacityTree:
    """Tournament tree over remaining bin capacities; each node stores its subtree's maximum."""

    def __init__(self, bins: int, capacity: int):
        self._capacity = capacity
        self._leaves = 1 << max(bins - 1, 0).bit_length()
        self._room = [capacity] * (2 * self._leaves)

    def place(self, length: int) -> tuple[int, int]:
        """Place an item in the first bin that fits it and return the bin index and offset."""
        remaining, node = self._room, 1
        while node < self._leaves:
            node = 2 * node + (remaining[2 * node] < length)
        placement = node - self._leaves, self._capacity - remaining[node]
        remaining[node] -= length
        while node := node // 2:
            max_remaining = max(remaining[2 * node], remaining[2 * node + 1])
            if remaining[node] == max_remaining:
                break
            remaining[node] = max_remaining
        return placement


def first_fit_decreasing(lengths: Sequence[int], capacity: int) -> np.ndarray:
    """Return a ``(bin, offset)`` row for each item.

    Lengths must not exceed ``capacity``. Items of equal length are placed in input order.
    """
    tree = CapacityTree(len(lengths), capacity)
    placements = np.empty((len(lengths), 2), np.int64)
    for index in sorted(range(len(lengths)), key=lengths.__getitem__, reverse=True):
        placements[index] = tree.place(lengths[index])
    return placements


def _pack_group(
    group: pa.Table, encoder: TextEncoder, capacity: int, end_id: int, num_groups: int
) -> pa.Table:
    group = group.sort_by([("rank", "ascending"), ("copy", "ascending")])
    encoded = encoder.encode(group["text"].combine_chunks())
    token_counts = encoded.value_lengths().to_numpy().astype(np.int64)
    ids = np.insert(
        encoded.flatten().to_numpy(), np.cumsum(token_counts), end_id
    ).astype("<u4")
    token_counts += 1

    chunk_counts = -(-token_counts // capacity)
    doc_idx = np.repeat(np.arange(len(token_counts)), chunk_counts)
    start = ranks_within_groups(chunk_counts) * capacity
    length = np.minimum(token_counts[doc_idx] - start, capacity)
    sequence_idx, offset = first_fit_decreasing(length.tolist(), capacity).T
    return pa.table(
        {
            "id": group["id"].take(doc_idx),
            "copy": group["copy"].take(doc_idx),
            "start": start,
            "length": length,
            "doc_tokens": token_counts[doc_idx],
            "sequence_id": sequence_idx * num_groups + group["group"][0].as_py(),
            "offset": offset,
            "ids": [chunk.tobytes() for chunk in np.split(ids, np.cumsum(length)[:-1])],
        }
    )


def _with_copy_numbers(df: DataFrame) -> DataFrame:
    """Add a zero-based ``copy`` number per id, skipping the text shuffle if all ids are unique."""
    if df.groupBy("rank").count().filter("count > 1").isEmpty():
        return df.withColumn("copy", lit(0).cast("bigint"))
    return with_row_numbers(df, ["rank"], ["mark"], "copy").withColumn(
        "copy", col("copy") - 1
    )


def pack_documents(
    documents: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    *,
    tokenizer_path: str | None = None,
    capacity: int = 4096,
    end_id: int = 2,
    seed: int = 0,
    group_bytes: int = GROUP_BYTES,
) -> DataFrame:
    """Tokenize documents and pack them into sequences of at most ``capacity`` tokens.

    ``end_id`` is appended to each document's token ids. A document is split only if it exceeds
    ``capacity``, into full-length chunks plus a remainder.

    Every row is packed. Rows with the same id, including null, are distinguished by a zero-based
    ``copy`` number and assigned to groups independently. A null or empty text encodes to just
    ``end_id``. Chunks of equal length are placed in id order, so the result is deterministic for
    the given rows and seed. Other columns are ignored, and empty input yields an empty result.

    Returns:
        One row per chunk, with the id column; ``copy``; the chunk's ``start`` in the document and
        its ``length``; ``doc_tokens``; ``sequence_id`` and the ``offset`` in that sequence (chunks
        are contiguous from 0); and the token ``ids`` as little-endian uint32 bytes.
    """
    if capacity < 1:
        raise ValueError("capacity must be positive")
    get_encoder = broadcast_encoder(
        documents.sparkSession, tokenizer_path or default_tokenizer_path()
    )
    rows_df = documents.select(
        *alias_columns(**row_key(id_column, text_column)),
        *alias_columns(
            id=column(id_column).cast("bigint"), text=to_valid_utf8(column(text_column))
        ),
    )
    (total_bytes,) = rows_df.agg(
        F.sum(octet_length("text").cast("bigint") + ROW_BYTES)
    ).first()
    num_groups = max(1, math.ceil((total_bytes or 0) / group_bytes))

    def pack(group: pa.Table) -> pa.Table:
        return _pack_group(group, get_encoder(), capacity, end_id, num_groups)

    return (
        _with_copy_numbers(rows_df)
        .withColumn("group", pmod(xxhash64("rank", "copy", lit(seed)), lit(num_groups)))
        .drop("mark")
        .groupBy("group")
        .applyInArrow(pack, f"id long, {_PIECE_SCHEMA}")
        .withColumnRenamed("id", id_column)
    )


def assemble_sequences(
    chunks: DataFrame, capacity: int = 4096, pad_id: int = 0
) -> DataFrame:
    """Concatenate packed chunks into one row per ``sequence_id``.

    Each row has the ``tokens`` and ``padding`` counts and the token ``ids``, including padding.
    A sequence is padded to ``capacity`` unless its length is already a power of two.
    """
    pad_hex = pad_id.to_bytes(4, "little").hex()
    return (
        chunks.groupBy("sequence_id")
        .agg(
            *alias_columns(
                tokens="sum(length)",
                parts="array_sort(collect_list(struct(offset, ids)))",
            )
        )
        .withColumn(
            "padding", expr(f"IF(bit_count(tokens) = 1, 0, {capacity} - tokens)")
        )
        .selectExpr(
            "sequence_id",
            "tokens",
            "padding",
            "concat(aggregate(parts.ids, X'', (so_far, part) -> concat(so_far, part)),"
            f" unhex(repeat('{pad_hex}', int(padding)))) AS ids",
        )
    )
