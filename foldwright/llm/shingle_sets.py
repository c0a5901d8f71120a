"""Word shingle sets and their prefixes under several global shingle orderings.

The first ordering puts rare shingles first, which requires the document frequency of every shingle
in the corpus. One row per shingle would be many times the corpus size, so shingles are shuffled
as packed arrays:

1. Each *block* of texts sorts its distinct shingle hashes and partitions them into hash ranges.
2. Each range sums the counts from all blocks and emits a one-byte frequency *level* per shingle.
   Even a shingle found in every document is sent only once per block, so ranges are not skewed.
3. Each block maps the levels back to its documents.

For counting, a shingle is identified by its hash range plus 32 more bits. A collision inflates its
frequency equally for all documents, so the ordering remains globally consistent.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import octet_length
from xxhash import xxh3_64_intdigest, xxh3_128_digest

from foldwright.functions.expressions import alias_columns
from foldwright.llm.blocks import (
    ROW_BITS,
    SMALL_ROW_GROUPS,
    arrow_schema,
    iter_blocks,
    build_record_batch,
    packed,
    unpacked,
)
from foldwright.llm.rows import ROW_KEY_COLUMNS, join_rows_by_key
from foldwright.llm.texts import dictionary_encode_words, splitmix64, iter_row_slices
from foldwright.runtime.workspace import materialize, working_tables

BLOCK_BYTES = 4 * 2**20

# Bytes of text per hash range. The shingle count is at most half of this, and typically a sixth.
RANGE_BYTES = 12 * 2**20

# The 64-bit columns that store a set's parity sketch, in which each shingle flips one bit. The
# Hamming distance of two sketches is a lower bound on the size of the sets' symmetric difference.
SKETCH_COLUMNS = ("sketch0", "sketch1", "sketch2", "sketch3")

_SHINGLE_INDEX_SCHEMA = (
    "block long, hash_range long, codes binary, holders binary, owners binary,"
    " node long, id long, rank long, mark long, size long, digest binary"
)
_PREFIX_POSITION_SCHEMA = "node long, id long, rank long, mark long, digest binary, skipped long, places binary"
_SET_SCHEMA = (
    "node long, size long, skipped long, rarest array<long>, prefixes array<array<long>>,"
    f" shingles array<long>, {' long, '.join(SKETCH_COLUMNS)} long"
)


class ShingleSets(NamedTuple):
    """The shingle sets of a corpus. Identical sets share a ``digest`` and at most one ``node``.

    Attributes:
        members: each row's ``id``, set ``size`` and ``digest``.
        classes: the ``node`` and minimum id (``least``) of each distinct set that may have an
            exact or near duplicate.
        sets: each node's ``size``, ``shingles`` and sketch, its ``prefixes`` under the random
            orderings, and its prefix under the frequency ordering (``rarest``), excluding the
            ``skipped`` leading shingles that occur in no other document.
    """

    members: DataFrame
    classes: DataFrame
    sets: DataFrame


@dataclass(frozen=True)
class Similarity:
    """Settings for Jaccard similarity and for prefix filtering of candidate pairs.

    Attributes:
        shingle_words: number of words per shingle. A shorter text forms a single shingle.
        percent: minimum Jaccard similarity for two sets to match, as a percentage.
        orders: number of global shingle orderings under which a pair's prefixes must overlap.
            The first is by frequency and the rest are random.
    """

    shingle_words: int = 5
    percent: int = 80
    orders: int = 3

    def __post_init__(self):
        if self.shingle_words < 1 or self.orders < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "shingle_words and orders must be positive, percent from 1 to 100"
            )

    def prefix_length(self, size: int | np.ndarray) -> int | np.ndarray:
        """Return the prefix length that ensures overlap with every similar set in any ordering."""
        return size * (100 - self.percent) // 100 + 1


def shingle_hashes(
    texts: pa.Array, shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct 64-bit shingle hashes and the count per text."""
    words, codes, offsets = dictionary_encode_words(pc.ascii_lower(texts))
    word_bytes = words.view(pa.binary()).to_numpy(zero_copy_only=False)
    hashes = np.fromiter(map(xxh3_64_intdigest, word_bytes), np.uint64, len(words))[
        codes
    ]

    # Zero-pad each text so that one shorter than the shingle width still yields a shingle.
    lengths = np.diff(offsets)
    pad_width = shingle_words - 1
    padded = np.insert(hashes, np.repeat(offsets[1:], pad_width), 0)
    shingles = np.zeros(len(padded) - pad_width, np.uint64)
    for step in range(shingle_words):
        shingles = splitmix64(shingles ^ padded[step : step + len(shingles)])

    starts = offsets[:-1] + pad_width * np.arange(len(texts))
    ends = starts + np.maximum(lengths - pad_width, lengths > 0)
    sets = [
        _sorted_unique(shingles[start:end])
        for start, end in zip(starts.tolist(), ends.tolist())
    ]
    return np.concatenate(sets), np.array(
        [len(shingle_set) for shingle_set in sets], np.int64
    )


def _first_occurrence_mask(sorted_values: np.ndarray) -> np.ndarray:
    is_first = np.ones(len(sorted_values), bool)
    np.not_equal(sorted_values[1:], sorted_values[:-1], out=is_first[1:])
    return is_first


def _sorted_unique(values: np.ndarray) -> np.ndarray:
    sorted_values = np.sort(values)
    return sorted_values[_first_occurrence_mask(sorted_values)]


def _index_shingles(
    batches: Iterator[pa.RecordBatch],
    shingle_words: int,
    ranges: int,
    schema: pa.Schema,
) -> Iterator[pa.RecordBatch]:
    """For each block, emit one row per document and one row per non-empty hash range."""
    for block, rows in iter_blocks(batches, "text", BLOCK_BYTES):
        shingles, sizes = shingle_hashes(rows["text"], shingle_words)
        sets = np.split(shingles, np.cumsum(sizes)[:-1])
        yield build_record_batch(
            schema,
            block=np.full(len(rows), block),
            node=(block << ROW_BITS) + np.arange(len(rows)),
            **{name: rows[name] for name in ("id", *ROW_KEY_COLUMNS)},
            size=sizes,
            digest=[xxh3_128_digest(shingle_set) for shingle_set in sets],
        )

        order = np.argsort(shingles)
        run_starts = np.flatnonzero(_first_occurrence_mask(shingles[order]))
        distinct = shingles[order[run_starts]]
        run_offsets = np.append(run_starts, len(order))
        hash_range = ((distinct >> 32) * np.uint64(ranges) >> 32).astype(np.int64)
        range_offsets = np.append(
            np.flatnonzero(_first_occurrence_mask(hash_range)), len(distinct)
        )
        doc_indices = np.repeat(np.arange(len(rows), dtype=np.uint16), sizes)
        yield build_record_batch(
            schema,
            block=np.full(len(range_offsets) - 1, block),
            hash_range=hash_range[range_offsets[:-1]],
            codes=packed(distinct.astype(np.uint32), range_offsets),
            holders=packed(np.diff(run_offsets).astype(np.uint16), range_offsets),
            owners=packed(doc_indices[order], run_offsets[range_offsets]),
        )


def _compute_frequency_levels(parts: pa.Table) -> pa.Table:
    """Quantize the document frequencies in one hash range to ``ceil(4 * log2(frequency))``."""
    codes, offsets = unpacked(parts["codes"], np.uint32)
    _, shingle_indices = np.unique(codes, return_inverse=True)
    frequencies = np.bincount(shingle_indices, unpacked(parts["holders"], np.uint16)[0])
    levels = np.ceil(4 * np.log2(frequencies)).astype(np.uint8)[shingle_indices]
    return parts.select(["block", "hash_range"]).append_column(
        "levels", packed(levels, offsets)
    )


def _find_prefix_positions(
    block: pa.Table, range_levels: pa.Table, similarity: Similarity
) -> pa.Table:
    """Find the positions of the frequency-ordered prefix within each set of one block.

    Shingles unique to one document cannot produce candidates and are counted as ``skipped``.
    Most documents have only such shingles in their prefix and produce no output row.
    """
    members = block.filter(pc.field("node").is_valid()).sort_by("node")
    parts = block.filter(pc.field("node").is_null()).sort_by("hash_range")
    range_levels = range_levels.sort_by("hash_range")
    doc_indices, doc_counts = (
        unpacked(parts[name], np.uint16)[0] for name in ("owners", "holders")
    )
    levels = np.repeat(unpacked(range_levels["levels"], np.uint8)[0], doc_counts)
    sizes = np.bincount(doc_indices)
    skipped = np.bincount(doc_indices[levels == 0], minlength=len(sizes))
    prefix_lengths = np.minimum(similarity.prefix_length(sizes), sizes)

    is_candidate = skipped < prefix_lengths
    shingle_mask = is_candidate[doc_indices]
    rows = np.flatnonzero(is_candidate)
    levels_by_row = levels[shingle_mask][
        np.argsort(doc_indices[shingle_mask], kind="stable")
    ]
    positions = [
        np.argsort(row_levels, kind="stable")[skipped[row] : prefix_lengths[row]]
        .astype(np.int32)
        .tobytes()
        for row, row_levels in zip(
            rows, np.split(levels_by_row, np.cumsum(sizes[rows]))
        )
    ]
    candidates = members.select(["node", "id", *ROW_KEY_COLUMNS, "digest"]).take(rows)
    candidates = candidates.append_column("skipped", pa.array(skipped[rows]))
    return candidates.append_column("places", pa.array(positions, pa.binary()))


def _compute_parity_sketch(shingles: np.ndarray) -> np.ndarray:
    num_bits = 64 * len(SKETCH_COLUMNS)
    return np.packbits(
        np.bincount(shingles & (num_bits - 1), minlength=num_bits) & 1
    ).view(np.int64)


def _build_set_batches(
    batches: Iterator[pa.RecordBatch], similarity: Similarity, schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    salts = splitmix64(np.arange(1, similarity.orders, dtype=np.uint64))

    def get_random_prefixes(shingles: np.ndarray) -> list[np.ndarray]:
        length = similarity.prefix_length(len(shingles))
        unsigned = shingles.view(np.uint64)
        orderings = (
            np.argpartition(splitmix64(unsigned ^ salt), length - 1) for salt in salts
        )
        return [shingles[indices[:length]] for indices in orderings]

    for batch in batches:
        for rows in map(batch.__getitem__, iter_row_slices(batch["text"])):
            shingles, sizes = shingle_hashes(rows["text"], similarity.shingle_words)
            sets = np.split(shingles.view(np.int64), np.cumsum(sizes)[:-1])
            positions = [
                np.frombuffer(buffer, np.int32) for buffer in rows["places"].to_pylist()
            ]
            yield build_record_batch(
                schema,
                node=rows["node"],
                size=sizes,
                skipped=rows["skipped"],
                rarest=[
                    shingle_set[indices]
                    for shingle_set, indices in zip(sets, positions)
                ],
                prefixes=list(map(get_random_prefixes, sets)),
                shingles=sets,
                **dict(
                    zip(
                        SKETCH_COLUMNS,
                        np.column_stack(list(map(_compute_parity_sketch, sets))),
                    )
                ),
            )


def build_shingle_sets(texts: DataFrame, similarity: Similarity) -> ShingleSets:
    """Build shingle sets from rows with an ``id``, a row key and a non-null ``text``."""
    (total_bytes,) = texts.agg(F.sum(octet_length("text"))).first()
    build_index = partial(
        _index_shingles,
        shingle_words=similarity.shingle_words,
        ranges=max(1, math.ceil((total_bytes or 0) / RANGE_BYTES)),
        schema=arrow_schema(_SHINGLE_INDEX_SCHEMA),
    )
    with working_tables(texts.sparkSession) as store:
        shingle_index = store(
            texts.mapInArrow(build_index, _SHINGLE_INDEX_SCHEMA), **SMALL_ROW_GROUPS
        )
        members = materialize(
            shingle_index.filter("node IS NOT NULL").select("id", "size", "digest")
        )
        levels = store(
            shingle_index.filter("node IS NULL")
            .select("block", "hash_range", "codes", "holders")
            .groupBy("hash_range")
            .applyInArrow(
                _compute_frequency_levels, "block long, hash_range long, levels binary"
            )
        )
        classes = materialize(
            shingle_index.drop("codes")
            .groupBy("block")
            .cogroup(levels.groupBy("block"))
            .applyInArrow(
                lambda block, range_levels: _find_prefix_positions(
                    block, range_levels, similarity
                ),
                _PREFIX_POSITION_SCHEMA,
            )
            .groupBy("digest")
            .agg(
                *alias_columns(
                    least="min(id)",
                    first="min(struct(node, rank, mark, skipped, places))",
                )
            )
            .select("digest", "least", "first.*")
        )

    # Materialize only the few remaining candidate sets, by reading their texts a second time.
    candidate_texts = join_rows_by_key(classes, texts.drop("id"))
    with working_tables(texts.sparkSession):
        build_sets = partial(
            _build_set_batches, similarity=similarity, schema=arrow_schema(_SET_SCHEMA)
        )
        return ShingleSets(
            members,
            classes,
            materialize(candidate_texts.mapInArrow(build_sets, _SET_SCHEMA)),
        )
