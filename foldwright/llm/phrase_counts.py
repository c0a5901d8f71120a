"""Exact counts of all frequent phrases, using recursive pair counting and re-ranking.

Frequent words are ranked by frequency, and the corpus is encoded as a stream of those ids. Adjacent
ids are counted as pairs in :mod:`~foldwright.llm.pair_tiles`. The frequent pairs are then ranked
and replace the words in the stream. Adjacent pairs overlap by one word, so a pair of pairs is a
trigram, and so on. A phrase is never more frequent than its sub-phrases, so pruning shrinks the
stream at every level without losing any frequent phrase.

Neither the vocabulary nor the phrases need to fit on one machine. Each text block stores its stream
as block-local codes and looks up their global ids with a join. Texts are read once and never
shuffled.
"""

import json
from collections.abc import Iterator
from functools import partial
from itertools import accumulate

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, from_json, lit

from foldwright.functions.expressions import alias_columns
from foldwright.llm.blocks import (
    SMALL_ROW_GROUPS,
    arrow_schema,
    iter_blocks,
    build_record_batch,
    packed,
    unpacked,
)
from foldwright.llm.pair_tiles import TileSizes, Tiling
from foldwright.llm.texts import dictionary_encode_words
from foldwright.operators.joins import lookup_join
from foldwright.runtime.workspace import ScratchTable, materialize, working_tables

# Phrases never span any of these characters.
PHRASE_DELIMITERS = b".,;:!?\n\x0b\x0c\r"

# Stream sentinel for a delimiter, or for an item too rare to be part of a frequent phrase.
_GAP = -1

_NORMALIZATION_TABLE = bytes.maketrans(
    PHRASE_DELIMITERS, b"." * len(PHRASE_DELIMITERS)
).lower()
_WORD_BLOCK_SCHEMA = (
    "block long, stream binary, code int, lang string, word string, count long"
)
_PAIR_BLOCK_SCHEMA = (
    "block long, stream binary, code int, stripe long, addresses binary, counts binary"
)


def _encode_words(
    batches: Iterator[pa.RecordBatch], block_bytes: int, schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    """For each block, yield one stream row and one row per distinct (language, word)."""
    for block_id, rows in iter_blocks(batches, "text", block_bytes):
        texts = rows["text"].to_numpy(zero_copy_only=False)
        normalized = [
            text.translate(_NORMALIZATION_TABLE).replace(b".", b" . ") + b" ."
            for text in texts
        ]
        vocab, word_indices, offsets = dictionary_encode_words(
            pa.array(normalized, pa.binary()).view(pa.string())
        )
        langs = rows["lang"].dictionary_encode()
        lang_indices = np.repeat(
            langs.indices.to_numpy().astype(np.int64), np.diff(offsets)
        )

        is_word = word_indices != vocab.index(".").as_py()
        codes, unique_keys = pd.factorize(
            (lang_indices * len(vocab) + word_indices)[is_word]
        )
        stream = np.full(len(word_indices), _GAP, np.int32)
        stream[is_word] = codes
        yield build_record_batch(schema, block=[block_id], stream=[stream.tobytes()])
        yield build_record_batch(
            schema,
            block=np.full(len(unique_keys), block_id),
            code=np.arange(len(unique_keys), dtype=np.int32),
            lang=langs.dictionary.take(unique_keys // len(vocab)),
            word=vocab.take(unique_keys % len(vocab)),
            count=np.bincount(codes),
        )


def _map_codes_to_ids(
    stream: pa.Table, codes: np.ndarray, ids: np.ndarray
) -> np.ndarray:
    """Map a block's stream from local codes to global ids. Unmapped codes become gaps."""
    local_codes = unpacked(stream["stream"], np.int32)[0]
    code_to_id = np.full(local_codes.max() + 2, _GAP)
    code_to_id[codes] = ids
    return code_to_id[local_codes]


def _map_word_ids(stream: pa.Table, answers: pa.Table) -> np.ndarray:
    return _map_codes_to_ids(
        stream, answers["code"].to_numpy(), answers["id"].to_numpy()
    )


def _map_pair_ids(stream: pa.Table, answers: pa.Table) -> np.ndarray:
    codes = unpacked(answers["codes"], np.int32)[0]
    ids = unpacked(answers["ids"], np.int64)[0]
    return _map_codes_to_ids(stream, codes, ids)


def _encode_pairs(
    block_id: int, ids: np.ndarray, tiling: Tiling, schema: pa.Schema
) -> pa.Table:
    """Encode adjacent ids as one pair stream row, plus a row per stripe starting at ``code``."""
    pair_starts = np.flatnonzero((ids[:-1] != _GAP) & (ids[1:] != _GAP))
    if not len(pair_starts):
        return schema.empty_table()
    stripes, addresses = tiling.locate(ids[pair_starts], ids[pair_starts + 1])
    order = np.lexsort((addresses, stripes))
    stripes = stripes[order]
    addresses = addresses[order]
    is_new_stripe = np.diff(stripes, prepend=-1) != 0
    is_new_pair = is_new_stripe | (np.diff(addresses, prepend=-1) != 0)
    first_indices = np.flatnonzero(is_new_pair)
    offsets = np.append(
        np.flatnonzero(is_new_stripe[first_indices]), len(first_indices)
    )

    # Collapse everything between two runs of pairs into a single gap.
    positions = np.arange(len(pair_starts)) + np.cumsum(
        np.diff(pair_starts, prepend=pair_starts[0]) > 1
    )
    stream = np.full(positions[-1] + 1, _GAP, np.int32)
    stream[positions[order]] = np.cumsum(is_new_pair) - 1
    stripe_batch = build_record_batch(
        schema,
        block=np.full(len(offsets) - 1, block_id),
        code=offsets[:-1].astype(np.int32),
        stripe=stripes[is_new_stripe],
        addresses=packed(addresses[first_indices], offsets),
        counts=packed(
            np.diff(first_indices, append=len(order)).astype(np.int32), offsets
        ),
    )
    stream_batch = build_record_batch(
        schema, block=[block_id], stream=[stream.tobytes()]
    )
    return pa.Table.from_batches([stream_batch, stripe_batch])


def _count_stripe(parts: pa.Table, tiling: Tiling, min_count: int) -> pa.Table:
    stripe = parts["stripe"][0].as_py()
    partial_counts = (
        unpacked(parts["addresses"], np.int64)[0],
        unpacked(parts["counts"], np.int32)[0],
    )
    addresses, counts = tiling.frequent(stripe, *partial_counts, min_count)
    columns = [
        np.full(len(counts), stripe),
        addresses,
        *tiling.pairs_at(stripe, addresses),
        counts,
    ]
    return pa.table(columns, ["stripe", "address", "left", "right", "count"])


def _lookup_stripe_ids(parts: pa.Table, ranked: pa.Table) -> pa.Table:
    """Return each block's code-to-id mapping for the frequent pairs in this stripe."""
    addresses, offsets = unpacked(parts["addresses"], np.int64)
    row_indices = pd.Index(ranked["address"].to_numpy()).get_indexer(addresses)
    matches = np.flatnonzero(row_indices >= 0)
    match_offsets = np.searchsorted(matches, offsets)
    codes = matches + np.repeat(
        parts["code"].to_numpy() - offsets[:-1], np.diff(match_offsets)
    )
    ids = ranked["id"].to_numpy()[row_indices[matches]]
    packed_columns = [
        packed(values, match_offsets) for values in (codes.astype(np.int32), ids)
    ]
    return pa.table([parts["block"], *packed_columns], ["block", "codes", "ids"])


def _rank_by_frequency(frequent: DataFrame, *tiebreakers: str) -> DataFrame:
    """Add ``id``, the zero-based rank by descending count: partition offset plus local index."""
    order = [desc("count"), *tiebreakers]
    partitioned = frequent.repartitionByRange(*order).sortWithinPartitions(*order)
    local_index = f"monotonically_increasing_id() & {2**33 - 1} AS id"
    partitioned = materialize(
        partitioned.selectExpr("*", "spark_partition_id() AS slice", local_index)
    )
    sizes = dict(partitioned.groupBy("slice").count().collect())
    offsets = accumulate(
        (sizes.get(partition, 0) for partition in range(max(sizes, default=0))),
        initial=0,
    )
    offset = from_json(lit(json.dumps(list(offsets))), "array<bigint>")[col("slice")]
    return partitioned.withColumn("id", offset + col("id")).drop("slice")


def _build_pair_blocks(
    blocks: DataFrame, answers: DataFrame, tiling: Tiling
) -> DataFrame:
    """Build the next level's blocks from this level's streams and code-to-id mappings."""
    map_ids = _map_word_ids if "id" in answers.columns else _map_pair_ids
    schema = arrow_schema(_PAIR_BLOCK_SCHEMA)

    def encode_block(stream: pa.Table, id_mapping: pa.Table) -> pa.Table:
        ids = map_ids(stream, id_mapping)
        return _encode_pairs(stream["block"][0].as_py(), ids, tiling, schema)

    streams = (
        blocks.where("stream IS NOT NULL").select("block", "stream").groupBy("block")
    )
    return streams.cogroup(answers.groupBy("block")).applyInArrow(
        encode_block, _PAIR_BLOCK_SCHEMA
    )


def _count_frequent_pairs(
    blocks: DataFrame, tiling: Tiling, min_count: int
) -> DataFrame:
    parts = blocks.where("stripe IS NOT NULL").select("stripe", "addresses", "counts")
    return parts.groupBy("stripe").applyInArrow(
        lambda group: _count_stripe(group, tiling, min_count),
        "stripe long, address long, left long, right long, count long",
    )


def _lookup_pair_ids(blocks: DataFrame, ranked: DataFrame) -> DataFrame:
    parts = blocks.where("stripe IS NOT NULL").select(
        "stripe", "block", "code", "addresses"
    )
    return (
        parts.groupBy("stripe")
        .cogroup(ranked.select("stripe", "address", "id").groupBy("stripe"))
        .applyInArrow(_lookup_stripe_ids, "block long, codes binary, ids binary")
    )


def count_phrases(
    texts: DataFrame, min_count: int, max_words: int, sizes: TileSizes = TileSizes()
) -> tuple[DataFrame, list[DataFrame]]:
    """Count frequent phrases in rows with a non-null ``lang`` and a non-null binary ``text``.

    Returns the total word count ``n`` per ``lang``, and one table of frequent phrases per phrase
    length, starting at one. Every table has ``id`` and ``count``. Single words also have ``lang``
    and ``word``. Longer phrases have ``left`` and ``right``: the ids, in the previous table, of the
    phrase without its last word and without its first word, respectively.
    """
    schema = arrow_schema(_WORD_BLOCK_SCHEMA)
    encode = partial(_encode_words, block_bytes=sizes.block_bytes, schema=schema)
    with working_tables(texts.sparkSession) as store:
        blocks = ScratchTable(
            texts.mapInArrow(encode, _WORD_BLOCK_SCHEMA), **SMALL_ROW_GROUPS
        )
        words = blocks.frame.where("word IS NOT NULL").drop("stream")
        word_counts = store(
            words.groupBy("lang", "word").agg(*alias_columns(count="sum(count)"))
        )
        totals = materialize(
            word_counts.groupBy("lang").agg(*alias_columns(n="sum(count)"))
        )
        levels = [
            _rank_by_frequency(
                word_counts.where(col("count") >= min_count), "lang", "word"
            )
        ]

        frequent_words = lookup_join(
            words.drop("count"), levels[0].drop("count"), ["lang", "word"], "inner"
        )
        id_mapping = frequent_words.select("block", "code", "id")
        while len(levels) < max_words:
            tiling, prev_blocks = Tiling.of(levels[-1], sizes), blocks
            blocks = ScratchTable(
                _build_pair_blocks(prev_blocks.frame, store(id_mapping), tiling),
                **SMALL_ROW_GROUPS,
            )
            prev_blocks.drop()
            frequent_pairs = store(
                _count_frequent_pairs(blocks.frame, tiling, min_count)
            )
            levels.append(_rank_by_frequency(frequent_pairs, "left", "right"))
            id_mapping = _lookup_pair_ids(blocks.frame, levels[-1])
        blocks.drop()
    return totals, levels
