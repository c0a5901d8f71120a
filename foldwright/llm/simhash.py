"""Near-duplicate detection using exact, tiled comparison of SimHash fingerprints.

A tile holds a bounded number of distinct fingerprints with the same population count. Two tiles
are compared all-pairs using NumPy's XOR and bit count. Fingerprints whose population counts differ
by more than the Hamming radius cannot match, so those tile pairs are never generated.

That filter alone still leaves a third of all pairs. To keep the work proportional to corpus size,
tiles are built within shards: the 64 bits are split into ``radius + 1`` bands, and each band's
value is hashed to a shard. Matching fingerprints agree on at least one whole band, so no match is
lost. A skewed shard simply has more tiles, and their pairs are distributed across the cluster.
"""

import math
from collections.abc import Iterator
from functools import partial
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    col,
    collect_list,
    expr,
    lit,
    pmod,
    posexplode,
    shiftleft,
    shiftrightunsigned,
    struct,
    xxhash64,
)
from xxhash import xxh64_intdigest

from foldwright.functions.expressions import alias_columns
from foldwright.llm.components import connected_components
from foldwright.llm.rows import ROW_KEY_COLUMNS, wrap_rows, column, row_key, unwrap_rows
from foldwright.llm.texts import batched_udf, to_utf8_bytes
from foldwright.operators.joins import lookup_join
from foldwright.runtime.workspace import materialize, working_tables

BITS = 64
HASH_SEED = 42
TILE_ROWS = 512
SHARD_ROWS = 16_384

_CELL_COLUMNS = ("band", "shard", "ones")


def _compute_fingerprint(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    if not words:
        return 0
    width = min(shingle_words, len(words))
    shingles = map(b" ".join, zip(*(words[offset:] for offset in range(width))))
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(HASH_SEED)), "<u8")
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8))
        .reshape(-1, BITS)
        .sum(axis=0, dtype=np.int32)
    )
    return int(np.packbits(bit_counts > len(hashes) // 2).view("<i8")[0])


def simhash(text: Column, shingle_words: int = 3) -> Column:
    """Return the signed 64-bit SimHash: the bits set in more than half of the shingle hashes.

    ASCII letters are lowercased. Each shingle's words are joined by a single space and hashed with
    XXH64, and repeated shingles count every time. A text with fewer than ``shingle_words`` words
    forms one shingle; a null text or one with no words yields 0.
    """
    return batched_udf(
        partial(_compute_fingerprint, shingle_words=shingle_words), "bigint"
    )(to_utf8_bytes(text))


def _build_spanning_forest(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Reduce an edge list to a spanning forest with the same connected components."""
    nodes, endpoints = np.unique(np.concatenate([left, right]), return_inverse=True)
    neighbors = np.roll(endpoints, len(left))
    root = np.arange(len(nodes))
    while (root[endpoints] != root[neighbors]).any():
        np.minimum.at(root, endpoints, root[neighbors])
        root = root[root]
    is_child = root != np.arange(len(nodes))
    return nodes[root[is_child]], nodes[is_child]


def _compare_tiles(
    batches: Iterator[pa.RecordBatch], radius: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for pair in zip(batch["tile"], batch["other_tile"]):
            tile, other_tile = (side.values.to_numpy() for side in pair)
            distances = np.bitwise_count((tile[:, None] ^ other_tile).view(np.uint64))
            rows, columns = np.divmod(
                np.flatnonzero(distances <= radius), len(other_tile)
            )
            left, right = _build_spanning_forest(tile[rows], other_tile[columns])
            if len(left):
                yield pa.record_batch({"left": left, "right": right})


def _assign_cells(fingerprints: DataFrame, radius: int, num_shards: int) -> DataFrame:
    """Explode each fingerprint into one row per band, with its shard and population count."""
    band_offsets = [BITS * band // (radius + 1) for band in range(radius + 2)]
    bands = [
        shiftrightunsigned(shiftleft("fingerprint", low), BITS - (high - low))
        for low, high in zip(band_offsets, band_offsets[1:])
    ]
    shard_ids = array(*(pmod(xxhash64(band), lit(num_shards)) for band in bands))
    return fingerprints.select(
        "fingerprint",
        bit_count("fingerprint").alias("ones"),
        posexplode(shard_ids).alias("band", "shard"),
    )


def _generate_tile_pairs(tiles: DataFrame, radius: int) -> DataFrame:
    """Return the unique tile pairs in each shard whose population counts are within the radius.

    Tile keys are paired before their contents are joined in, so that a skewed shard is fetched
    and compared by as many tasks as it has tiles.
    """
    other_tiles = tiles.withColumnsRenamed(
        {name: f"other_{name}" for name in ("ones", "part", "tile")}
    )
    join_keys = ["band", "shard", "other_ones"]
    key_pairs = (
        tiles.drop("tile")
        .withColumn("other_ones", expr(f"explode(sequence(ones, ones + {radius}))"))
        .join(other_tiles.drop("other_tile"), join_keys)
        .filter("ones < other_ones OR part <= other_part")
    )
    return key_pairs.join(tiles, [*_CELL_COLUMNS, "part"]).join(
        other_tiles, [*join_keys, "other_part"]
    )


def fingerprint_components(
    fingerprints: DataFrame,
    radius: int,
    tile_rows: int = TILE_ROWS,
    shard_rows: int = SHARD_ROWS,
) -> DataFrame:
    """Assign a connected component ``label`` to each ``fingerprint`` that has a near duplicate.

    Input fingerprints must be distinct. Two share a label if they are connected by a path whose
    edges each have a Hamming distance of at most ``radius``. ``tile_rows`` and ``shard_rows``
    control how the work is partitioned and never change the components.
    """
    if not 0 <= radius < BITS:
        raise ValueError(f"the radius must be from 0 to {BITS - 1} bits")
    cells = _assign_cells(
        fingerprints, radius, max(1, math.ceil(fingerprints.count() / shard_rows))
    )
    with working_tables(fingerprints.sparkSession) as store:
        oversized_cells = store(
            cells.groupBy(*_CELL_COLUMNS)
            .agg(*alias_columns(parts=f"ceil(count(*) / {tile_rows})"))
            .filter("parts > 1")
        )
        tiles = store(
            lookup_join(cells, oversized_cells, _CELL_COLUMNS)
            .groupBy(
                *_CELL_COLUMNS,
                *alias_columns(part="pmod(hash(fingerprint), coalesce(parts, 1))"),
            )
            .agg(collect_list("fingerprint").alias("tile"))
        )
        edges = (
            _generate_tile_pairs(tiles, radius)
            .select("tile", "other_tile")
            .mapInArrow(partial(_compare_tiles, radius=radius), "left long, right long")
        )
        return connected_components(edges).toDF("fingerprint", "label")


def _group_by_fingerprint(
    documents: DataFrame,
    id_column: str,
    text_column: str,
    shingle_words: int,
    radius: int,
) -> tuple[DataFrame, DataFrame]:
    """Return each row's id and fingerprint, and the ``first`` row of each fingerprint's group."""
    with working_tables(documents.sparkSession) as store:
        fingerprint = simhash(column(text_column), shingle_words)
        key = row_key(id_column, text_column)
        rows = materialize(
            documents.select(
                *alias_columns(**key, id=column(id_column), fingerprint=fingerprint)
            )
        )
        distinct = store(
            rows.groupBy("fingerprint").agg(
                F.min(struct(*ROW_KEY_COLUMNS, "id")).alias("first")
            )
        )
        labels = fingerprint_components(distinct.select("fingerprint"), radius)
        labelled = store(distinct.join(labels, "fingerprint", "left"))
        singletons = labelled.filter("label IS NULL")
        connected = labelled.filter("label IS NOT NULL")
        representatives = store(
            connected.groupBy("label").agg(F.min("first").alias("first"))
        )
        with_representative = lookup_join(
            connected.drop("first"), representatives, ["label"], "inner"
        )
        return rows, materialize(
            singletons.unionByName(with_representative).drop("label")
        )


def near_duplicate_groups(
    documents: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    *,
    shingle_words: int = 3,
    radius: int = 2,
) -> DataFrame:
    """Return each row's id, ``fingerprint`` and ``component_id``, the minimum id in its component.

    Fingerprints are connected if they differ in at most ``radius`` bits. Null and empty texts have
    fingerprint 0 and are matched like any other; texts are never truncated. Duplicate rows are
    preserved. Rows with a null id are matched too, but ``component_id`` is null only if every id in
    the component is null. Other columns are ignored, and empty input produces empty output.
    """
    rows, groups = _group_by_fingerprint(
        documents, id_column, text_column, shingle_words, radius
    )
    return lookup_join(rows, groups, ["fingerprint"], "inner").select(
        col("id").alias(id_column), "fingerprint", col("first.id").alias("component_id")
    )


def drop_near_duplicates(
    documents: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    *,
    shingle_words: int = 3,
    radius: int = 2,
) -> DataFrame:
    """Keep exactly one row, with all its columns, per group of :func:`near_duplicate_groups`.

    The row with the smallest id is kept, with nulls ordered last. Ties are broken by the text
    hash, and arbitrarily among rows with the same id and text.
    """
    _, groups = _group_by_fingerprint(
        documents, id_column, text_column, shingle_words, radius
    )
    representatives = groups.select("first.rank", "first.mark").distinct()
    rows = wrap_rows(documents, **row_key(id_column, text_column)).dropDuplicates(
        list(ROW_KEY_COLUMNS)
    )
    return unwrap_rows(rows.join(representatives, list(ROW_KEY_COLUMNS)))
