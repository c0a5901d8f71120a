"""Passage-level deduplication using content-defined chunking.

1. Split each text at local minima of a gear rolling hash. A boundary depends only on the few words
   around it, so a passage produces the same chunks wherever it appears.
2. Group chunks by digest. Nearly all are unique, so the text around them needs no further checks.
3. Run an exact check, since passages rarely align with chunk boundaries. Each sliding window of
   ``min_words`` words is assigned to the first chunk fully determined by the window's content, so
   it maps to the same chunk in any text. If a duplicate chunk's whole *span* of windows matches an
   earlier span, all of those windows are duplicates. Individual windows are compared only where
   spans differ, at the ends of passages.

A window with no such chunk, as in a short phrase repeated many times, acts as its own chunk. The
result therefore matches an exhaustive window search with about one ninth of the rows. Only digests
and positions are grouped, and a passage shared by millions of documents is partially aggregated
before the shuffle.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    ifnull,
    isnotnull,
    lit,
    struct,
    when,
)
from xxhash import xxh3_64_intdigest

from foldwright.functions.expressions import alias_columns
from foldwright.llm.rows import (
    ROW_KEY_COLUMNS,
    wrap_rows,
    column,
    row_key,
    unwrap_rows,
    join_rows_by_key,
)
from foldwright.llm.texts import (
    batched_udf,
    number_lists,
    ranks_within_groups,
    splitmix64,
    iter_row_slices,
    to_utf8_bytes,
)
from foldwright.operators.joins import lookup_join
from foldwright.runtime.workspace import materialize, working_tables

# One random number per byte value. A 16-bit hash depends only on the last 16 bytes.
GEAR_TABLE = splitmix64(np.arange(256, dtype=np.uint64)).astype(np.uint16)

# Number of words that, with separators, cover those 16 bytes even if each is a single letter.
_HASHED_WORDS = 9

# A span is a run of ``windows`` consecutive windows, beginning at word ``start``, that are assigned
# to the chunk ``digest``. The ``span`` column is the digest of the text they cover.
_SPAN_SCHEMA = "rank long, mark long, start int, windows int, digest long, span long"

Spans = tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]


def gear_hashes(data: np.ndarray) -> np.ndarray:
    """Compute the rolling hash ``h = (h << 1) + GEAR_TABLE[byte]`` per byte, in four doubling steps."""
    hashes = GEAR_TABLE.take(data)
    for shift in (1, 2, 4, 8):
        hashes[shift:] += hashes[:-shift] << shift
    return hashes


class _TokenizedText:
    """Text split into words, with whitespace normalized to single spaces."""

    def __init__(self, text: bytes):
        self._flat = b" ".join([*text.split(), b""])
        self._bytes = np.frombuffer(self._flat, np.uint8)
        self._edges = np.concatenate(([0], np.flatnonzero(self._bytes == ord(" ")) + 1))
        self.count = len(self._edges) - 1

    def cuts(self, horizon: int) -> np.ndarray:
        hashes = gear_hashes(self._bytes)[self._edges[1:-1] - 1]
        is_local_min = np.ones(len(hashes), bool)
        for distance in range(1, horizon + 1):
            is_decreasing = hashes[distance:] < hashes[:-distance]
            is_local_min[distance:] &= is_decreasing
            is_local_min[:-distance] &= ~is_decreasing
        return np.flatnonzero(is_local_min) + 1

    def digests(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        normalized = self._flat
        byte_ranges = zip(self._edges[starts].tolist(), self._edges[ends].tolist())
        hashes = [
            xxh3_64_intdigest(normalized[start:end]) for start, end in byte_ranges
        ]
        return np.array(hashes, np.uint64).view(np.int64)


def chunk_text(text: bytes, horizon: int = 4) -> tuple[np.ndarray, np.ndarray]:
    """Return a text's chunk boundaries as word offsets, and each chunk's 64-bit digest.

    The text is split between two words where the gear hash is the minimum within ``horizon`` word
    boundaries on either side. Interior chunks are longer than ``horizon`` words and average
    ``2 * horizon + 1``. Whitespace differences are ignored.
    """
    words = _TokenizedText(text)
    boundaries = np.unique([0, *words.cuts(horizon), words.count])
    return boundaries, words.digests(boundaries[:-1], boundaries[1:])


def chunk_spans(text: bytes, min_words: int, horizon: int) -> Spans:
    """Return ``start``, ``windows``, ``digest`` and ``span`` for each chunk with assigned windows."""
    words = _TokenizedText(text)
    # Append two sentinel boundaries, beyond every window, to represent "no chunk".
    boundaries = np.append(
        words.cuts(horizon), [words.count + horizon + _HASHED_WORDS] * 2
    )
    windows = np.arange(words.count - min_words + 1)
    chunk_ids = np.searchsorted(boundaries, windows + horizon + _HASHED_WORDS)
    has_chunk = boundaries[chunk_ids + 1] + horizon < windows + min_words
    chunk_ids[~has_chunk] = -1

    starts = np.flatnonzero(~has_chunk | (np.diff(chunk_ids, prepend=-1) != 0))
    ends = np.append(starts[1:], len(windows))[: len(starts)]
    chunk_ids = chunk_ids[starts]
    # For a window acting as its own chunk, skip the first word so the chunk and span digests differ.
    chunk_starts = np.where(chunk_ids < 0, starts + 1, boundaries[chunk_ids])
    chunk_ends = np.where(chunk_ids < 0, starts + min_words, boundaries[chunk_ids + 1])
    span_digests = words.digests(starts, ends + min_words - 1)
    return starts, ends - starts, words.digests(chunk_starts, chunk_ends), span_digests


def _expand_to_windows(text: bytes, *spans: list[int], min_words: int) -> Spans:
    starts, windows, digests = map(np.array, spans)
    starts = np.repeat(starts, windows) + ranks_within_groups(windows)
    window_digests = _TokenizedText(text).digests(starts, starts + min_words)
    return starts, np.ones_like(starts), np.repeat(digests, windows), window_digests


def _explode_spans(
    batches: Iterator[pa.RecordBatch], spans_of: Callable[..., Spans]
) -> Iterator[pa.RecordBatch]:
    """Explode each row (key, text ``data`` and any extra numeric arrays) into one row per span."""
    for batch in batches:
        for batch_slice in map(batch.__getitem__, iter_row_slices(batch["data"])):
            extra_args = map(
                number_lists,
                batch_slice.drop_columns([*ROW_KEY_COLUMNS, "data"]).columns,
            )
            spans_per_row = map(spans_of, batch_slice["data"].to_pylist(), *extra_args)
            starts, windows, digests, span_digests = zip(*spans_per_row)
            row_indices = np.repeat(
                np.arange(len(batch_slice)), [len(row_starts) for row_starts in starts]
            )
            yield pa.record_batch(
                {
                    **{
                        name: batch_slice[name].take(row_indices)
                        for name in ROW_KEY_COLUMNS
                    },
                    "start": np.concatenate(starts, dtype=np.int32),
                    "windows": np.concatenate(windows, dtype=np.int32),
                    "digest": np.concatenate(digests),
                    "span": np.concatenate(span_digests),
                }
            )


def _find_duplicate_windows(
    texts_df: DataFrame, min_words: int, horizon: int, order_columns: Sequence[str]
) -> DataFrame:
    """Return the ``starts`` and lengths (``windows``) of duplicate window runs per affected key."""
    with working_tables(texts_df.sparkSession) as store:

        def extract_spans(span_fn: Callable[..., Spans], df: DataFrame) -> DataFrame:
            spans_of = partial(span_fn, min_words=min_words)
            return store(
                df.mapInArrow(partial(_explode_spans, spans_of=spans_of), _SPAN_SCHEMA)
            )

        def flag_duplicates(spans: DataFrame) -> DataFrame:
            aggregations = alias_columns(
                first=F.min(struct(*order_columns)), occurrences="count(*)"
            )
            first_seen_df = (
                spans.groupBy("digest", "span")
                .agg(*aggregations)
                .filter("occurrences > 1")
            )
            joined_df = lookup_join(
                spans, store(first_seen_df.drop("occurrences")), ["digest", "span"]
            )
            is_later = ifnull(struct(*order_columns) > col("first"), lit(False))
            return joined_df.withColumn("is_later", is_later).drop("first", "span")

        chunks_df = extract_spans(partial(chunk_spans, horizon=horizon), texts_df)
        duplicate_digests_df = store(
            chunks_df.groupBy("digest")
            .agg(
                *alias_columns(occurrences="count(*)", differs="min(span) < max(span)")
            )
            .filter("occurrences > 1")
            .drop("occurrences")
        )
        spans_df = store(
            flag_duplicates(
                store(lookup_join(chunks_df, duplicate_digests_df, ["digest"], "inner"))
            )
        )

        candidates_df = store(
            spans_df.filter("differs AND NOT is_later")
            .groupBy(*ROW_KEY_COLUMNS)
            .agg(*alias_columns(own="collect_set(struct(start, windows, digest))"))
            .select(*ROW_KEY_COLUMNS, "own.start", "own.windows", "own.digest")
        )
        windows_df = flag_duplicates(
            extract_spans(_expand_to_windows, join_rows_by_key(candidates_df, texts_df))
        )

        duplicates_df = (
            spans_df.drop("differs").unionByName(windows_df).filter("is_later")
        )
        runs_df = duplicates_df.groupBy(*ROW_KEY_COLUMNS).agg(
            *alias_columns(runs="collect_set(struct(start, windows))")
        )
        return materialize(
            runs_df.select(
                *ROW_KEY_COLUMNS,
                *alias_columns(starts="runs.start", windows="runs.windows"),
            )
        )


def _find_true_runs(mask: np.ndarray) -> Iterable[tuple[int, int]]:
    """Return the start and exclusive end of each run of consecutive true values."""
    edges = np.flatnonzero(np.diff(mask, prepend=False, append=False)).tolist()
    return zip(edges[::2], edges[1::2])


def _remove_passages(text: bytes, passages: list[tuple[int, int]]) -> bytes:
    """Remove each word range and one adjacent whitespace run, chosen to preserve line breaks."""
    data = np.frombuffer(text, np.uint8)
    starts, ends = zip(*_find_true_runs((data != 32) & ((data < 9) | (data > 13))))
    segments, offset = [], 0
    for start, end in passages:
        prev_word_end = ends[start - 1] if start else 0
        next_word_start = starts[end] if end < len(starts) else len(text)
        if start and (
            end == len(starts) or b"\n" in text[ends[end - 1] : next_word_start]
        ):
            remove_start = prev_word_end
            remove_end = ends[end - 1]
        else:
            remove_start = starts[start]
            remove_end = next_word_start
        segments.append(text[offset:remove_start])
        offset = remove_end
    return b"".join([*segments, text[offset:]])


def _remove_duplicate_spans(
    text: bytes | None,
    starts: list[int] | None,
    windows: list[int] | None,
    min_words: int,
):
    if starts is None:
        return None
    ends = np.add(starts, windows) + min_words - 1
    coverage = np.cumsum(
        np.bincount(starts, minlength=ends.max() + 1) - np.bincount(ends)
    )
    passages = list(_find_true_runs(coverage > 0))
    return {
        "data": _remove_passages(text, passages),
        "spans": [{"start": start, "words": end - start} for start, end in passages],
    }


def remove_repeated_passages(
    documents: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    *,
    min_words: int = 50,
    horizon: int = 4,
    within_documents: bool = False,
) -> DataFrame:
    """Remove every window of ``min_words`` words found in an earlier document, keeping all rows.

    Adds ``removed_spans`` (each passage's ``start`` word offset in the original text and length in
    ``words``) and ``removed_words``. Documents are ordered by ascending id, nulls last, with ties
    broken by text hash. Rows with the same id and text count as one document: they produce the same
    output and are not deduplicated against each other. Null, empty and duplicate-free texts are
    returned unchanged; a fully duplicated text becomes empty. Texts are processed in full
    regardless of length, and empty input produces empty output.

    Args:
        horizon: see :func:`chunk_text`. Does not affect the result. The job is cheapest when
            ``min_words`` is about 12 times this value, so nearly every window contains a chunk.
        within_documents: also remove passages repeated within the same document.
    """
    if min_words < 1 or horizon < 1:
        raise ValueError("min_words and horizon must be positive")
    key_columns = row_key(id_column, text_column)
    texts_df = documents.select(
        *alias_columns(**key_columns, data=to_utf8_bytes(column(text_column)))
    )
    order_columns = [*ROW_KEY_COLUMNS, "start"] if within_documents else ROW_KEY_COLUMNS
    duplicates_df = _find_duplicate_windows(texts_df, min_words, horizon, order_columns)

    remove_spans_udf = batched_udf(
        partial(_remove_duplicate_spans, min_words=min_words),
        "data binary, spans array<struct<start:int, words:int>>",
    )
    text = col("row")[text_column]
    deduplicated_df = (
        wrap_rows(documents, **key_columns)
        .join(duplicates_df, list(ROW_KEY_COLUMNS), "left")
        .withColumn(
            "cut",
            remove_spans_udf(
                when(isnotnull("starts"), to_utf8_bytes(text)), "starts", "windows"
            ),
        )
    )
    removed_spans = coalesce("cut.spans", array())
    removed_words = aggregate(
        removed_spans, lit(0).cast("bigint"), lambda acc, span: acc + span["words"]
    )
    return unwrap_rows(
        deduplicated_df,
        {
            text_column: coalesce(col("cut.data").cast("string"), text),
            "removed_spans": removed_spans,
            "removed_words": removed_words,
        },
    )
