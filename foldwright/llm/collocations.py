"""Collocation mining: find frequent phrases whose parts are strongly associated at every split."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, desc, lit

from foldwright.functions.expressions import alias_columns
from foldwright.llm.pair_tiles import TileSizes
from foldwright.llm.phrase_counts import count_phrases
from foldwright.llm.rows import column
from foldwright.llm.texts import to_utf8_bytes
from foldwright.operators.joins import lookup_join
from foldwright.operators.ordering import with_positions
from foldwright.runtime.workspace import materialize, working_tables

UNKNOWN_LANGUAGE = "und"

# The score of a phrase whose parts always occur together.
MAX_SCORE = 1_000_000


def _decode_phrases(level: DataFrame, prev_level: DataFrame) -> DataFrame:
    """Decode n-grams to text, with prefix (``heads``) and suffix (``tails``) counts per split."""
    prefixes_df = prev_level.selectExpr(
        "id AS left", "lang", "phrase", "heads || array(count) AS heads"
    )
    suffixes_df = prev_level.selectExpr(
        "id AS right", "word", "array(count) || tails AS tails"
    )
    with_prefix_df = lookup_join(
        level.select("id", "left", "right", "count"), prefixes_df, ["left"], "inner"
    )
    return lookup_join(
        with_prefix_df, suffixes_df, ["right"], "inner", key_source=level
    ).selectExpr(
        "id",
        "lang",
        "phrase || ' ' || word AS phrase",
        "word",
        "count",
        "heads",
        "tails",
    )


def _drop_subsumed_phrases(
    phrases_df: DataFrame, next_level: DataFrame, percent: int
) -> DataFrame:
    """Drop n-grams contained in an (n+1)-gram that has at least ``percent`` percent of their count.

    Longer phrases need no check: each contains an (n+1)-gram that is at least as frequent.
    """
    max_counts_df = (
        next_level.selectExpr("explode(array(left, right)) AS id", "count")
        .groupBy("id")
        .agg(F.max("count").cast("decimal(20, 0)").alias("inside"))
    )
    return phrases_df.join(max_counts_df, "id", "left").filter(
        f"inside IS NULL OR 100 * inside < {percent} * CAST(count AS decimal(20, 0))"
    )


def with_min_split_score(phrases_df: DataFrame) -> DataFrame:
    """Return each ``phrase``, its count ``a``, and ``l``, ``r`` and ``score`` at its lowest-scoring split."""
    decimal_type = "decimal(20, 0)"
    score_expr = f"{2 * MAX_SCORE} * CAST(count AS {decimal_type}) DIV (CAST(l AS {decimal_type}) + tails[k])"
    splits_expr = f"transform(heads, (l, k) -> struct({score_expr} AS score, k, l, tails[k] AS r))"
    min_split_df = phrases_df.selectExpr(
        "lang", "phrase", "count AS a", f"array_min({splits_expr}) AS cut"
    )
    return min_split_df.select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score")


def mine_collocations(
    documents: DataFrame,
    text_column: str = "text",
    lang_column: str = "lang",
    *,
    min_count: int = 30,
    max_words: int = 4,
    absorb_percent: int = 80,
    sizes: TileSizes = TileSizes(),
) -> DataFrame:
    """Return all collocations per ``lang``, with a one-based ``rank``.

    Texts are processed in full, with A-Z lowercased, and segmented at line breaks and ``.,;:!?``.
    For each ``phrase`` of 2 to ``max_words`` words, ``a`` is its count within segments, including
    overlaps, and must be at least ``min_count``. For a two-way split of the phrase, ``l`` and ``r``
    are the counts of the parts, and ``score`` is the Dice coefficient ``2a / (l + r)`` in integer
    millionths. The lowest-scoring split is used, or the earliest on a tie. ``n`` is the total word
    count for the language.

    A phrase is dropped if a longer frequent phrase containing it has at least ``absorb_percent``
    percent of its count. Phrases are ranked by descending score, descending count, then byte order.

    Null text is treated as empty and a null language as ``und``. Duplicate rows are all counted.
    Other columns are ignored, and empty input produces empty output.
    """
    if min_count < 1 or max_words < 2:
        raise ValueError("min_count must be 1 or more, and max_words 2 or more")
    lang = coalesce(column(lang_column).cast("string"), lit(UNKNOWN_LANGUAGE))
    texts_df = documents.select(
        *alias_columns(lang=lang, text=to_utf8_bytes(column(text_column)))
    )
    totals_df, (words_df, *levels) = count_phrases(
        texts_df, min_count, max_words, sizes
    )

    empty_split_counts = dict.fromkeys(
        ["heads", "tails"], "CAST(array() AS array<bigint>)"
    )
    phrases_df = words_df.select(
        "*", *alias_columns(phrase="word", **empty_split_counts)
    )
    scored_levels = []
    with working_tables(documents.sparkSession) as store:
        for level, next_level in zip(levels, [*levels[1:], None]):
            phrases_df = store(_decode_phrases(level, phrases_df))
            filtered_df = (
                phrases_df
                if next_level is None
                else _drop_subsumed_phrases(phrases_df, next_level, absorb_percent)
            )
            scored_levels.append(with_min_split_score(filtered_df))
        scored_df = store(reduce(DataFrame.union, scored_levels))
        ranked_df = with_positions(
            scored_df, [desc("score"), desc("a"), "phrase"], ["lang"]
        )
        return materialize(
            lookup_join(
                ranked_df, totals_df, ["lang"], key_source=scored_df
            ).selectExpr(
                "lang", "position + 1 AS rank", "phrase", "a", "l", "r", "n", "score"
            )
        )
