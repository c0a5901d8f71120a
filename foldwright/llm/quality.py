"""Line-level quality filtering.

A good article often comes with a menu, a cookie notice or a licence line. Filtering whole documents
would either keep those or lose the article. Instead, lines that fail a rule are removed first, and
cleaning only causes a document to be rejected if it removes too much of the text.

The rules and counts are Spark expressions over each row's lines, so no shuffle is needed.
"""

from collections import Counter
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    coalesce,
    col,
    exists,
    expr,
    greatest,
    length,
    lit,
    lower,
    regexp_count,
    regexp_replace,
    size,
    split,
    transform,
    trim,
    when,
)

from foldwright.llm.rows import wrap_rows, column, unwrap_rows
from foldwright.llm.texts import WORD, batched_udf, to_utf8_bytes

SYMBOL = r"[#*$%&|<>]"

# Sentence terminators in Latin, CJK, Arabic and Indic scripts, plus closing quotes or brackets.
SENTENCE_END = r"""[.!?…]["'”’»)\]]*(?:\s|$)|[。！？؟۔।]"""
REPEATED_PUNCTUATION = r"[!?][!?]+"

# Separators between menu or breadcrumb items.
SEPARATOR = r"[|›•·]|[>/] |:: "

# Link and button labels, matched against the whole line.
NAVIGATION_PHRASES = (
    "about us",
    "back to top",
    "click here",
    "contact us",
    "home",
    "log in",
    "menu",
    "next page",
    "previous page",
    "read more",
    "share this",
    "sign in",
    "sign up",
    "skip to content",
)

# Phrases that mark a short line as a legal or technical notice.
BOILERPLATE_PHRASES = (
    "all rights reserved",
    "cookie policy",
    "copyright (c)",
    "enable javascript",
    "licensed under",
    "lorem ipsum",
    "privacy policy",
    "spdx-license-identifier",
    "subscribe to our newsletter",
    "terms of service",
    "terms of use",
    "use cookies",
    "uses cookies",
    "©",
)


def _count_matches(text: Column, pattern: str) -> Column:
    return regexp_count(text, lit(pattern))


@dataclass(frozen=True)
class QualityRules:
    """Quality thresholds for lines and documents. Densities are counts per character of a line.

    Attributes:
        max_symbol_density: maximum density of ``#*$%&|<>`` and runs such as ``!!``. Only applies
            to lines with more than two matches.
        max_separator_density: maximum density of menu separators. Only applies to lines with two
            or more.
        max_notice_chars: longer lines count as prose even if they contain a boilerplate phrase.
        max_removed_share: maximum fraction of the characters in a document's lines that cleaning
            may remove.
        min_words, max_repeat_percent: thresholds for the base check on the raw text. The percentage
            is the share of words covered by a trigram that occurs more than once in the text.
    """

    max_symbol_density: float = 0.04
    max_separator_density: float = 0.03
    max_notice_chars: int = 200
    max_removed_share: float = 0.5
    min_words: int = 50
    max_repeat_percent: int = 50
    navigation_phrases: tuple[str, ...] = NAVIGATION_PHRASES
    boilerplate_phrases: tuple[str, ...] = BOILERPLATE_PHRASES

    def is_navigation(self, line: Column) -> Column:
        """Check whether a line is a separator-delimited menu or just a link label."""
        threshold = greatest(length(line) * self.max_separator_density, lit(1))
        label = trim(regexp_replace(lower(line), r"[^\p{L}]+", " "))
        is_label = (length(line) <= self.max_notice_chars) & label.isin(
            *self.navigation_phrases
        )
        return is_label | (_count_matches(line, SEPARATOR) > threshold)

    def is_boilerplate(self, line: Column) -> Column:
        """Check whether a line is short and contains a boilerplate phrase."""
        phrases = lit(list(self.boilerplate_phrases)).cast("array<string>")
        has_phrase = exists(
            array(lower(line)), lambda lowered: exists(phrases, lowered.contains)
        )
        return (length(line) <= self.max_notice_chars) & has_phrase

    def is_badly_punctuated(self, line: Column) -> Column:
        """Check for a missing sentence terminator, or too many symbols and punctuation runs."""
        threshold = greatest(length(line) * self.max_symbol_density, lit(2))
        noise_count = _count_matches(line, SYMBOL) + _count_matches(
            line, REPEATED_PUNCTUATION
        )
        return ~line.rlike(SENTENCE_END) | (noise_count > threshold)

    def failure(self, line: Column) -> Column:
        """Return the first rule a line fails, or null if it passes or contains no words."""
        return (
            when(~line.rlike(WORD), lit(None))
            .when(self.is_navigation(line), "navigation")
            .when(self.is_boilerplate(line), "boilerplate")
            .when(self.is_badly_punctuated(line), "punctuation")
        )


def _compute_word_stats(text: bytes) -> tuple[int, int, int]:
    """Count the words, their code points, and the words covered by a repeated trigram."""
    words = text.split()
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    n_repeat_words = 0
    if len(trigram_counts) < len(trigrams):
        is_repeated = (
            np.fromiter(map(trigram_counts.__getitem__, trigrams), np.int64) > 1
        )
        n_repeat_words = np.count_nonzero(np.convolve(is_repeated, [1, 1, 1]))
    return len(words), len(b"".join(words).decode(errors="replace")), n_repeat_words


def _count_characters(lines: Column) -> Column:
    return length(array_join(lines, "")).cast("bigint")


def apply_quality_rules(
    documents: DataFrame,
    text_column: str = "text",
    rules: QualityRules = QualityRules(),
) -> DataFrame:
    """Add the cleaned text, quality metrics and a ``kept`` flag to every input row.

    Raw text metrics: ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` (lines that
    contain a word and duplicate an earlier line), ``n_repeat_words`` and ``base_failed``. Cleaning
    results: ``clean_text``, ``n_navigation_lines``, ``n_boilerplate_lines``,
    ``n_punctuation_lines`` and ``removed_share``. A document is kept if it passes the base check
    and its ``removed_share`` does not exceed the threshold. Values exactly at a threshold pass.

    Each row is evaluated independently on its full text. Null text is treated as empty: all its
    metrics are 0 and it fails the base check. Duplicate rows are preserved, and empty input
    produces empty output.
    """
    text = coalesce(column(text_column), lit(""))
    word_stats_udf = batched_udf(
        _compute_word_stats, "n_words long, word_chars long, n_repeat_words long"
    )
    evaluated = (
        wrap_rows(
            documents, lines=split(text, "\n"), symbols=_count_matches(text, SYMBOL)
        )
        .withColumn("words", word_stats_udf(to_utf8_bytes(col("row")[text_column])))
        .withColumn("failures", transform("lines", rules.failure))
        # With filter pushdown, a lambda reading ``failures`` would re-evaluate all lines per line.
        .withColumn(
            "clean",
            expr("filter(arrays_zip(lines, failures), z -> isnull(z.failures))"),
        )
        .withColumn("clean", col("clean.lines"))
    )

    n_words = col("words.n_words")
    n_repeat_words = col("words.n_repeat_words")
    base_failed = (n_words < rules.min_words) | (
        100 * n_repeat_words > rules.max_repeat_percent * n_words
    )
    nonblank_lines = F.filter("lines", lambda line: line.rlike(WORD))
    raw_chars = _count_characters(col("lines"))
    clean_chars = _count_characters(col("clean"))
    removed_share = (raw_chars - clean_chars) / greatest(raw_chars, lit(1))

    def count_failed_lines(rule: str) -> Column:
        return size(F.filter("failures", lambda failure: failure == rule)).cast(
            "bigint"
        )

    return unwrap_rows(
        evaluated,
        {
            "n_words": n_words,
            "word_chars": col("words.word_chars"),
            "n_symbols": col("symbols").cast("bigint"),
            "n_dup_lines": (
                size(nonblank_lines) - size(array_distinct(nonblank_lines))
            ).cast("bigint"),
            "n_repeat_words": n_repeat_words,
            "base_failed": base_failed,
            "kept": ~base_failed & (removed_share <= rules.max_removed_share),
            "n_navigation_lines": count_failed_lines("navigation"),
            "n_boilerplate_lines": count_failed_lines("boilerplate"),
            "n_punctuation_lines": count_failed_lines("punctuation"),
            "removed_share": removed_share,
            "clean_text": array_join("clean", "\n"),
        },
    )
