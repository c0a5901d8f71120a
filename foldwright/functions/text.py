"""Text statistics, cleaning and tokenization. Null text is treated as empty."""

import re
import unicodedata
from collections.abc import Sequence
from string import ascii_letters, ascii_lowercase, ascii_uppercase, digits, whitespace

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    arrow_udf,
    btrim,
    coalesce,
    length,
    levenshtein,
    lit,
    lower,
    octet_length,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    replace,
    transform,
    translate,
    when,
)

from foldwright.functions.expressions import ColumnOrName

# Cleaning replaces any character not listed here with a space. Character classes are spelled out
# because Java matches them several times faster than a mix of ranges and single characters.
ALLOWED_CHARACTERS = ascii_letters + digits + "^,!./'+-:;<= "

# Replacements for English questions, applied in this order: contractions, punctuation,
# thousands and spelled-out abbreviations. Plain strings are matched literally.
TEXT_REPLACEMENTS = (
    ("what's", "what is "),
    ("'s", " "),
    ("'ve", " have "),
    ("can't", "cannot "),
    ("n't", " not "),
    ("i'm", "i am "),
    ("'re", " are "),
    ("'d", " would "),
    ("'ll", " will "),
    (",", " "),
    (".", " "),
    ("!", " ! "),
    ("/", " "),
    ("^", " ^ "),
    ("+", " + "),
    ("-", " - "),
    ("=", " = "),
    ("'", " "),
    (re.compile("(?<=[0-9])k"), "000"),
    (":", " : "),
    (" e g ", " eg "),
    (" b g ", " bg "),
    (" u s ", " american "),
    (" 9 11 ", "911"),
    ("e - mail", "email"),
    ("j k", "jk"),
)


def null_to_empty(text: ColumnOrName) -> Column:
    """Replace null with an empty string."""
    return coalesce(text, lit(""))


def apply_replacements(
    text: Column, replacements: Sequence[tuple[str | re.Pattern, str]]
) -> Column:
    """Apply literal or regex replacements in order, each over the whole text."""
    for old, new in replacements:
        if isinstance(old, re.Pattern):
            text = regexp_replace(text, old.pattern, new)
        else:
            text = replace(text, lit(old), lit(new))
    return text


def occurrences(text: ColumnOrName, substring: str) -> Column:
    """Count non-overlapping occurrences of a literal substring."""
    text = null_to_empty(text)
    removed_bytes = octet_length(text) - octet_length(replace(text, lit(substring)))
    return (removed_bytes / len(substring.encode("utf-8"))).cast("int")


def count_uppercase_letters(text: ColumnOrName) -> Column:
    """Count Unicode uppercase letters."""
    return regexp_count(null_to_empty(text), lit(r"\p{Lu}"))


def edit_distance(left: ColumnOrName, right: ColumnOrName) -> Column:
    """Compute the Levenshtein distance between two strings."""
    return levenshtein(null_to_empty(left), null_to_empty(right))


def words(text: ColumnOrName) -> Column:
    """Split text on ASCII whitespace, lowercasing only A-Z."""
    lowercased = translate(null_to_empty(text), ascii_uppercase, ascii_lowercase)
    return regexp_extract_all(lowercased, lit(r"\S+"), 0)


def remove_stop_words(word_array: ColumnOrName, stop_words: Sequence[str]) -> Column:
    """Remove stop words from an array of words, preserving order."""
    return F.filter(word_array, lambda word: ~word.isin(*stop_words))


def clean_text(text: ColumnOrName, stop_words: Sequence[str] = ()) -> Column:
    """Normalize text to lowercase ASCII, expand contractions and drop or space-pad punctuation.

    Stop words, if any, are removed first. A leading or trailing space may remain.
    """
    if stop_words:
        normalized = array_join(remove_stop_words(words(text), stop_words), " ")
    else:
        normalized = regexp_replace(
            btrim(null_to_empty(text), lit(whitespace)), r"\s\s+", " "
        )
    ascii_text = lower(
        regexp_replace(normalized, f"[^{re.escape(ALLOWED_CHARACTERS)}]", " ")
    )
    return regexp_replace(apply_replacements(ascii_text, TEXT_REPLACEMENTS), "  +", " ")


def tokens(cleaned_text: ColumnOrName) -> Column:
    """Extract alphanumeric tokens from cleaned text."""
    return regexp_extract_all(cleaned_text, lit(f"[{ascii_lowercase}{digits}]+"), 0)


def extract_words(text: ColumnOrName, min_length: int) -> Column:
    """Extract whole words of at least ``min_length`` Unicode letters, digits or underscores."""
    word_char = r"[\p{L}\p{N}_]"
    pattern = f"(?<!{word_char}){word_char}{{{min_length},}}"
    return regexp_extract_all(null_to_empty(text), lit(pattern), 0)


def tags_as_text(tags: ColumnOrName) -> Column:
    """Join tags into one lowercase string, replacing spaces within each tag with underscores."""
    tag_tokens = transform(tags, lambda tag: replace(tag, lit(" "), lit("_")))
    return lower(array_join(tag_tokens, " "))


def _normalize_nfkd(texts: pa.Array) -> pa.Array:
    normalized = [
        text and unicodedata.normalize("NFKD", text) for text in texts.to_pylist()
    ]
    return pa.array(normalized, texts.type)


def strip_accents(text: ColumnOrName) -> Column:
    """Strip accents by applying NFKD normalization and removing combining marks.

    Spark has no built-in Unicode normalization, so non-ASCII text goes through a Python UDF.
    """
    non_ascii_text = when(octet_length(text) != length(text), null_to_empty(text))
    decomposed = arrow_udf(_normalize_nfkd, "string")(non_ascii_text)
    return coalesce(regexp_replace(decomposed, r"\p{M}+", ""), null_to_empty(text))
