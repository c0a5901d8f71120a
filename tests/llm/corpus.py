"""Small corpora for operator tests. All texts, including garbled ones, are synthetic."""

from random import Random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

# Extra input columns whose names could collide with the operators' internal columns.
CONFLICTING_COLUMNS = tuple(
    "row rank mark id data words copies group _salt _key0 a.b".split()
)


def generate_text(rng: Random, num_words: int, alphabet: str = "abcdefghij") -> str:
    """Generate a string of random words ending in a full stop."""
    words = (
        "".join(rng.choices(alphabet, k=rng.randint(2, 8))) for _ in range(num_words)
    )
    return " ".join(words) + "."


def make_edge_case_rows() -> list[tuple]:
    """Build rows covering nulls in every column, empty and huge texts, ties and duplicate IDs/rows."""
    rng = Random(0)
    duplicate_text = generate_text(rng, 80)
    duplicate_row_text = generate_text(rng, 70)
    texts = [
        None,
        "",
        " \t\r\n\x0b\x0c",
        "one",
        "Two WORDS",
        "12 34 !?",
        "İstanbul ÉCOLE école ﬂoor Привет 地铁 🏠 a b\x85c \x00 \x1c",
        "line\r\nline\r\nline\n\n\nline",
        "x" * 30_000,
        "again " * 3000,
        generate_text(rng, 40_000),
        duplicate_text,
        duplicate_text,
    ]
    rows = [(doc_id, text, "en", f"s{doc_id % 2}") for doc_id, text in enumerate(texts)]
    rows += [(20, duplicate_row_text, "en", "s0")] * 3
    rows += [
        (21, generate_text(rng, 60), None, None),
        (21, generate_text(rng, 60), "de", None),
    ]
    rows += [(None, generate_text(rng, 60), "de", "s1"), (None, None, None, None)]
    rows += [
        (-(2**62), generate_text(rng, 55), "de", "s0"),
        (2**62 + 1, generate_text(rng, 55), "de", ""),
    ]
    return [(*row, None if row[1] is None else len(row[1])) for row in rows]


def create_documents_df(spark: SparkSession, texts: list[str | None]) -> DataFrame:
    """Create a DataFrame of documents with sequential IDs starting at 0."""
    return spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add each column in ``CONFLICTING_COLUMNS``, using its name as its value."""
    return df.withColumns({name: lit(name) for name in CONFLICTING_COLUMNS})


def assert_extra_columns_preserved(result_df: DataFrame) -> None:
    """Assert that the conflicting columns are present and their values are unchanged."""
    actual = (
        result_df.select(*[f"`{name}`" for name in CONFLICTING_COLUMNS])
        .distinct()
        .collect()
    )
    assert actual == [CONFLICTING_COLUMNS]
