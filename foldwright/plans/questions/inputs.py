"""Readers for question pairs, model scores and word vectors."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from foldwright.operators.columns import union_with_tag
from foldwright.operators.embeddings import WordVectors
from foldwright.runtime.filesystem import exists, literal_glob
from foldwright.runtime.runs import Run
from foldwright.runtime.workspace import materialize
from foldwright.sources.csv_files import read_csv_by_position, read_csv_records
from foldwright.sources.model_folder import read_model_scores
from foldwright.sources.schemas import SCHEMAS, drop_fields
from foldwright.sources.tables import has_table, read_table, table_path
from foldwright.sources.vector_files import read_packed_vectors

QUESTIONS = ("question1", "question2")
VECTOR_LENGTH = 300

# Alternative header names accepted in duplicate probability files.
SCORE_HEADER_ALIASES = {"pair_id": "test_id", "probability": "is_duplicate"}

# Positional CSV schema for each dataset split.
FIELDS = {
    "train": SCHEMAS["question_pairs"],
    "test": drop_fields(SCHEMAS["question_pairs"], "qid1", "qid2", "is_duplicate"),
}


def load_pairs(spark: SparkSession, paths: Mapping[str, str]) -> DataFrame:
    """Union the ``train`` and ``test`` CSV files, tagging each row with its ``source``.

    Fields are read by position and text is preserved verbatim. Missing questions become
    empty strings.
    """
    split_dfs = {
        side: read_csv_by_position(spark, path, FIELDS[side], multiline=True)
        for side, path in paths.items()
    }
    pairs = union_with_tag(split_dfs, "source").select(
        "pair_id", "source", *QUESTIONS, "is_duplicate"
    )
    return pairs.fillna("", QUESTIONS)


def read_pairs(spark: SparkSession, location: str) -> DataFrame:
    """Read all pairs from the table, falling back to ``question_pairs_{train,test}.csv``."""
    if has_table(spark, location, "question_pairs"):
        pairs = read_table(spark, location, "question_pairs")
    else:
        paths = {side: f"{location}/question_pairs_{side}.csv" for side in FIELDS}
        pairs = load_pairs(spark, paths)
    return pairs.select("pair_id", *QUESTIONS, "is_duplicate")


def read_scores(spark: SparkSession, location: str) -> DataFrame:
    """Read duplicate probabilities per model and pair from the table or per-model score files."""
    pair_files = [f"question_pairs_{side}" for side in FIELDS]
    return read_model_scores(
        spark, location, "question_scores", SCORE_HEADER_ALIASES, skip=pair_files
    )


def locate_pairs(spark: SparkSession, path: str, *, side: str = "test") -> DataFrame:
    """Read pairs with their record numbers and byte offsets from a quoted CSV file of any size."""
    return read_csv_records(spark, path, FIELDS[side]).fillna("", QUESTIONS)


def load_vector_file(spark: SparkSession, path: str, output: str) -> DataFrame:
    """Load a packed binary word vector file into the ``word_vectors`` table at ``output``."""
    with Run(spark, "word_vector_load", output) as run:
        vectors, dimensions = read_packed_vectors(spark, path)
        vectors.write.parquet(table_path(output, "word_vectors"))
        loaded_df = read_table(spark, output, "word_vectors")
        run.report(words=loaded_df.count(), vector_length=dimensions)
        return loaded_df


def read_word_vectors(spark: SparkSession, location: str) -> WordVectors:
    """The pretrained vectors, from the table, ``word_vectors.bin`` or ``word_vectors.txt``.

    A line of the text form is a word and its numbers, separated by spaces. The usual first
    line, which only gives the table's size, is skipped.
    """
    if has_table(spark, location, "word_vectors"):
        return WordVectors(read_table(spark, location, "word_vectors"), VECTOR_LENGTH)
    if exists(spark, binary_path := f"{location}/word_vectors.bin"):
        vectors, dimensions = read_packed_vectors(spark, binary_path)
        return WordVectors(materialize(vectors), dimensions)
    lines = spark.read.text(literal_glob(f"{location}/word_vectors.txt"))
    parsed_df = (
        lines.selectExpr("split(rtrim(value), ' ') AS fields")
        .filter("size(fields) > 2")
        .selectExpr("fields[0] AS word", "slice(fields, 2, size(fields)) AS numbers")
        .selectExpr("word", "CAST(numbers AS ARRAY<FLOAT>) AS vector")
    )
    return WordVectors(parsed_df, VECTOR_LENGTH)
