"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage consumes the full output of the previous one, and all but the last preserve the input
columns, including extra ones. See the operators' docstrings for how nulls, empty and long texts
and duplicate rows are handled; only stage-specific behaviour is documented here. Empty input
produces empty output.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, expr, lit, octet_length

from foldwright.llm.chunk_dedup import remove_repeated_passages
from foldwright.llm.mixing import assign_cyclic_weights, mix_sources
from foldwright.llm.packing import pack_documents
from foldwright.llm.queries import SOURCE_WEIGHTS, train_toxicity_model
from foldwright.llm.rows import wrap_rows, unwrap_rows
from foldwright.llm.simhash import drop_near_duplicates
from foldwright.llm.toxicity import drop_toxic
from foldwright.runtime.workspace import ScratchTable


def _apply_text_trimming(
    docs: DataFrame, operator: Callable[..., DataFrame], *keys: str
) -> DataFrame:
    """Apply an operator to the key and text columns, updating any ``n_chars`` of trimmed texts."""
    input_columns = {name: col(name) for name in (*keys, "text")}
    wrapped_df = wrap_rows(docs, **input_columns, before=octet_length("text"))
    result_df = operator(
        wrapped_df.withColumn("row", col("row").withField("text", lit("")))
    )
    updated_columns = {"text": col("text")}
    if "n_chars" in docs.columns:
        updated_columns["n_chars"] = expr(
            "if(octet_length(text) < before, length(text), row.n_chars)"
        )
    return unwrap_rows(result_df, updated_columns)


def filter_toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a neural network trained on the labelled data at ``sf_dir``."""
    return drop_toxic(docs, train_toxicity_model(spark, sf_dir))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each near-duplicate cluster (SimHash Hamming distance <= 2)."""
    return drop_near_duplicates(docs, shingle_words=3, radius=2)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages of 50 or more words found in an earlier document, and update ``n_chars``.

    A fully duplicated document is kept with empty text; the mixing stage drops it later.
    """
    return _apply_text_trimming(docs, remove_repeated_passages, "doc_id")


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document zero to three times to match source weights cycling through 5, 2, 1.

    One copy per source may be truncated to meet the target, and its ``n_chars`` is then updated.
    """
    mix = partial(mix_sources, weights=assign_cyclic_weights(docs, SOURCE_WEIGHTS))
    return _apply_text_trimming(docs, mix, "doc_id", "source")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all documents, including repeated copies, into sequences of 4096 tokens."""
    return pack_documents(docs).withColumn("ids_crc32", crc32("ids"))


STAGES = [
    ("toxicity", filter_toxicity),
    ("simhash_near_dedup", drop_near_copies),
    ("substring_dedup", cut_repeated_passages),
    ("source_mixing", mix_to_weights),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents at ``sf_dir``, materializing each result to shared storage."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    previous_table = None
    for _, stage in STAGES:
        stage_table = ScratchTable(stage(spark, docs, sf_dir))
        if previous_table is not None:
            previous_table.drop()
        docs = stage_table.frame
        previous_table = stage_table
    return docs
