"""Queries that run the corpus operators on the documents, labels and pages tables at a location."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32, length, lower, lpad

from foldwright.functions.expressions import alias_columns
from foldwright.llm.chunk_dedup import remove_repeated_passages
from foldwright.llm.collocations import mine_collocations
from foldwright.llm.html_extraction import extract_main_text
from foldwright.llm.jaccard_join import jaccard_components
from foldwright.llm.language_id import fit_language_profiles, identify_languages
from foldwright.llm.mixing import assign_cyclic_weights, plan_mix
from foldwright.llm.packing import pack_documents
from foldwright.llm.quality import apply_quality_rules
from foldwright.llm.shingle_sets import Similarity
from foldwright.llm.simhash import near_duplicate_groups
from foldwright.llm.toxicity import (
    TOXICITY_THRESHOLD,
    fit_toxicity_model,
    with_toxicity,
)
from foldwright.llm.toxicity_model import ToxicityModel
from foldwright.llm.warc import read_archives, resolve_revisits, write_archives
from foldwright.runtime.sizing import (
    FULL_TASK_BYTES,
    estimated_bytes,
    repartition_if_small,
)
from foldwright.runtime.workspace import materialize, scratch_path
from foldwright.sources.tables import table_path

SOURCE_WEIGHTS = (5, 2, 1)


def read_corpus_table(spark: SparkSession, location: str, name: str) -> DataFrame:
    """Read a corpus table, repartitioning by its first column if it is too small to split."""
    table = spark.read.parquet(table_path(location, name))
    is_small = estimated_bytes(table) < FULL_TASK_BYTES / 2
    return repartition_if_small(table, table.columns[0]) if is_small else table


def _held_out() -> Column:
    """Flag the 25% of documents that are held out from training."""
    return (crc32(col("doc_id").cast("string")) % 4).eqNullSafe(2)


def substring_dedup(spark: SparkSession, location: str) -> DataFrame:
    """Remove passages of 50 or more words that already appear in an earlier document."""
    documents = read_corpus_table(spark, location, "documents").select("doc_id", "text")
    return remove_repeated_passages(documents).select(
        "doc_id",
        "text",
        "removed_words",
        *alias_columns(has_repeat="removed_words > 0")
    )


def warc_round_trip(
    spark: SparkSession, location: str, folder: str | None = None
) -> DataFrame:
    """Write the pages to WARC files in a new ``folder``, then read back and summarize each one."""
    folder = folder or scratch_path(spark, "archives")
    write_archives(read_corpus_table(spark, location, "pages"), folder)
    metrics = {
        "payload_bytes": "bigint(length(payload))",
        "payload_digest": "sha1(payload)",
    }
    records = read_archives(spark, folder).select(
        "page_id", "record_id", "record_type", "refers_to", *alias_columns(**metrics)
    )
    return resolve_revisits(materialize(records), list(metrics)).select(
        "page_id", *metrics, "record_type", col("original_page_id").alias("refers_to")
    )


def simhash_groups(spark: SparkSession, location: str) -> DataFrame:
    """Return each document's hex fingerprint and the smallest id in its near-duplicate group."""
    groups = near_duplicate_groups(read_corpus_table(spark, location, "documents"))
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def source_mix(spark: SparkSession, location: str) -> DataFrame:
    """Compute how many words each document contributes to a mix the size of the corpus."""
    documents = read_corpus_table(spark, location, "documents")
    return plan_mix(documents, assign_cyclic_weights(documents, SOURCE_WEIGHTS)).select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies"
    )


def sequence_packing(spark: SparkSession, location: str) -> DataFrame:
    """Pack documents into 4096-token sequences and return each chunk's position and checksum."""
    chunks = pack_documents(spark.read.parquet(table_path(location, "documents")))
    return chunks.withColumn("ids_crc32", crc32("ids")).select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"
    )


def main_text(spark: SparkSession, location: str) -> DataFrame:
    """Extract each page's main text and add its length in characters."""
    articles = extract_main_text(read_corpus_table(spark, location, "pages"))
    return articles.withColumn("n_chars", length("text").cast("bigint"))


def train_toxicity_model(spark: SparkSession, location: str) -> ToxicityModel | float:
    """Train the toxicity model on the labelled documents that are not held out."""
    documents, labels = (
        spark.read.parquet(table_path(location, name))
        .select("doc_id", value_column)
        .filter(~_held_out())
        for name, value_column in (("documents", "text"), ("labels", "toxic"))
    )
    return fit_toxicity_model(documents, labels)


def toxicity_scores(spark: SparkSession, location: str) -> DataFrame:
    """Return each document's toxicity probability and its thresholded prediction."""
    documents = read_corpus_table(spark, location, "documents")
    return with_toxicity(documents, train_toxicity_model(spark, location)).select(
        "doc_id",
        _held_out().alias("held_out"),
        "score",
        (col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted"),
    )


def language_predictions(spark: SparkSession, location: str) -> DataFrame:
    """Predict each document's language using profiles fitted on the training split."""
    documents = read_corpus_table(spark, location, "documents")
    profiles = fit_language_profiles(documents.filter(~_held_out()))
    return identify_languages(documents, profiles).select(
        "doc_id", _held_out().alias("held_out"), "lang_pred", "score"
    )


def quality_results(spark: SparkSession, location: str) -> DataFrame:
    """Return each document's word statistics, removed line counts per rule and ``kept`` flag."""
    documents = read_corpus_table(spark, location, "documents").select("doc_id", "text")
    return apply_quality_rules(documents).drop("text", "clean_text")


def jaccard_groups(spark: SparkSession, location: str) -> DataFrame:
    """Return each document's three-word shingle count and its group at Jaccard similarity 0.9."""
    documents = read_corpus_table(spark, location, "documents")
    return jaccard_components(
        documents, similarity=Similarity(shingle_words=3, percent=90)
    )


def top_collocations(
    spark: SparkSession, location: str, *, top: int = 2000
) -> DataFrame:
    """Return the top-ranked collocations of two to four words for each language."""
    documents = read_corpus_table(spark, location, "documents")
    return mine_collocations(documents).filter(col("rank") <= top)
