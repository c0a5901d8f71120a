"""Question features: vocabulary, token index sequences, embeddings and similarity metrics."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_repeat, coalesce, concat, lit

from foldwright.functions.arrays import pad_front
from foldwright.operators import vocabulary as dictionary
from foldwright.operators.embeddings import with_pooled_similarity, with_word_vectors
from foldwright.operators.vocabulary import INDEX_LIMIT
from foldwright.plans.questions.cleaning import RULES_ONLY, Cleaning, read_tokens
from foldwright.plans.questions.inputs import read_word_vectors
from foldwright.runtime.runs import report
from foldwright.runtime.workspace import checkpoint

SEQUENCE_LENGTH = 30


def ranked_tokens(pairs: DataFrame) -> DataFrame:
    """Rank tokens by frequency across both questions of the tokenised pairs."""
    return dictionary.rank_tokens(pairs, concat("tokens1", "tokens2"))


def vocabulary(
    spark: SparkSession,
    location: str,
    *,
    index_limit: int = INDEX_LIMIT,
    cleaning: Cleaning = RULES_ONLY,
) -> DataFrame:
    """Build the frequency-ranked vocabulary from all train and test questions."""
    ranked = ranked_tokens(read_tokens(spark, location, cleaning))
    report("question_vocabulary", distinct_tokens=ranked.count())
    return dictionary.cut_vocabulary(ranked, index_limit)


def sequences(
    spark: SparkSession,
    location: str,
    *,
    length: int = SEQUENCE_LENGTH,
    index_limit: int = INDEX_LIMIT,
    cleaning: Cleaning = RULES_ONLY,
) -> DataFrame:
    """Encode both questions of each pair as fixed-length, left-padded token index sequences."""
    pairs = checkpoint(read_tokens(spark, location, cleaning))
    indexer = dictionary.token_indexer(ranked_tokens(pairs), index_limit)
    padded = [
        pad_front(indexer(f"tokens{n}"), length).alias(f"sequence{n}") for n in (1, 2)
    ]
    return pairs.select("pair_id", *padded, "is_duplicate")


def embedding_matrix(
    spark: SparkSession,
    location: str,
    *,
    index_limit: int = INDEX_LIMIT,
    cleaning: Cleaning = RULES_ONLY,
) -> DataFrame:
    """Map vocabulary indexes to pretrained vectors, using zeros for padding and unknown words."""
    ranked = ranked_tokens(read_tokens(spark, location, cleaning))
    vocab = dictionary.cut_vocabulary(ranked, index_limit)
    padding = spark.range(1).selectExpr("0 AS token_index", "string(NULL) AS token")
    token_indexes = vocab.select("token_index", "token").union(padding)
    vectors = read_word_vectors(spark, location)
    matrix = with_word_vectors(token_indexes, vectors)
    zero_row_count = matrix.filter(
        "NOT found OR forall(vector, number -> number = 0)"
    ).count()
    report("question_embedding_matrix", all_zero_rows=zero_row_count)
    zero_vector = array_repeat(lit(0).cast("float"), vectors.dimensions)
    return matrix.withColumn("vector", coalesce("vector", zero_vector))


def pair_features(spark: SparkSession, location: str) -> DataFrame:
    """Compute similarity features for each pair from pooled word vectors and token overlap."""
    vectors = read_word_vectors(spark, location)
    return with_pooled_similarity(
        read_tokens(spark, location), "pair_id", vectors
    ).selectExpr(
        "pair_id",
        "size(tokens1) AS n_tokens1",
        "size(tokens2) AS n_tokens2",
        "cosine",
        "abs_difference",
        "try_divide(size(array_intersect(tokens1, tokens2)), size(array_union(tokens1, tokens2)))"
        " AS shared_share",
    )


def frequent_tokens(
    spark: SparkSession, location: str, *, share: float = 0.0005, error: float = 0.0001
) -> DataFrame:
    """Return frequent tokens with approximate counts, without ranking the full vocabulary."""
    pairs = read_tokens(spark, location)
    return dictionary.frequent_tokens(pairs, concat("tokens1", "tokens2"), share, error)
