"""Toxicity scoring with a bidirectional gated recurrent network and attention pooling.

The model is trained on a bounded sample of the labelled rows. It is then shipped to the tasks,
which score every overlapping window of every text within its partition, without a shuffle.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, broadcast, col, lit, octet_length, xxhash64

from foldwright.functions.expressions import alias_columns
from foldwright.llm.rows import column
from foldwright.llm.texts import iter_row_slices, to_valid_utf8
from foldwright.llm.toxicity_model import ToxicityModel, ToxicitySettings
from foldwright.llm.toxicity_training import train_network
from foldwright.runtime.workspace import working_tables

TOXICITY_THRESHOLD = 0.3


def _sample_by_label(
    texts: DataFrame, labels: DataFrame, max_texts: int, max_bytes: int
) -> tuple[pa.Table, dict[int, int]]:
    """Return a bounded random sample of each label's distinct texts, and row counts per label.

    Only hashes and sizes are joined and sorted; texts are fetched after the sample is selected.
    """
    selected = []
    with working_tables(texts.sparkSession) as store:
        text_counts = store(
            texts.select("id", "draw", octet_length("text").alias("size"))
            .join(labels, "id")
            .groupBy("label", "draw", "size")
            .count()
        )
        label_counts = dict(text_counts.groupBy("label").sum("count").collect())
        for label in label_counts:
            candidates = text_counts.filter(
                (col("label") == label) & (col("size") <= max_bytes)
            )
            remaining_bytes = max_bytes
            for row in candidates.orderBy("draw").take(max_texts):
                if row["size"] <= remaining_bytes:
                    remaining_bytes -= row["size"]
                    selected.append({"draw": row["draw"], "label": label})
    sample_keys = pa.Table.from_pylist(
        selected, pa.schema({"draw": pa.int64(), "label": pa.int64()})
    )
    sample = texts.join(
        broadcast(texts.sparkSession.createDataFrame(sample_keys)), "draw"
    )
    sample_table = sample.select("draw", "label", "text").distinct().toArrow()
    return (
        sample_table.sort_by([("draw", "ascending"), ("label", "ascending")]),
        label_counts,
    )


def fit_toxicity_model(
    documents: DataFrame,
    labels: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "toxic",
    *,
    max_texts_per_label: int = 2000,
    max_bytes_per_label: int = 6 * 2**20,
    settings: ToxicitySettings = ToxicitySettings(),
) -> ToxicityModel | float:
    """Train on the full texts of documents whose id is labelled 1 (toxic) or 0 (clean).

    The sample is limited to ``max_texts_per_label`` distinct texts and ``max_bytes_per_label``
    bytes per label. Sampling is by text hash, so the model is deterministic for a given set of
    rows. Null ids and other labels, including null, are ignored; a text with both labels is an
    example of each class. If either class has no examples, the result is a constant score instead
    of a model: the fraction of toxic rows, or 0 if there are no labelled rows.
    """
    texts = documents.select(
        *alias_columns(id=column(id_column), text=to_valid_utf8(column(text_column)))
    ).withColumn("draw", xxhash64("text", lit(settings.seed)))
    valid_labels = labels.filter(column(label_column).cast("double").isin(0, 1)).select(
        *alias_columns(id=column(id_column), label=column(label_column).cast("int"))
    )
    sample, label_counts = _sample_by_label(
        texts, valid_labels.distinct(), max_texts_per_label, max_bytes_per_label
    )
    toxic_fraction = label_counts.get(1, 0) / max(sum(label_counts.values()), 1)
    sample_labels = sample["label"].to_numpy()
    if len(set(sample_labels)) < 2:
        return toxic_fraction
    return train_network(
        sample["text"].combine_chunks(), sample_labels, toxic_fraction, settings
    )


def toxicity_score(model: ToxicityModel | float, text: Column) -> Column:
    """Return the maximum toxicity probability over a text's windows. The model ships with tasks."""
    if isinstance(model, float):
        return lit(model)

    def score(texts: pa.Array) -> pa.Array:
        return pa.array(
            np.concatenate(
                [model.score(texts[row_slice]) for row_slice in iter_row_slices(texts)]
            )
        )

    return arrow_udf(score, "double")(to_valid_utf8(text))


def with_toxicity(
    documents: DataFrame, model: ToxicityModel | float, text_column: str = "text"
) -> DataFrame:
    """Add a ``score`` column between 0 and 1 that depends only on the row's full text.

    A trained model scores null texts and texts with no words as 0. Duplicate rows are preserved,
    and empty input produces empty output.
    """
    return documents.withColumn("score", toxicity_score(model, column(text_column)))


def drop_toxic(
    documents: DataFrame,
    model: ToxicityModel | float,
    text_column: str = "text",
    threshold: float = TOXICITY_THRESHOLD,
) -> DataFrame:
    """Return the unmodified rows whose :func:`with_toxicity` score is below the threshold."""
    return documents.filter(toxicity_score(model, column(text_column)) < threshold)
