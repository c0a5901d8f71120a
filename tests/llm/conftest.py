"""Edge-case and empty document fixtures that every operator must handle."""

import pytest

from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    make_edge_case_rows,
    with_conflicting_columns,
)


@pytest.fixture(scope="session")
def odd_documents(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("corpus") / "documents.parquet")
    df = spark.createDataFrame(make_edge_case_rows(), DOCUMENT_SCHEMA)
    with_conflicting_columns(df).repartition(3).write.parquet(path)
    return spark.read.parquet(path)


@pytest.fixture(scope="session")
def no_documents(odd_documents):
    return odd_documents.limit(0)
