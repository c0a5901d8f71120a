"""Read predictions from multiple models, stored as a table or as one CSV file per model."""

import csv
import re
from collections.abc import Collection, Iterable, Mapping
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, when

from foldwright.functions.expressions import alias_columns
from foldwright.operators.joins import lookup_join
from foldwright.runtime import filesystem
from foldwright.runtime.workspace import materialize
from foldwright.sources.csv_files import match_header, read_csv_in_layout
from foldwright.sources.schemas import SCHEMAS, drop_fields
from foldwright.sources.tables import has_table, read_table


def discover_models(
    spark: SparkSession, folder: str, skip: Collection[str] = ()
) -> dict[str, str]:
    """Map each model name to its ``MODEL.csv`` file or directory directly under ``folder``.

    Ignores the model names in ``skip`` and any other files or subdirectories, such as the
    ``out`` directory that holds earlier blends.
    """
    if not filesystem.exists(spark, folder):
        raise FileNotFoundError(folder)
    paths = filesystem.find(spark, folder, "[!._]*.csv")
    model_paths = {
        filesystem.base_name(path).removesuffix(".csv"): path for path in paths
    }
    return {name: path for name, path in model_paths.items() if name not in skip}


def _read_file_headers(
    spark: SparkSession, model_paths: Mapping[str, str], column_names: Iterable[str]
) -> DataFrame:
    """Return the path (``_file``), ``model`` and first line (``header``) of each non-empty file.

    Lines containing none of ``column_names`` are replaced with an empty string, so partial
    aggregation collapses the data rows before the shuffle.
    """
    lines_df = spark.read.text(
        [filesystem.literal_glob(path) for path in model_paths.values()]
    )
    has_column_name = col("value").rlike(
        f"(?i){'|'.join(map(re.escape, column_names))}"
    )
    first_lines_df = (
        lines_df.filter("_metadata.file_block_start = 0 AND trim(value) <> ''")
        .select(
            *alias_columns(
                _file="_metadata.file_path", line="monotonically_increasing_id()"
            ),
            when(has_column_name, col("value")).otherwise("").alias("text"),
        )
        .groupBy("_file", "text")
        .agg(*alias_columns(line="min(line)"))
        .groupBy("_file")
        .agg(*alias_columns(header="min_by(text, line)"))
    )
    qualified_paths = [
        filesystem.qualify_path(spark, path) for path in model_paths.values()
    ]
    model_paths_df = spark.createDataFrame(
        pa.table({"model": list(model_paths), "path": qualified_paths})
    )
    # A model's path matches either the file itself or its parent directory.
    decoded_path_expr = (
        "regexp_replace(url_decode(replace(_file, '+', '%2B')), ':///', ':/')"
    )
    candidate_paths_df = first_lines_df.selectExpr(
        "*", f"{decoded_path_expr} AS own"
    ).selectExpr(
        "_file",
        "header",
        "explode(array(own, regexp_replace(own, '/[^/]*$', ''))) AS path",
    )
    return materialize(
        lookup_join(candidate_paths_df, model_paths_df, ["path"], "inner").drop("path")
    )


def read_model_files(
    spark: SparkSession,
    model_paths: Mapping[str, str],
    table_name: str,
    header_aliases: Mapping[str, str] | None = None,
) -> DataFrame:
    """Union the model files using a score table's schema, matching columns by header.

    A single job reads all headers, and models with the same header share one scan, so the job
    count and query plan size do not grow with the number of models.
    """
    file_schema = drop_fields(SCHEMAS[table_name], "model")
    output_columns = list(dict.fromkeys([*SCHEMAS[table_name].names, "model"]))
    empty_df = spark.createDataFrame([], f"{file_schema.toDDL()}, model STRING").select(
        *output_columns
    )
    if not model_paths:
        return empty_df
    files_df = _read_file_headers(
        spark, model_paths, [*file_schema.names, *(header_aliases or {}).values()]
    )
    headers_df = files_df.groupBy("model").agg(F.min("header").alias("header"))
    score_dfs = []
    for header, models in (
        headers_df.groupBy("header").agg(collect_list("model")).collect()
    ):
        group_paths = sorted(model_paths[model] for model in models)
        layout, columns = match_header(
            next(csv.reader([header])), file_schema, header_aliases, group_paths[0]
        )
        records_df = read_csv_in_layout(spark, group_paths, layout)
        score_dfs.append(
            records_df.select(*columns, col("_metadata.file_path").alias("_file"))
        )
    if not score_dfs:
        return empty_df
    return lookup_join(
        reduce(DataFrame.union, score_dfs), files_df.drop("header"), ["_file"]
    ).select(*output_columns)


def read_model_scores(
    spark: SparkSession,
    location: str,
    table_name: str,
    header_aliases: Mapping[str, str] | None = None,
    skip: Collection[str] = (),
) -> DataFrame:
    """Read the score table at ``location``, falling back to the per-model CSV files there."""
    if has_table(spark, location, table_name):
        return read_table(spark, location, table_name)
    model_paths = discover_models(spark, location, skip)
    if not model_paths:
        raise FileNotFoundError(
            f"neither {table_name}.parquet nor MODEL.csv files are in {location}"
        )
    return read_model_files(spark, model_paths, table_name, header_aliases)
