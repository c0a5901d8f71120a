"""Data quality checks for numeric columns before model training."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, lit, posexplode

from foldwright.functions.expressions import alias_columns, quoted
from foldwright.functions.numeric import finite_or_null
from foldwright.operators.columns import double_columns


def profile_columns(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Return each column's null, NaN and infinite counts and its finite min, max and mean.

    Profiles every double column by default. The input is scanned once, and the query
    plan has the same size for any number of columns.
    """
    columns = double_columns(df) if columns is None else list(columns)
    values_sql = ", ".join(f"double({quoted(name)})" for name in columns)
    count_exprs = {
        "n_rows": "count(*)",
        "n_null": "count_if(value IS NULL)",
        "n_nan": "count_if(isnan(value))",
        "n_infinite": "count_if(abs(value) = double('inf'))",
    }
    stat_exprs = {
        "min_value": "min(finite)",
        "max_value": "max(finite)",
        "mean_value": "avg(finite)",
    }
    profiles = (
        df.selectExpr(f"posexplode(array({values_sql})) AS (place, value)")
        .withColumn("finite", finite_or_null("value"))
        .groupBy("place")
        .agg(*alias_columns(**count_exprs, **stat_exprs))
    )
    names_df = df.sparkSession.range(1).select(
        posexplode(lit(columns)).alias("place", "column_name")
    )
    return (
        names_df.join(broadcast(profiles), "place", "left")
        .fillna(0, list(count_exprs))
        .selectExpr("* EXCEPT (place)", "n_null + n_nan + n_infinite = 0 AS all_finite")
    )
