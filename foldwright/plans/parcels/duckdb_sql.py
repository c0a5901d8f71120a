"""Reference DuckDB SQL used by tests to verify the parcel queries."""

from foldwright.plans.quantile_sql import BIN_NUMBER, QUANTILE_EDGES
from foldwright.plans.score_sql import MODEL_AGREEMENT
from foldwright.sources.schemas import MONTH_COLUMNS, PARCEL_ATTRIBUTES

_FINITE_ATTRIBUTES = ", ".join(
    f"if(isfinite({name}), {name}, NULL) AS {name}" for name in PARCEL_ATTRIBUTES
)
_FINITE_PARCELS_CTE = f"finite AS (SELECT parcelid, {_FINITE_ATTRIBUTES} FROM parcels)"
_IMPUTED_ATTRIBUTES = ", ".join(
    f"coalesce({name}, -1) AS {name}"
    for name in PARCEL_ATTRIBUTES
    if name != "fireplacecnt"
)
_OUTLIER_FILTER = "logerror > -0.21 AND logerror < 0.27"

COLUMN_PROFILE = " UNION ALL ".join(f"""
    SELECT '{name}' AS column_name, count(*) AS n_rows, count(*) FILTER (v IS NULL) AS n_null,
           count(*) FILTER (isnan(v)) AS n_nan, count(*) FILTER (isinf(v)) AS n_infinite,
           min(v) FILTER (isfinite(v)) AS min_value, max(v) FILTER (isfinite(v)) AS max_value,
           avg(v) FILTER (isfinite(v)) AS mean_value, n_null + n_nan + n_infinite = 0 AS all_finite
    FROM (SELECT {name} AS v FROM parcels)
    """ for name in PARCEL_ATTRIBUTES)

_CODES = ", ".join(
    f"(dense_rank() OVER (ORDER BY {name} NULLS FIRST) - 1)::INT AS {name}_code"
    for name in ("regionidcity", "yearbuilt", "grid", "city")
)

PARCEL_FEATURES = f"""
WITH {_FINITE_PARCELS_CTE}
SELECT parcelid, bedbathratio, city, grid, {_CODES}
FROM (
    SELECT finite.*, bedroomcnt / nullif(bathroomcnt, 0) AS bedbathratio,
           printf('%.0f', floor(abs(rawcensustractandblock)))[:4]::INT AS city,
           chr(97 + {BIN_NUMBER.format(value="longitude", edges="east.edges")})
           || chr(97 + {BIN_NUMBER.format(value="latitude", edges="north.edges")}) AS grid
    FROM finite, {QUANTILE_EDGES.format(value="longitude", parts=20, rows="parcels")} east,
         {QUANTILE_EDGES.format(value="latitude", parts=20, rows="parcels")} north
)
"""

TAX_BINS = f"""
WITH {_FINITE_PARCELS_CTE}
SELECT parcelid, {BIN_NUMBER.format(value="taxamount", edges="by_width.edges")} AS width_bin,
       {BIN_NUMBER.format(value="taxamount", edges="by_count.edges")} AS quantile_bin
FROM finite, {QUANTILE_EDGES.format(value="taxamount", parts=12, rows="parcels")} by_count, (
    SELECT [low + i * (high - low) / 12 FOR i IN range(13)] AS edges
    FROM (SELECT min(taxamount) AS low, max(taxamount) AS high FROM finite)
) by_width
"""

TRAINING_SET = f"""
WITH {_FINITE_PARCELS_CTE}
SELECT parcelid, logerror, coalesce(year(transactiondate), -1)::INT AS sale_year,
       coalesce(month(transactiondate), -1)::INT AS sale_month,
       coalesce(quarter(transactiondate), -1)::INT AS sale_quarter, {_IMPUTED_ATTRIBUTES}
FROM parcel_sales JOIN finite USING (parcelid) WHERE {_OUTLIER_FILTER} AND finite.bedroomcnt < 8
"""

SCORING_FRAME = f"""
WITH {_FINITE_PARCELS_CTE}
SELECT parcelid, make_date(sale_year, sale_month, 1) AS score_date, sale_year, sale_month,
       4 AS sale_quarter, {_IMPUTED_ATTRIBUTES}
FROM finite, (SELECT unnest([2016, 2017]) AS sale_year), (SELECT unnest([10, 11, 12]) AS sale_month)
"""

ORDERED_SPLIT = f"""
SELECT row_number() OVER (ORDER BY transactiondate NULLS LAST, parcelid, logerror) AS row_no,
       parcelid, transactiondate, logerror,
       if(row_no <= count(*) OVER () * 9 // 10, 'train', 'valid') AS role
FROM parcel_sales WHERE {_OUTLIER_FILTER}
"""

MEAN_ENSEMBLE = f"""
SELECT parcelid, count(*) AS n_models, {", ".join(f"avg({m}) AS {m}" for m in MONTH_COLUMNS)}
FROM (SELECT DISTINCT * FROM parcel_scores) GROUP BY parcelid
"""

_WEIGHTED_MONTHS = ", ".join(f"""
    0.4 * avg({month}) FILTER (model = 'depthwise')
    + 0.5944 * avg({month}) FILTER (model = 'leafwise')
    + 0.055 * avg({month}) FILTER (model = 'linear') + 0.0056 * 0.0115 AS {month}
    """ for month in MONTH_COLUMNS)

WEIGHTED_BLEND = f"""
SELECT parcelid, {_WEIGHTED_MONTHS}
FROM parcel_scores WHERE model IN ('depthwise', 'leafwise', 'linear') GROUP BY parcelid
"""

MODEL_ERRORS = """
WITH matches AS (
    SELECT model, month[2:]::INT AS sale_month, abs(logerror - prediction) AS miss, logerror
    FROM (
        UNPIVOT (SELECT DISTINCT * FROM parcel_scores) ON COLUMNS('^m[0-9]')
        INTO NAME month VALUE prediction
    ) JOIN parcel_sales USING (parcelid)
    WHERE month = strftime(transactiondate, 'm%Y%m') AND logerror IS NOT NULL
)
SELECT model, sale_month, count(*) AS n_sales, avg(miss) AS mae,
       avg(abs(logerror - 0.0115)) AS baseline_mae,
       (SELECT avg(miss) FROM matches other WHERE other.model = matches.model) AS model_mae
FROM matches GROUP BY model, sale_month
"""

OCTOBER_AGREEMENT = MODEL_AGREEMENT.format(
    table="parcel_scores", key="parcelid", column="m201610"
)
