"""DuckDB SQL for model agreement, shared by the listing and parcel reference queries."""

# Pairwise correlations of {column} between the models in {table}, joined on {key}.
MODEL_AGREEMENT = """
WITH scores AS (SELECT DISTINCT model, {key} AS id, {column} AS score FROM {table}),
models AS (SELECT DISTINCT model FROM scores),
shared AS (
    SELECT a.model AS model_a, b.model AS model_b, count(*) AS n,
           CASE WHEN min(a.score) < max(a.score) AND min(b.score) < max(b.score)
                THEN corr(a.score, b.score) END AS correlation
    FROM scores a JOIN scores b USING (id)
    WHERE a.score IS NOT NULL AND b.score IS NOT NULL GROUP BY ALL
),
matrix AS (
    SELECT a.model AS model_a, b.model AS model_b, coalesce(n, 0) AS n, correlation,
           avg(correlation) OVER (PARTITION BY a.model) AS model_mean
    FROM models a JOIN models b ON true
    LEFT JOIN shared ON shared.model_a = a.model AND shared.model_b = b.model
)
SELECT *, (SELECT avg(model_mean) FROM matrix WHERE model_a = model_b) AS overall_mean FROM matrix
"""
