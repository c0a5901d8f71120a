"""DuckDB SQL for quantile edges and bins, shared by the listing and parcel reference queries."""

# Single-row subquery whose "edges" list bounds {parts} quantile bins of {value} over {rows}.
QUANTILE_EDGES = """(
    SELECT list_transform(range({parts} + 1), lambda i:
        sorted[i * top // {parts} + 1] + i * top % {parts} / {parts}
        * (sorted[least(i * top // {parts} + 1, top) + 1] - sorted[i * top // {parts} + 1])
    ) AS edges
    FROM (
        SELECT list(v ORDER BY v) AS sorted, count(*) - 1 AS top
        FROM (SELECT ({value})::DOUBLE AS v FROM {rows}) WHERE isfinite(v)
    )
)"""

# Zero-based bin index: the number of interior edges in {edges} strictly below {value}.
BIN_NUMBER = """
CASE WHEN {value} IS NOT NULL THEN len(list_filter({edges}[2:-2], lambda e: e < {value}))::INT END
"""
