"""DuckDB reference queries that tests use to validate the output of the streaming jobs."""

PRODUCT_POPULARITY = """
SELECT product_id, aisle_id, department_id, count(*) AS product_orders,
       sum(reordered)::BIGINT AS product_reorders, avg(reordered) AS product_reorder_rate
FROM basket_lines LEFT JOIN basket_products USING (product_id)
WHERE line_set = 'prior' GROUP BY ALL
"""

USER_PRODUCT_HISTORY = """
SELECT user_id, product_id, count(DISTINCT order_id) AS n_orders,
       min(order_number)::INT AS first_order_number, max(order_number)::INT AS last_order_number,
       last(order_id ORDER BY order_number, order_id) AS last_order_id
FROM basket_lines JOIN basket_orders USING (order_id) GROUP BY user_id, product_id
"""

ENCODED_LISTINGS = """
WITH train AS (
    SELECT *, (interest_level = 'low')::INT AS low, (interest_level = 'medium')::INT AS medium,
           (interest_level = 'high')::INT AS high
    FROM listings WHERE interest_level IS NOT NULL
),
managers AS (
    SELECT manager_id, count(*) AS n, avg(low) AS low, avg(medium) AS medium, avg(high) AS high
    FROM train GROUP BY manager_id
)
SELECT listing_id, coalesce(n, 0) AS manager_listings,
       coalesce(low, (SELECT avg(low) FROM train)) AS manager_low,
       coalesce(medium, (SELECT avg(medium) FROM train)) AS manager_medium,
       coalesce(high, (SELECT avg(high) FROM train)) AS manager_high,
       usual - price AS bedrooms_value
FROM listings LEFT JOIN managers USING (manager_id)
LEFT JOIN (SELECT bedrooms, median(price) AS usual FROM train GROUP BY bedrooms) USING (bedrooms)
WHERE interest_level IS NULL
"""

MANAGER_WEEKLY_INTEREST = """
SELECT manager_id, date_trunc('week', created)::DATE AS week_start,
       count(*) FILTER (interest_level = 'low') AS n_low,
       count(*) FILTER (interest_level = 'medium') AS n_medium,
       count(*) FILTER (interest_level = 'high') AS n_high
FROM listings WHERE manager_id IS NOT NULL AND created IS NOT NULL AND interest_level IS NOT NULL
GROUP BY ALL
"""

MEAN_LISTING_SCORES = """
SELECT listing_id, count(*) AS n_models, avg(low) AS low, avg(medium) AS medium, avg(high) AS high
FROM (SELECT DISTINCT * FROM listing_scores) GROUP BY listing_id
"""
