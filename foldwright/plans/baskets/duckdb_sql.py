"""DuckDB reference SQL that tests use to verify the results of the basket queries."""

_HISTORY = """
history AS (
    SELECT * FROM basket_lines JOIN basket_orders USING (order_id) WHERE line_set = 'prior'
)"""

_PRODUCT_REPEATS = """
product_repeats AS (
    SELECT product_id, count(*) AS prod_lines, sum(reordered)::BIGINT AS prod_reorders,
           count(*) FILTER (nth = 1) AS prod_first_buys,
           count(*) FILTER (nth = 2) AS prod_second_buys,
           prod_second_buys / prod_first_buys AS prod_reorder_prob,
           prod_reorders / prod_lines AS prod_reorder_ratio,
           1 + prod_reorders / prod_first_buys AS prod_reorder_times
    FROM (SELECT *, row_number() OVER (PARTITION BY user_id, product_id) AS nth FROM history)
    GROUP BY product_id
)"""

_USER_STATS = """
user_stats AS (
    SELECT *, user_total_products / nullif(user_total_orders, 0) AS user_average_basket
    FROM (
        SELECT user_id, max(order_number)::INT AS user_total_orders,
               coalesce(sum(days_since_prior_order), 0) AS user_sum_days,
               avg(days_since_prior_order) AS user_mean_days
        FROM basket_orders WHERE eval_set = 'prior' GROUP BY user_id
    ) JOIN (
        SELECT user_id, count(*) AS user_total_products,
               count(DISTINCT product_id) AS user_distinct_products,
               count(*) FILTER (reordered = 1) / nullif(count(*) FILTER (order_number > 1), 0)
                   AS user_reorder_ratio
        FROM history GROUP BY user_id
    ) USING (user_id)
)"""

PRODUCT_STATS = f"""
WITH {_HISTORY}, {_PRODUCT_REPEATS}
SELECT product_id, aisle_id, department_id,
       coalesce(prod_lines, 0) AS prod_lines, coalesce(prod_reorders, 0) AS prod_reorders,
       coalesce(prod_first_buys, 0) AS prod_first_buys,
       coalesce(prod_second_buys, 0) AS prod_second_buys,
       prod_reorder_prob, prod_reorder_ratio, prod_reorder_times
FROM basket_products LEFT JOIN product_repeats USING (product_id)
"""

USER_STATS = f"WITH {_HISTORY}, {_USER_STATS} SELECT * FROM user_stats"

USER_PRODUCT_STATS = f"""
WITH {_HISTORY}
SELECT user_id, product_id, count(*) AS up_order_count,
       min(order_number)::INT AS up_first_order_number,
       max(order_number)::INT AS up_last_order_number,
       sum(add_to_cart_order)::BIGINT AS sum_cart_position,
       avg(add_to_cart_order) AS up_average_cart_position,
       last(order_id ORDER BY order_number, order_id) AS last_order_id,
       last(order_dow ORDER BY order_number, order_id)::INT AS last_order_dow,
       last(order_hour_of_day ORDER BY order_number, order_id)::INT AS last_order_hour
FROM history GROUP BY user_id, product_id
"""

USER_PRODUCT_SETS = f"""
WITH {_HISTORY}
SELECT *, total_items / nb_orders AS average_basket
FROM (
    SELECT user_id, list_sort(list(DISTINCT product_id)) AS all_products,
           count(DISTINCT product_id) AS total_distinct_items, count(*) AS total_items
    FROM history GROUP BY user_id
) JOIN (
    SELECT user_id, count(*) AS nb_orders,
           avg(days_since_prior_order) AS average_days_between_orders
    FROM basket_orders GROUP BY user_id
) USING (user_id)
"""

PURCHASE_SEQUENCE = f"""
WITH {_HISTORY}
SELECT user_id, product_id,
       row_number() OVER (PARTITION BY user_id, product_id ORDER BY order_number, order_id)
           AS purchase_no,
       order_id, order_number::INT AS order_number
FROM history
"""

EXACT_BUYERS = f"""
WITH {_HISTORY}
SELECT product_id, count(*) AS n_lines, count(DISTINCT user_id) AS buyers
FROM history GROUP BY product_id
"""

LINES_WITH_PRODUCT_STATS = """
SELECT *, count(*) OVER product AS group_lines,
       (sum(reordered) OVER product)::BIGINT AS group_reorders,
       avg(add_to_cart_order) OVER product AS group_mean_position,
       count(*) FILTER (add_to_cart_order = 1) OVER product AS group_first_in_cart,
       count(DISTINCT order_id) OVER product AS group_orders
FROM basket_lines WINDOW product AS (PARTITION BY product_id, line_set)
"""

CANDIDATE_FEATURES = f"""
WITH {_HISTORY},
users AS (
    SELECT user_id, count(*) AS user_total_orders,
           avg(days_since_prior_order) AS user_average_days_between_orders
    FROM basket_orders GROUP BY user_id
),
items AS (
    SELECT user_id, count(*) AS user_total_items, count(DISTINCT product_id) total_distinct_items
    FROM history GROUP BY user_id
),
products AS (
    SELECT product_id, count(*) AS product_orders, sum(reordered)::BIGINT AS product_reorders
    FROM basket_lines WHERE line_set = 'prior' GROUP BY product_id
),
pairs AS (
    SELECT user_id, product_id, count(*) AS up_orders,
           avg(add_to_cart_order) AS up_average_pos_in_cart, max(order_number) AS last_number,
           last(order_hour_of_day ORDER BY order_number, order_id) AS last_hour
    FROM history GROUP BY user_id, product_id
)
SELECT o.order_id, p.product_id, eval_set,
       CASE WHEN eval_set = 'train' THEN EXISTS (
           FROM basket_lines l
           WHERE line_set = 'train' AND l.order_id = o.order_id AND l.product_id = p.product_id
       )::INT END AS label,
       user_total_orders, user_total_items, total_distinct_items,
       user_average_days_between_orders,
       user_total_items / user_total_orders AS user_average_basket,
       order_hour_of_day::INT AS order_hour_of_day,
       days_since_prior_order::DOUBLE AS days_since_prior_order,
       days_since_prior_order / nullif(user_average_days_between_orders, 0) AS days_since_ratio,
       aisle_id, department_id, product_orders, product_reorders,
       product_reorders / product_orders AS product_reorder_rate,
       up_orders, up_orders / user_total_orders AS up_orders_ratio, up_average_pos_in_cart,
       up_orders / user_total_orders AS up_reorder_rate,
       user_total_orders - last_number AS up_orders_since_last,
       least(abs(order_hour_of_day - last_hour), 24 - abs(order_hour_of_day - last_hour))::INT
           AS up_delta_hour_vs_last
FROM basket_orders o JOIN pairs p USING (user_id) JOIN users USING (user_id)
JOIN items USING (user_id) JOIN products USING (product_id)
LEFT JOIN basket_products USING (product_id)
WHERE eval_set IN ('train', 'test')
"""

WIDE_FEATURES = f"""
WITH {_HISTORY}, {_PRODUCT_REPEATS}, {_USER_STATS},
pairs AS (
    SELECT user_id, product_id, count(*) AS up_order_count,
           min(order_number)::INT AS up_first_order_number,
           max(order_number)::INT AS up_last_order_number,
           avg(add_to_cart_order) AS up_average_cart_position
    FROM history GROUP BY user_id, product_id
),
labels AS (
    SELECT user_id, product_id, max(reordered) AS label
    FROM basket_lines JOIN basket_orders USING (order_id) WHERE line_set = 'train' GROUP BY ALL
)
SELECT order_id, product_id, user_id, eval_set,
       days_since_prior_order::DOUBLE AS time_since_last_order,
       product_repeats.* EXCLUDE (product_id), user_stats.* EXCLUDE (user_id),
       pairs.* EXCLUDE (user_id, product_id),
       up_order_count / nullif(user_total_orders, 0) AS up_order_rate,
       user_total_orders - up_last_order_number AS up_order_since_last_order,
       up_order_count / nullif(user_total_orders - up_first_order_number + 1, 0)
           AS up_order_rate_since_first_order,
       CASE WHEN eval_set = 'train' THEN coalesce(label, 0)::INT END AS reordered
FROM basket_orders JOIN pairs USING (user_id) JOIN user_stats USING (user_id)
JOIN product_repeats USING (product_id) LEFT JOIN labels USING (user_id, product_id)
WHERE eval_set IN ('train', 'test')
"""

MERGED_HISTORY = """
SELECT user_id, product_id, count(*) AS n_lines,
       sum(add_to_cart_order)::BIGINT AS sum_cart_position,
       max(order_number)::INT AS last_order_number,
       last(order_id ORDER BY order_number, order_id) AS last_order_id,
       CASE WHEN bool_and(line_set = 'train') THEN 'inserted'
            WHEN bool_and(line_set = 'prior') THEN 'kept' ELSE 'updated' END AS action
FROM basket_lines JOIN basket_orders USING (order_id) GROUP BY user_id, product_id
"""

SPLIT_CHECK = """
WITH prior_ids AS (SELECT order_id FROM basket_lines WHERE line_set = 'prior'),
train_ids AS (SELECT order_id FROM basket_lines WHERE line_set = 'train'),
test_ids AS (SELECT order_id FROM basket_orders WHERE eval_set = 'test')
SELECT *, violations = 0 AS passed FROM (
    SELECT 'prior_and_train' AS check_name, count(*) AS violations
    FROM (FROM prior_ids INTERSECT FROM train_ids)
    UNION ALL SELECT 'prior_and_test', count(*) FROM (FROM prior_ids INTERSECT FROM test_ids)
    UNION ALL SELECT 'train_and_test', count(*) FROM (FROM train_ids INTERSECT FROM test_ids)
    UNION ALL SELECT 'unknown_order', count(*)
    FROM basket_lines ANTI JOIN basket_orders USING (order_id)
    UNION ALL SELECT 'unknown_product', count(*)
    FROM basket_lines ANTI JOIN basket_products USING (product_id)
    UNION ALL SELECT 'repeated_pair', count(*)
    FROM (SELECT 1 FROM basket_lines GROUP BY order_id, product_id HAVING count(*) > 1)
)
"""

TOP_PRODUCTS = """
SELECT order_id,
       row_number() OVER (PARTITION BY order_id ORDER BY probability DESC, product_id)::INT
           AS product_rank,
       product_id, probability
FROM (SELECT order_id, product_id, max(prediction) AS probability FROM basket_scores GROUP BY ALL)
WHERE probability IS NOT NULL QUALIFY product_rank <= 10
"""

THRESHOLD_LISTS = """
SELECT order_id, coalesce(string_agg(product_id, ' ' ORDER BY product_id), 'None') AS products,
       count(product_id)::INT AS n_products
FROM basket_orders
LEFT JOIN (SELECT DISTINCT order_id, product_id FROM basket_scores WHERE prediction > 0.22)
USING (order_id)
WHERE eval_set = 'test' GROUP BY order_id
"""

# Confusion counts per train order and threshold. Requires a "thresholds" CTE with a "percent" column.
_CONFUSION_COUNTS = """
judged AS (SELECT order_id, percent FROM basket_orders, thresholds WHERE eval_set = 'train'),
truth AS (
    SELECT DISTINCT j.order_id, percent, coalesce(product_id::VARCHAR, 'None') AS item
    FROM judged j LEFT JOIN basket_lines l
    ON l.order_id = j.order_id AND line_set = 'train' AND reordered = 1
),
predicted AS (
    SELECT DISTINCT j.order_id, percent, coalesce(product_id::VARCHAR, 'None') AS item
    FROM judged j LEFT JOIN basket_scores s
    ON s.order_id = j.order_id AND prediction > percent / 100
),
confusion AS (
    SELECT order_id, percent, count(*) FILTER (truth.item = predicted.item) AS tp,
           count(*) FILTER (truth.item IS NULL) AS fp,
           count(*) FILTER (predicted.item IS NULL) AS fn,
           count(*) FILTER (predicted.item = 'None') AS says_none
    FROM truth FULL JOIN predicted USING (order_id, percent, item) GROUP BY ALL
)"""

ORDER_F_SCORES = f"""
WITH thresholds AS (SELECT 22 AS percent), {_CONFUSION_COUNTS}
SELECT order_id, tp, fp, fn, 2 * tp / (2 * tp + fp + fn) AS f1,
       5 * tp / (5 * tp + fp + 4 * fn) AS f_beta
FROM confusion
"""

THRESHOLD_SWEEP = f"""
WITH thresholds AS (SELECT range::INT AS percent FROM range(1, 100)), {_CONFUSION_COUNTS},
curve AS (
    SELECT percent AS threshold_percent, avg(2 * tp / (2 * tp + fp + fn)) AS mean_f1,
           sum(says_none)::BIGINT AS none_orders
    FROM confusion GROUP BY percent
)
SELECT *, threshold_percent = (
    SELECT min(threshold_percent) FROM curve
    WHERE mean_f1 >= (SELECT max(mean_f1) FROM curve) - 1e-10
) AS is_best
FROM curve
"""

SCORE_LOG_LOSS = """
WITH cases AS (
    SELECT max(prediction) AS p, EXISTS (
        FROM basket_lines l
        WHERE line_set = 'train' AND l.order_id = s.order_id AND l.product_id = s.product_id
    ) AS positive
    FROM basket_scores s JOIN basket_orders USING (order_id)
    WHERE eval_set = 'train' AND prediction IS NOT NULL GROUP BY s.order_id, s.product_id
)
SELECT count(*) AS n_cases, count(*) FILTER (positive) AS n_positive, avg(p) AS mean_prediction,
       avg(-ln(greatest(if(positive, p, 1 - p), 1e-15))) AS log_loss,
       avg(-ln(greatest(if(positive, base, 1 - base), 1e-15))) AS constant_log_loss
FROM (SELECT *, avg(positive::INT) OVER () AS base FROM cases)
"""

ORDER_CONTENTS = """
SELECT order_id, user_id, eval_set, count(product_id) AS n_lines,
       count(DISTINCT product_id) AS n_products,
       count(DISTINCT product_id) FILTER (reordered = 1) AS n_reordered
FROM basket_orders LEFT JOIN basket_lines USING (order_id)
GROUP BY ALL
"""
