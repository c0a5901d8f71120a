"""Evaluation of scored candidates against the ground truth of the train orders."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, collect_set, count_if

from foldwright.functions.expressions import alias_columns
from foldwright.functions.metrics import binary_log_loss, f_score, log_loss
from foldwright.operators.joins import with_membership_flag
from foldwright.operators.selection import max_score_per_item
from foldwright.plans.baskets.inputs import read_lines, read_orders, read_scores
from foldwright.plans.baskets.lists import (
    CANDIDATE_CUTOFF,
    SCORE_COLUMNS,
    THRESHOLD,
    best_f1_lists,
)

BEST_THRESHOLD_TOLERANCE = 1e-10


def _build_product_outcomes(spark: SparkSession, location: str) -> DataFrame:
    """Return each train order's scored or reordered products with ``probability`` and ``is_true``.

    Every order also gets a null-product row so that no order is dropped. Rows are deduplicated
    before they are grouped by order, which bounds each group by the number of products.
    """
    orders = read_orders(spark, location, "train").select("order_id")
    reordered_lines = read_lines(spark, location, "train").filter("reordered = 1")
    return (
        read_scores(spark, location)
        .unionByName(reordered_lines, allowMissingColumns=True)
        .unionByName(orders, allowMissingColumns=True)
        .groupBy("order_id", "product_id")
        .agg(
            *alias_columns(
                probability="max(prediction)", is_true="count(reordered) > 0"
            )
        )
        .join(orders, "order_id", "left_semi")
    )


def _confusion_counts() -> list[Column]:
    """Derive ``tp``, ``fp`` and ``fn`` from set sizes, treating an empty set as one ``None`` item."""
    tp = "if(n_predicted = 0 AND n_true = 0, 1, n_hits)"
    return alias_columns(
        tp=tp, fp=f"greatest(n_predicted, 1) - {tp}", fn=f"greatest(n_true, 1) - {tp}"
    )


def order_f_scores(
    spark: SparkSession,
    location: str,
    *,
    threshold: float = THRESHOLD,
    beta: float = 2.0,
) -> DataFrame:
    """Compute F1 and F-beta of the thresholded predictions for each train order."""
    is_predicted = col("probability") > threshold
    is_true = col("is_true")
    return (
        _build_product_outcomes(spark, location)
        .groupBy("order_id")
        .agg(
            *alias_columns(
                n_predicted=count_if(is_predicted),
                n_true=count_if(is_true),
                n_hits=count_if(is_predicted & is_true),
            )
        )
        .select("order_id", *_confusion_counts())
        .select(
            "*",
            *alias_columns(
                f1=f_score("tp", "fp", "fn"), f_beta=f_score("tp", "fp", "fn", beta)
            ),
        )
    )


def best_f1_scores(
    spark: SparkSession, location: str, *, cutoff: float = CANDIDATE_CUTOFF
) -> DataFrame:
    """Compute the expected and actual F1 of the list that maximizes expected F1 per train order.

    The mean ``f1`` shows whether this selection outperforms the best fixed threshold, and its
    difference from the mean ``expected_f1`` shows how well the scores are calibrated.
    """
    orders = read_orders(spark, location, "train").select("order_id")
    scores = read_scores(spark, location).unionByName(orders, allowMissingColumns=True)
    ground_truth = (
        read_lines(spark, location, "train")
        .filter("reordered = 1")
        .groupBy("order_id")
        .agg(collect_set("product_id").alias("truth"))
    )
    hit_count_sql = "size(array_intersect(slice(candidates, 1, best_k), truth))"
    return (
        best_f1_lists(scores, cutoff)
        .join(orders.join(ground_truth, "order_id", "left"), "order_id")
        .selectExpr(
            "*", f"bigint(if(truth IS NULL, int(with_none), {hit_count_sql})) AS tp"
        )
        .selectExpr(
            "order_id",
            "expected_f1",
            "tp",
            "best_k + int(with_none) - tp AS fp",
            "coalesce(array_size(truth), 1) - tp AS fn",
        )
        .withColumn("f1", f_score("tp", "fp", "fn"))
    )


def threshold_sweep(spark: SparkSession, location: str) -> DataFrame:
    """Compute the mean F1 over all train orders for each threshold from 1 to 99 percent.

    An order's F1 changes only where the threshold crosses one of its scores. Each order therefore
    yields a few intervals of constant F1, which are aggregated before being exploded to thresholds.
    """
    # Find the highest threshold that each score exceeds; unscored rows start the top interval.
    nearest_percent = "int(rint(least(probability, 1) * 100))"
    max_threshold = (
        f"least({nearest_percent} - int(probability <= {nearest_percent} / 100), 99)"
    )
    desc_window = "OVER (PARTITION BY order_id ORDER BY highest DESC)"
    intervals = (
        _build_product_outcomes(spark, location)
        .groupBy(
            "order_id",
            *alias_columns(highest=f"if(probability IS NULL, 99, {max_threshold})"),
        )
        .agg(
            *alias_columns(
                scored="count(probability)",
                hits="count_if(is_true AND probability IS NOT NULL)",
                true_items="count_if(is_true)",
            )
        )
        .selectExpr(
            f"greatest(lead(highest) {desc_window} + 1, 1) AS lowest",
            "highest",
            f"sum(scored) {desc_window} AS n_predicted",
            f"sum(hits) {desc_window} AS n_hits",
            "sum(true_items) OVER (PARTITION BY order_id) AS n_true",
        )
        .filter("lowest <= highest")
        .select("*", *_confusion_counts())
        .groupBy("lowest", "highest")
        .agg(
            *alias_columns(
                f1=F.sum(f_score("tp", "fp", "fn")),
                orders="count(*)",
                none_orders="count_if(n_predicted = 0)",
            )
        )
    )
    is_near_best = f"t.mean_f1 >= array_max(curve.mean_f1) - {BEST_THRESHOLD_TOLERANCE}"
    return (
        intervals.selectExpr(
            "*", "explode(sequence(lowest, highest)) AS threshold_percent"
        )
        .groupBy("threshold_percent")
        .agg(
            *alias_columns(
                mean_f1="sum(f1) / sum(orders)", none_orders="sum(none_orders)"
            )
        )
        # The curve has only 99 points, so collect it into one row to compare them with the maximum.
        .agg(*alias_columns(curve="collect_list(struct(*))"))
        .selectExpr(
            "inline(curve)",
            f"array_min(filter(curve, t -> {is_near_best}).threshold_percent) AS best",
        )
        .selectExpr("* EXCEPT (best)", "threshold_percent = best AS is_best")
    )


def score_log_loss(spark: SparkSession, location: str) -> DataFrame:
    """Compute the log loss of the train orders' scored candidates and of a constant baseline."""
    scores = read_scores(spark, location).filter("prediction IS NOT NULL")
    orders = read_orders(spark, location, "train")
    labelled_scores = with_membership_flag(
        max_score_per_item(scores, *SCORE_COLUMNS).join(
            orders, "order_id", "left_semi"
        ),
        read_lines(spark, location, "train"),
        ["order_id", "product_id"],
        "label",
    )
    base_rate = avg("label")
    return labelled_scores.agg(
        *alias_columns(
            n_cases="count(*)",
            n_positive="count_if(label = 1)",
            mean_prediction="avg(probability)",
            log_loss=avg(binary_log_loss(col("label") == 1, "probability")),
            constant_log_loss=base_rate * log_loss(base_rate)
            + (1 - base_rate) * log_loss(1 - base_rate),
        )
    )
