"""Incrementally merge new order lines into the user-product history table."""

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from foldwright.plans.baskets.history import pairs_with_last_order
from foldwright.plans.baskets.inputs import (
    LINE_SETS,
    list_line_files,
    read_line_files,
    read_orders,
)
from foldwright.runtime.workspace import scratch_path
from foldwright.sources.keyed_table import KeyedTable

HISTORY_SCHEMA = (
    "user_id BIGINT, product_id BIGINT, n_lines BIGINT, sum_cart_position BIGINT, "
    "last_order_number INT, last_order_id BIGINT, action STRING"
)
LEDGER_SCHEMA = "path STRING, form STRING, length BIGINT"

# Aggregates that keep the latest order when merging an existing row with an incoming row.
LAST_ORDER_AGGREGATES = {
    "last_order_number": "max(last_order_number)",
    "last_order_id": "max(struct(last_order_number, last_order_id)).last_order_id",
}


def open_history_table(spark: SparkSession, path: str) -> KeyedTable:
    """Open the history table at ``path``; it is empty until lines are merged into it."""
    return KeyedTable(spark, path, HISTORY_SCHEMA, ["user_id", "product_id"])


def _combined_action_agg(parts: str) -> str:
    """Build a SQL aggregate returning the action shared by all rows, or ``updated`` if mixed."""
    return (
        f"CASE count_if({parts} = 'kept') - count_if({parts} = 'inserted')"
        " WHEN count(*) THEN 'kept' WHEN -count(*) THEN 'inserted' ELSE 'updated' END"
    )


def merge_lines(
    table: KeyedTable, lines: DataFrame, orders: DataFrame, batch: str
) -> None:
    """Merge a named batch of lines into the history, skipping batches that are already merged.

    ``action`` records how the latest orders (the train lines) affected each row relative to the
    prior history: ``inserted``, ``updated`` or ``kept`` (unchanged).
    """
    if table.has_batch(batch):
        return
    batch_totals = pairs_with_last_order(
        lines,
        orders,
        n_lines="count(*)",
        sum_cart_position="sum(add_to_cart_order)",
        action=_combined_action_agg("if(line_set = 'prior', 'kept', 'inserted')"),
    ).selectExpr(
        "* EXCEPT (latest)",
        "int(latest.order_number) AS last_order_number",
        "latest.order_id AS last_order_id",
    )
    merge_aggregates = {
        "n_lines": "sum(n_lines)",
        "sum_cart_position": "sum(sum_cart_position)",
        **LAST_ORDER_AGGREGATES,
        "action": _combined_action_agg("action"),
    }
    table.merge(batch_totals, batch, merge_aggregates)


def history_merge(
    spark: SparkSession, location: str, output: str | None = None
) -> DataFrame:
    """Merge order line files added since the last run and return the updated history.

    New files are first recorded in a ledger under a batch id. Their prior lines and then their
    train lines are merged under that id, so the next run can resume an interrupted one without
    double counting. Raise ``ValueError`` if a file's size has changed since it was merged.
    """
    output_dir = output or scratch_path(spark, "history")
    table = open_history_table(spark, f"{output_dir}/user_products")
    ledger = KeyedTable(
        spark, f"{output_dir}/merged_files", LEDGER_SCHEMA, ["path"], buckets=1
    )
    orders = read_orders(spark, location)

    def merge_pending_batch() -> None:
        batch_id = ledger.last_batch()
        if batch_id and not table.has_batch(f"{batch_id}_{LINE_SETS[-1]}"):
            lines = read_line_files(ledger.read_last_batch())
            for line_set in LINE_SETS:
                filtered_lines = lines.filter(lines["line_set"] == line_set)
                merge_lines(table, filtered_lines, orders, f"{batch_id}_{line_set}")

    merge_pending_batch()
    new_files = list_line_files(spark, location).join(
        ledger.read(), ["path", "length"], "left_anti"
    )
    if not new_files.isEmpty():
        if changed_file := ledger.matching(new_files).first():
            raise ValueError(
                f"{changed_file.path} changed after it was merged; add lines as new files"
            )
        ledger.upsert(new_files, f"files_{uuid4().hex}")
        merge_pending_batch()
    return table.read()
