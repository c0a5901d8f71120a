"""Mix sources to target weights using pivotal sampling (dependent rounding).

A source with a sampling rate of 2.4 contributes two copies of each document, plus a third with
probability 0.4. Independent Bernoulli draws would miss the target by a random amount. Instead,
undecided documents are paired and probability mass, measured in words, is transferred between them
until one reaches 0 or 1. This preserves each document's inclusion probability in expectation and
the pair's total mass exactly.

Sampling runs as a tree reduction. Each node resolves all but one of its documents and passes that
residual to its parent. Node size is bounded, so a source of any size is distributed across the
cluster. Node assignments and random draws are derived from document hashes, so the mix is
deterministic across file layouts and retries. The residual at a source's root cannot be paired, so
it contributes a partial copy with the corresponding fraction of its words.
"""

from collections.abc import Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count_if,
    expr,
    get,
    least,
    lit,
    when,
)

from foldwright.functions.expressions import alias_columns
from foldwright.llm.rows import (
    ROW_KEY_COLUMNS,
    wrap_rows,
    column,
    row_key,
    unwrap_rows,
    uniform,
)
from foldwright.llm.texts import first_words, word_count
from foldwright.operators.joins import join_on, lookup_join
from foldwright.operators.ordering import with_positions
from foldwright.runtime.workspace import materialize, working_tables

TREE_FAN_IN = 1024


def assign_cyclic_weights(
    documents: DataFrame, cycle: Sequence[float], source_column: str = "source"
) -> DataFrame:
    """Assign each ``source`` a ``weight`` round-robin from ``cycle``.

    Sources are ordered by code point, nulls last.
    """
    sources_df = documents.select(column(source_column).alias("source")).distinct()
    cycle_index = (col("position") % len(cycle)).cast("int")
    return with_positions(sources_df, [asc_nulls_last("source")]).select(
        "source",
        get(lit([float(weight) for weight in cycle]), cycle_index).alias("weight"),
    )


def with_targets(sources: DataFrame, total_share: float, max_copies: int) -> DataFrame:
    """Add a ``target`` size for each source, based on its ``source_size`` and ``weight``.

    A budget of ``total_share`` times the total size is allocated by weight. Each target is capped
    at ``max_copies`` times its source's size, and the excess is redistributed among the remaining
    sources until none exceeds its cap.
    """
    cap = (col("source_size") * max_copies).cast("double")
    words_per_weight, prev_num_capped = 0.0, None
    while True:
        is_capped = cap <= col("weight") * words_per_weight
        total, allocated, uncapped_weight, num_capped = sources.agg(
            F.sum("source_size"),
            F.sum(when(is_capped, cap).otherwise(0.0)),
            F.sum(when(~is_capped, col("weight"))),
            count_if(is_capped),
        ).first()
        if not uncapped_weight or num_capped == prev_num_capped:
            return sources.withColumn(
                "target", least(cap, col("weight") * words_per_weight)
            )
        words_per_weight = max(
            words_per_weight, (total * total_share - allocated) / uncapped_weight
        )
        prev_num_capped = num_capped


def pivotal_sample(
    probs: Sequence[float], masses: Sequence[int], draws: Sequence[float]
) -> list[float]:
    """Round inclusion probabilities pairwise, in order, until all but at most one are 0 or 1."""
    probs, pivot = list(probs), None
    for current, draw in enumerate(draws):
        if not 0 < probs[current] < 1:
            continue
        if pivot is None:
            pivot = current
            continue
        expected_mass = {i: probs[i] * masses[i] for i in (pivot, current)}
        slack = {i: (1 - probs[i]) * masses[i] for i in (pivot, current)}
        gain = min(slack[pivot], expected_mass[current])
        loss = min(slack[current], expected_mass[pivot])
        # Choose the direction with probabilities that make the expected transfer zero.
        receiver, donor = (
            (pivot, current) if draw * (gain + loss) < loss else (current, pivot)
        )
        if expected_mass[donor] < slack[receiver]:
            probs[receiver] = min(
                1.0, probs[receiver] + expected_mass[donor] / masses[receiver]
            )
            probs[donor], residual = 0.0, receiver
        else:
            probs[donor] = (expected_mass[donor] - slack[receiver]) / masses[donor]
            probs[receiver], residual = 1.0, donor
        pivot = residual if 0 < probs[residual] < 1 else None
    return probs


def _sample_node(members: pa.Table) -> pa.Table:
    # Process large documents first so the residual tends to be a small one.
    members = members.sort_by(
        [("mass", "descending"), *((name, "ascending") for name in ROW_KEY_COLUMNS)]
    )
    probs = pivotal_sample(
        *(members[name].to_numpy().tolist() for name in ("chance", "mass", "draw"))
    )
    return members.set_column(
        members.column_names.index("chance"), "chance", pa.array(probs)
    )


def _sample_extra_copies(pending_df: DataFrame, fan_in: int, seed: int) -> DataFrame:
    """Return the row key and final ``chance`` of each document selected for an extra copy.

    ``chance`` is 1, except for the fractional residual at the root of a source's tree. The input
    column ``nodes`` is the number of nodes for the document's source at the current tree level.
    """
    samples = []
    with working_tables(pending_df.sparkSession) as store:
        while not samples or not pending_df.isEmpty():
            level_df = pending_df.withColumn(
                "draw", uniform(*ROW_KEY_COLUMNS, lit(seed), lit(len(samples)))
            )
            rounded_df = store(
                level_df.groupBy("source", "node").applyInArrow(
                    _sample_node, level_df.schema
                )
            )
            selected_df = rounded_df.filter("chance = 1 OR nodes = 1 AND chance > 0")
            samples.append(selected_df.select(*ROW_KEY_COLUMNS, "chance"))
            pending_df = rounded_df.filter(
                "nodes > 1 AND chance > 0 AND chance < 1"
            ).withColumns(
                {
                    "node": expr(f"node DIV {fan_in}"),
                    "nodes": expr(f"ceil(nodes / {fan_in})"),
                }
            )
        return materialize(reduce(DataFrame.union, samples))


def _build_mix_plan(
    documents: DataFrame,
    weights: DataFrame,
    id_column: str,
    text_column: str,
    source_column: str,
    *,
    total_share: float = 1.0,
    max_copies: int = 3,
    seed: int = 0,
    fan_in: int = TREE_FAN_IN,
) -> tuple[DataFrame, DataFrame]:
    """Return per-row metadata (key, id, source, size) and the allocation for each distinct key."""
    if fan_in < 2 or total_share < 0 or max_copies < 1:
        raise ValueError(
            "fan_in must be 2 or more, max_copies 1 or more, total_share 0 or more"
        )
    metadata_df = documents.select(
        *alias_columns(**row_key(id_column, text_column, source_column)),
        *alias_columns(id=column(id_column), source=column(source_column)),
        word_count(column(text_column)).alias("size"),
    )
    weight_sums_df = weights.groupBy("source").agg(F.sum("weight").alias("weight"))
    with working_tables(documents.sparkSession) as store:
        rows_df = materialize(metadata_df)
        sizes_df = rows_df.groupBy("source").agg(
            *alias_columns(source_size="sum(size)", nodes=f"ceil(count(*) / {fan_in})")
        )
        weighted_df = join_on(
            sizes_df, weight_sums_df, ["source"], "left", match_nulls=True
        ).withColumn("weight", expr("greatest(nanvl(double(weight), 0D), 0D)"))
        targets_df = with_targets(store(weighted_df), total_share, max_copies)
        units_df = rows_df.groupBy(*ROW_KEY_COLUMNS, "source").agg(
            *alias_columns(mass="sum(size)", each="max(size)")
        )
        rates_df = store(
            lookup_join(
                units_df, targets_df, ["source"], match_nulls=True, key_source=rows_df
            ).withColumn("rate", expr("IF(mass > 0, target / source_size, 0D)"))
        )
        pending_df = rates_df.filter("rate > floor(rate)").selectExpr(
            *ROW_KEY_COLUMNS,
            "source",
            "mass",
            "nodes",
            f"pmod(xxhash64(mark, rank, {seed}), nodes) AS node",
            "rate - floor(rate) AS chance",
        )
        extra_copies_df = _sample_extra_copies(pending_df, fan_in, seed)
        allocations_df = rates_df.join(
            extra_copies_df, list(ROW_KEY_COLUMNS), "left"
        ).selectExpr(
            *(*ROW_KEY_COLUMNS, "source_size", "target"),
            "each * floor(rate) + bigint(round(each * coalesce(chance, 0))) AS taken",
            "int(taken DIV greatest(each, 1)) AS copies",
            "taken - copies * each AS part",
        )
        return rows_df, materialize(allocations_df)


def plan_mix(
    documents: DataFrame,
    weights: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    source_column: str = "source",
    **settings,
) -> DataFrame:
    """Return the sampling plan, with one row per input row.

    The output has the id and source columns, the word counts ``size``, ``source_size``, ``target``
    and ``taken``, and the number of full ``copies``. At most one document per source also
    contributes a partial copy, so each source meets its target to the nearest word.

    Documents are paired in descending size order, with ties broken by id. A null source is treated
    as a separate source, and null ids are allowed. Words are counted over the full text; null texts
    and texts with no words have size 0 and no copies. Rows with the same id, text and source all
    count and are rounded together as one larger document. Other columns are ignored, and empty
    input yields an empty result.

    Args:
        weights: ``source`` and ``weight`` columns. Sources without a positive weight are excluded.
        settings: ``total_share`` (1.0) and ``max_copies`` (3), see :func:`with_targets`;
            ``seed`` (0); ``fan_in``, the target number of documents per tree node.
    """
    rows_df, allocations_df = _build_mix_plan(
        documents, weights, id_column, text_column, source_column, **settings
    )
    return lookup_join(rows_df, allocations_df, ROW_KEY_COLUMNS, "inner").select(
        col("id").alias(id_column),
        col("source").alias(source_column),
        *("size", "source_size", "target", "taken", "copies"),
    )


def mix_sources(
    documents: DataFrame,
    weights: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    source_column: str = "source",
    **settings,
) -> DataFrame:
    """Resample rows according to :func:`plan_mix`, preserving all columns.

    A partial copy is emitted as an additional row with its text truncated to the leading words.
    """
    _, allocations_df = _build_mix_plan(
        documents, weights, id_column, text_column, source_column, **settings
    )
    rows_df = wrap_rows(documents, **row_key(id_column, text_column, source_column))
    sampled_df = rows_df.join(
        allocations_df.filter("taken > 0").select(*ROW_KEY_COLUMNS, "copies", "part"),
        list(ROW_KEY_COLUMNS),
    )
    copies_df = sampled_df.selectExpr(
        "*", "explode(sequence(1, copies + int(part > 0))) AS number"
    )
    full_text = col("row")[text_column]
    text = when(expr("number > copies"), first_words(full_text, col("part"))).otherwise(
        full_text
    )
    return unwrap_rows(copies_df, {text_column: text})
