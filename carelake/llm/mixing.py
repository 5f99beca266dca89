"""Mix data sources to target weights on a curriculum schedule, using only DataFrame operations.

Each source has a target word count and a schedule that defines how its weight changes during training. The integral of
the schedule is the source's cumulative demand. A document is scheduled at the time (`moment`) when that demand reaches
the document's offset in its source's stream, and a range sort on those times gives the training order.

Nothing is collected or sorted per source, so heavily skewed sources and any number of sources are supported.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carelake.functions.text import quoted
from carelake.llm.shuffling import with_shuffled_offsets
from carelake.llm.texts import word_count
from carelake.operators.ranking import add_global_row_number, top_k_per_key
from carelake.sources.scratch import materialize


def measure_documents(documents: DataFrame) -> DataFrame:
    """Return only `doc_id`, `source`, `text_hash` and `size` (word count, 0 for null text) for each row."""
    stat_columns = F.xxhash64("text").alias("text_hash"), word_count().alias("size")
    return materialize(documents.select("doc_id", "source", *stat_columns))


def assign_round_robin_weights(
    document_stats: DataFrame, weights: Sequence[float]
) -> DataFrame:
    """Return each `source` with its `source_size` and a round-robin `weight`, in code-point order with nulls last."""
    sizes = document_stats.groupBy("source").agg(F.sum("size").alias("source_size"))
    numbered = add_global_row_number(
        sizes, [F.col("source").asc_nulls_last()], "number"
    )
    weight = F.lit([float(weight) for weight in weights])[
        ((F.col("number") - 1) % len(weights)).cast("int")
    ]
    return numbered.select("source", "source_size", weight.alias("weight"))


def allocate_budget(sources: DataFrame, budget: float, max_epochs: int) -> DataFrame:
    """Add each source's `target`: its share, by `weight`, of `budget` times the total `source_size`.

    Each target is capped at `max_epochs` times its source's size. The excess is redistributed to the other sources by
    weight, until none exceeds its cap or all are capped.
    """
    cap = F.col("source_size") * float(max_epochs)
    weight = F.col("weight")
    words_per_weight, prev_n_capped = 0.0, -1
    while True:
        is_capped = cap <= weight * words_per_weight
        remaining_budget = F.sum("source_size") * budget - F.sum(
            F.when(is_capped, cap).otherwise(0)
        )
        n_capped, share = sources.agg(
            F.count_if(is_capped),
            F.try_divide(remaining_budget, F.sum(F.when(~is_capped, weight))),
        ).first()
        if n_capped <= prev_n_capped or share is None:
            return sources.withColumn("target", F.least(cap, weight * words_per_weight))
        words_per_weight, prev_n_capped = share, n_capped


def ramp_schedule(budget: float) -> Column:
    """Return a schedule that ramps from a source's natural share to its target share by the midpoint, then holds."""
    return F.array(F.col("source_size") * float(budget), "target", "target")


def plan_mix(document_stats: DataFrame, sources: DataFrame, seed: int = 0) -> DataFrame:
    """Add `source_size`, `target`, `moments` (the document's scheduled times in [0, 1]) and `taken` (words sampled).

    `sources` has one row per source, including null, with its `source_size`, `target` and `schedule`: two or more
    relative weights at evenly spaced times, linearly interpolated. A source's documents are shuffled by a seeded hash
    and repeated across epochs. Whole documents are sampled for as long as that brings the source closer to its target.

    Every row is returned, and duplicate rows are treated as separate documents. Documents with no words or from an
    unlisted source are never sampled. The plan is deterministic and independent of partitioning. Null ids get no
    special handling, and empty input gives an empty plan.
    """
    shuffle_key = F.xxhash64("doc_id", "text_hash", F.lit(seed))
    streams = with_shuffled_offsets(
        document_stats, "source", shuffle_key, F.col("size"), "words_before"
    )
    demands = materialize(
        _with_cumulative_demand(sources).withColumnRenamed("source", "listed")
    )
    joined = materialize(streams).join(
        demands, F.col("source").eqNullSafe(F.col("listed")), "left"
    )

    midpoint = F.col("words_before") + F.col("size") / 2
    epochs = F.when(
        F.col("size") > 0,
        F.ceil(F.try_divide(F.col("target") - midpoint, "source_size")),
    )
    scheduled_times = F.transform(
        F.array_repeat(midpoint, F.greatest(epochs, F.lit(0)).cast("int")),
        lambda offset, epoch: _invert_cumulative_demand(
            (offset + epoch * F.col("source_size")) / F.col("target")
        ),
    )
    planned = joined.select(
        *document_stats.columns,
        "source_size",
        "target",
        scheduled_times.alias("moments"),
    )
    return planned.withColumn("taken", F.col("size") * F.size("moments"))


def build_training_order(plan: DataFrame, *extra_columns: str) -> DataFrame:
    """Return one row per scheduled occurrence of a document, with its `moment` and 1-based `position`.

    Ties on `moment` are broken by source and id. `extra_columns` lists additional plan columns to keep.
    """
    samples = plan.select(
        "doc_id",
        "source",
        "text_hash",
        *extra_columns,
        F.explode("moments").alias("moment"),
    )
    return add_global_row_number(
        samples, ["moment", "source", "doc_id", "text_hash"], "position"
    )


def with_positions(plan: DataFrame) -> DataFrame:
    """Add each plan row's training `positions`, in ascending order."""
    rows = materialize(plan.withColumn("row", F.monotonically_increasing_id()))
    sorted_positions = F.sort_array(F.collect_list("position")).alias("positions")
    positioned = rows.join(
        build_training_order(rows, "row").groupBy("row").agg(sorted_positions),
        "row",
        "left",
    )
    return positioned.select(
        *plan.columns, F.coalesce("positions", F.array()).alias("positions")
    )


def apply_mix(documents: DataFrame, plan: DataFrame) -> DataFrame:
    """Repeat or drop documents according to the plan and range-sort them into training order, keeping all columns.

    Input rows are deduplicated on id, source and text before they are joined to the plan.
    """
    row = F.struct(*map(quoted, documents.columns)).alias("row")
    keyed = documents.select(
        row, "doc_id", "source", F.xxhash64("text").alias("text_hash")
    ).select(_document_key(), "row")
    samples = build_training_order(materialize(plan)).select(
        _document_key(), "position"
    )
    deduplicated = top_k_per_key(
        keyed, ["document"], [F.xxhash64(F.col("row").cast("string"))], 1, "rank"
    )
    return samples.join(deduplicated, "document").orderBy("position").select("row.*")


def _document_key() -> Column:
    return F.struct("doc_id", "source", "text_hash").alias("document")


def _with_cumulative_demand(sources: DataFrame) -> DataFrame:
    """Add `demand`, the cumulative trapezoidal integral of the schedule at each of its points."""
    demand = """aggregate(sequence(1, size(schedule) - 1), array(0D),
                          (areas, i) -> array_append(areas, areas[i - 1] + (schedule[i - 1] + schedule[i]) / 2))"""
    return sources.selectExpr(
        "source", "source_size", "target", "schedule", f"{demand} AS demand"
    )


def _invert_cumulative_demand(fraction: Column) -> Column:
    """Return the time at which a source reaches the given fraction of its total demand."""
    schedule = F.col("schedule")
    demand = F.col("demand")
    area = fraction * F.element_at(demand, -1)
    segment = F.greatest(
        F.size(F.filter(demand, lambda cumulative: cumulative < area)) - 1, F.lit(0)
    )
    remainder = area - demand[segment]
    start_weight = schedule[segment]
    slope = schedule[segment + 1] - schedule[segment]
    # Solve slope / 2 * x^2 + start_weight * x = remainder, in a form that is also valid when the slope is zero.
    weight_at_root = F.sqrt(
        F.greatest(start_weight * start_weight + 2 * slope * remainder, F.lit(0.0))
    )
    return (
        segment
        + F.coalesce(
            F.try_divide(2 * remainder, start_weight + weight_at_root), F.lit(0.0)
        )
    ) / (F.size(schedule) - 1)
