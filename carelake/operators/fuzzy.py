"""An exact join on Levenshtein distance of at most 2, using blocking keys to avoid comparing all pairs.

Each target is split into equal segments. Two edits affect at most two segments, so a matching probe is identical
outside two masked segments. The unmasked text forms the blocking key, giving a fixed number of keys per string
regardless of length. Hot keys, such as those from long addresses that differ only in their first word, are
refined by repeating the split on the differing part of the masked text until no hot keys remain.
"""

from functools import reduce
from itertools import combinations, product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carelake.operators.joins import find_hot_keys
from carelake.operators.sizing import fits_broadcast, repartition_if_small
from carelake.sources.scratch import materialize

MAX_EDITS = 2
_SEGMENTS = 6


def match_within_two_edits(
    probes: DataFrame, targets: DataFrame, max_block_size: int = 64
) -> DataFrame:
    """Return (probe, target, distance) pairs within two edits, given `probe` and `target` columns of distinct strings.

    A blocking key shared by more than `max_block_size` targets is refined instead of being joined.
    """
    probes = probes.selectExpr("probe AS text", "0L AS key", "probe AS rest")
    targets = targets.selectExpr("target AS text", "0L AS key", "target AS rest")
    candidates = []
    while True:
        probes = _generate_blocking_keys(
            repartition_if_small(probes), growth=(-1, 0, 1)
        )
        targets = materialize(_generate_blocking_keys(targets, growth=(0,)))
        # Once at most two characters differ, everything in the block is a true match and it cannot be split further.
        hot_keys = find_hot_keys(
            targets.filter(f"length(rest) > {MAX_EDITS}"), ["key"], max_block_size
        )
        joinable_targets = (
            targets if hot_keys is None else targets.join(hot_keys, "key", "left_anti")
        )
        candidates.append(_join_on_blocking_key(probes, joinable_targets))
        if hot_keys is None:
            break
        hot_blocks = materialize(
            _describe_crowds(targets.join(hot_keys, "key", "left_semi"))
        )
        probes, targets = (
            materialize(_refine_hot_keys(df, hot_blocks)) for df in (probes, targets)
        )
    distinct_pairs = reduce(DataFrame.union, candidates).distinct()
    return distinct_pairs.withColumn(
        "distance", F.levenshtein("probe", "target", MAX_EDITS)
    ).filter("distance >= 0")


def _join_on_blocking_key(probes: DataFrame, targets: DataFrame) -> DataFrame:
    targets = _as_build_side(targets.selectExpr("key", "text AS target"))
    return probes.selectExpr("key", "text AS probe").join(targets, "key").drop("key")


def _as_build_side(materialized: DataFrame) -> DataFrame:
    """Add a join hint so the probes are never broadcast, since Spark's size estimate ignores their row explosion."""
    return materialized.hint("broadcast" if fits_broadcast(materialized) else "merge")


def _describe_crowds(targets: DataFrame) -> DataFrame:
    """Return a hash of each block's `members` and the lengths of their common prefix (`front`) and suffix (`back`)."""

    def common_prefix_length(text_expr: str) -> Column:
        prefixes_match = f"left(min({text_expr}), size) = left(max({text_expr}), size)"
        return F.expr(
            f"size(filter(sequence(1, min(length(rest))), size -> {prefixes_match}))"
        )

    members_hash = F.bit_xor(F.xxhash64("text")).alias("members")
    return targets.groupBy("key").agg(
        members_hash,
        common_prefix_length("rest").alias("front"),
        common_prefix_length("reverse(rest)").alias("back"),
    )


def _refine_hot_keys(df: DataFrame, hot_blocks: DataFrame) -> DataFrame:
    """Return hot-key rows with the common prefix and suffix trimmed. Equal trimming never increases edit distance.

    The same block can appear under several masks. Rekeying it by its member hash deduplicates those copies.
    """
    trim_expr = "substr(rest, front + 1, length(rest) - front - back) AS rest"
    return (
        df.join(_as_build_side(hot_blocks), "key")
        .selectExpr("text", "members AS key", trim_expr)
        .distinct()
    )


def _generate_blocking_keys(df: DataFrame, growth: tuple[int, ...]) -> DataFrame:
    """Emit one row per pair of masked segments, keyed by the unmasked text, with the masked text as the new `rest`.

    `growth` lists each masked segment's allowed length change relative to the target: an edit adds -1, 0 or 1 characters.
    """
    mask_structs = ", ".join(
        f"({first} AS first, {second} AS second, {first_delta} AS grow_first, {first_delta + second_delta} AS grow_both)"
        for (first, second), first_delta, second_delta in product(
            combinations(range(_SEGMENTS), 2), growth, growth
        )
    )

    def segment_offset(segment: str) -> str:
        return f"int(({segment}) * target_length div {_SEGMENTS})"

    return (
        df.selectExpr("*", "length(rest) AS length", f"inline(array({mask_structs}))")
        .selectExpr("*", "bigint(length - grow_both) AS target_length")
        .selectExpr(
            "*",
            f"{segment_offset('first')} AS open_first",
            f"{segment_offset('first + 1')} + grow_first AS close_first",
            f"{segment_offset('second')} + grow_first AS open_second",
            f"{segment_offset('second + 1')} + grow_both AS close_second",
        )
        .filter(
            "target_length >= 0 AND open_first <= close_first AND open_second <= close_second"
        )
        .selectExpr(
            "text",
            """xxhash64(key, target_length, first, second, left(rest, open_first),
                        substr(rest, close_first + 1, open_second - close_first),
                        substr(rest, close_second + 1)) AS key""",
            """substr(rest, open_first + 1, close_first - open_first)
               || substr(rest, open_second + 1, close_second - open_second) AS rest""",
        )
    )
