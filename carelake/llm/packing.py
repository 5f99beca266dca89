"""Pack tokenised documents into training sequences, with few splits and little padding.

The planner receives only a histogram of piece lengths, which it solves as a cutting-stock problem. Pieces of each
length are then ranked, and each piece's sequence is computed from its rank. Every pattern is distributed evenly across
the sequence ids, so the sequences follow the order in which the documents were ranked.
"""

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_type

from carelake.functions.text import quoted
from carelake.llm.arrays import each, batch_by_weight, slices
from carelake.llm.cutting_stock import Pattern, plan_bins
from carelake.llm.texts import text_bytes
from carelake.llm.tokens import ID_BYTES, load_encoder, pack_ids
from carelake.operators.ranking import add_global_row_number
from carelake.operators.workers import cache_per_worker
from carelake.sources.filesystem import FileSystem
from carelake.sources.scratch import materialize

_PIECE_FIELDS = dict.fromkeys(
    ["doc_id", "start", "length", "doc_tokens"], pa.int64()
) | {"ids": pa.binary()}
_SLOT_COLUMNS = ("first_rank", "end_rank", "per_sequence", "first_sequence")
# Sequence ids are divided into this many contiguous ranges, each with a proportional share of every pattern.
_NUM_PHASES = 100
_BATCH_BYTES = 4 << 20


@dataclass(frozen=True)
class SequencePlan:
    """The number of sequences for each pattern of piece sizes. A sequence of `max_length` tokens has size `classes`."""

    max_length: int
    classes: int
    patterns: Counter[Pattern]


def storage_order_key(documents: DataFrame) -> Column:
    """Return a sort key for storage order: by file and row index for a Parquet table, otherwise by partition.

    Spark reads a table's largest files first, so partition order does not preserve the order of a sorted table.
    """
    try:
        metadata = documents.metadataColumn("_metadata")
        order = F.struct(
            F.length(metadata["file_name"]),
            metadata["file_name"],
            metadata["row_index"],
        )
        documents.select(order)
    except AnalysisException:
        return F.monotonically_increasing_id()
    return order


def tokenize_documents(
    documents: DataFrame,
    tokenizer_path: str,
    eos_id: int,
    max_length: int = 2048,
    order: Column | None = None,
) -> DataFrame:
    """Tokenise each full `text`, append `eos_id`, and split the result into pieces every `max_length` tokens.

    Each piece has `doc_id`, `start`, `length`, `doc_tokens` (the document's token count) and `ids` as little-endian
    unsigned 32-bit integers. Its `position` is the document's value of `order`, by default a hash that shuffles the
    documents. Null text is treated as empty and so yields one token. Duplicate rows are treated as separate documents,
    null ids are preserved, other columns are ignored, and empty input gives no pieces.
    """
    spark = documents.sparkSession
    tokenizer_definition = spark.sparkContext.broadcast(
        FileSystem(spark, tokenizer_path).read_text(tokenizer_path)
    )
    get_encoder = cache_per_worker(
        spark, lambda: load_encoder(tokenizer_definition.value)
    )
    order = F.xxhash64("doc_id", "text") if order is None else order
    texts = documents.select(
        F.col("doc_id").cast("bigint"),
        text_bytes().alias("text"),
        order.alias("position"),
    )
    schema = pa.schema(
        _PIECE_FIELDS | {"position": to_arrow_type(texts.schema["position"].dataType)}
    )

    def iter_pieces(
        doc_id: int | None, text: bytes, position: object
    ) -> Iterator[tuple]:
        ids = get_encoder()(text.decode(errors="replace")) + pack_ids([eos_id])
        for byte_range in slices(len(ids), max_length * ID_BYTES):
            start = byte_range.start // ID_BYTES
            stop = byte_range.stop // ID_BYTES
            yield doc_id, start, stop - start, len(ids) // ID_BYTES, ids[
                byte_range
            ], position

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = (
            piece
            for batch in batches
            for row in zip(*map(each, batch.columns))
            for piece in iter_pieces(*row)
        )
        for piece_batch in batch_by_weight(
            pieces, lambda piece: 256 + len(piece[-2]), _BATCH_BYTES
        ):
            yield pa.record_batch(
                list(map(pa.array, zip(*piece_batch), schema.types)), schema=schema
            )

    return materialize(texts.mapInArrow(tokenize, from_arrow_schema(schema)))


def plan_sequences(
    pieces: DataFrame,
    max_length: int = 2048,
    length_classes: int = 256,
    max_padding: float = 0.02,
) -> tuple[DataFrame, SequencePlan]:
    """Return the pieces to pack and their packing plan, with lengths rounded up to one of `length_classes` sizes.

    Pieces are split further only if the padding fraction would exceed `max_padding`, for example when most are just
    over half a sequence long. Raises ValueError if a piece is empty or too long.
    """
    n_classes = min(length_classes, max_length)
    while True:
        demand = np.zeros(n_classes + 1, np.int64)
        for size, count in (
            pieces.groupBy(F.least(_size(max_length, n_classes), F.lit(n_classes + 1)))
            .count()
            .collect()
        ):
            if not size or size > n_classes:
                raise ValueError(
                    f"Every piece must have from 1 to {max_length} tokens."
                )
            demand[size] = count
        plan = SequencePlan(max_length, n_classes, plan_bins(demand))
        if not (split_offsets := _plan_splits(plan, demand, max_padding)):
            return pieces, plan
        pieces = _split_pieces(pieces, _size(max_length, n_classes), split_offsets)


def assign_sequences(pieces: DataFrame, plan: SequencePlan) -> DataFrame:
    """Add each planned piece's `sequence_id` and its `offset` within that sequence, both contiguous from 0.

    Pieces of the same size are ranked deterministically by `position`, with nulls first and ties broken by id. A
    piece's relative rank within its size class roughly matches its relative position among the sequences. Duplicate
    pieces are assigned separately. Existing columns with the two output names are replaced and others pass through.
    """
    piece = F.struct(
        *(
            quoted(name)
            for name in pieces.columns
            if name not in ("sequence_id", "offset")
        )
    )
    sized = pieces.select(
        piece.alias("piece"), _size(plan.max_length, plan.classes).alias("size")
    )
    ranked = add_global_row_number(
        sized,
        ["size", "piece.position", "piece.doc_id", "piece.start", "piece.length"],
        "rank",
    )
    slotted = _with_slots(ranked, _build_slots(plan))
    assigned = slotted.withColumn(
        "sequence_id", F.expr("first_sequence + (rank - first_rank) div per_sequence")
    )
    end_offset = F.sum("piece.length").over(
        Window.partitionBy("sequence_id").orderBy(F.desc("size"), "rank")
    )
    return assigned.select(
        "piece.*", "sequence_id", (end_offset - F.col("piece.length")).alias("offset")
    )


def assemble_sequences(
    assigned_pieces: DataFrame, pad_id: int, max_length: int = 2048
) -> DataFrame:
    """Return one row per sequence with its `n_tokens`, its pieces' `doc_ids` and `offsets`, and its packed `ids`.

    A sequence is padded to `max_length`, unless its length is already a power of two.
    """
    pieces = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids"))).alias(
        "pieces"
    )
    padded_bytes = (
        f"int(if(bit_count(n_tokens) = 1, n_tokens, {max_length}) * {ID_BYTES})"
    )
    concatenated_ids = "binary(concat_ws('', CAST(pieces.ids AS ARRAY<STRING>)))"
    return (
        assigned_pieces.groupBy("sequence_id")
        .agg(F.sum("length").alias("n_tokens"), pieces)
        .selectExpr(
            "sequence_id",
            "n_tokens",
            "pieces.doc_id AS doc_ids",
            "pieces.offset AS offsets",
            f"rpad({concatenated_ids}, {padded_bytes}, X'{pack_ids([pad_id]).hex()}') AS ids",
        )
    )


def _size(max_length: int, n_classes: int) -> Column:
    return F.expr(f"(length * {n_classes} + {max_length - 1}) div {max_length}")


def _plan_splits(
    plan: SequencePlan, demand: np.ndarray, max_padding: float
) -> dict[int, int]:
    """Map each size that mostly occurs in underfilled patterns to a split offset (1/2, 1/4, etc. of a sequence)."""
    capacity = plan.classes * plan.patterns.total()
    if (
        capacity - demand @ np.arange(len(demand))
        < max_padding * capacity + plan.classes
    ):
        return {}
    underfilled_counts = np.zeros_like(demand)
    for pattern, n_sequences in plan.patterns.items():
        if sum(pattern) < (1 - max_padding) * plan.classes:
            np.add.at(underfilled_counts, list(pattern), n_sequences)
    split_sizes = [plan.classes >> shift for shift in range(plan.classes.bit_length())]
    head_sizes = {
        size: next(h for h in split_sizes if h <= size)
        for size in np.flatnonzero(2 * underfilled_counts > demand).tolist()
    }
    return {
        size: head * plan.max_length // plan.classes
        for size, head in head_sizes.items()
        if head < size
    }


def _split_pieces(
    pieces: DataFrame, size: Column, split_offsets: dict[int, int]
) -> DataFrame:
    head_length = F.try_element_at(
        F.map_from_arrays(
            F.lit(list(split_offsets)), F.lit(list(split_offsets.values()))
        ),
        size.cast("int"),
    )
    split_expr = "inline(array(struct(0L AS skipped, head AS taken), struct(head AS skipped, length - head AS taken)))"
    with_head = pieces.select(
        *_PIECE_FIELDS, "position", F.coalesce(head_length, "length").alias("head")
    )
    splits = with_head.selectExpr("*", split_expr).where("taken > 0")
    ids_expr = (
        f"substring(ids, int(skipped * {ID_BYTES} + 1), int(taken * {ID_BYTES})) AS ids"
    )
    return splits.selectExpr(
        "doc_id",
        "start + skipped AS start",
        "taken AS length",
        "doc_tokens",
        ids_expr,
        "position",
    )


def _build_slots(plan: SequencePlan) -> pa.Table:
    """Map rank ranges to the sequences of each pattern in each phase. Ranks are global, 1-based and ordered by size."""
    patterns = [
        (Counter(pattern), n_sequences)
        for pattern, n_sequences in sorted(plan.patterns.items(), reverse=True)
    ]
    demand = np.zeros(plan.classes + 1, np.int64)
    for size_counts, n_sequences in patterns:
        demand[list(size_counts)] += n_sequences * np.array(list(size_counts.values()))
    slots = []
    next_rank = (1 + np.cumsum(demand) - demand).tolist()
    next_sequence = 0
    for phase in range(_NUM_PHASES):
        for pattern_index, (size_counts, n_sequences) in enumerate(patterns):
            # Offset the rounding by the pattern index so that rare patterns do not all end up in the last phase.
            n_in_phase = (n_sequences * (phase + 1) + pattern_index) // _NUM_PHASES - (
                n_sequences * phase + pattern_index
            ) // _NUM_PHASES
            for size, per_sequence in size_counts.items() if n_in_phase else ():
                slots.append(
                    (
                        next_rank[size],
                        next_rank[size] + per_sequence * n_in_phase,
                        per_sequence,
                        next_sequence,
                    )
                )
                next_rank[size] += per_sequence * n_in_phase
            next_sequence += n_in_phase
    return pa.table(
        dict(
            zip(
                _SLOT_COLUMNS,
                np.array(slots, np.int64).reshape(-1, len(_SLOT_COLUMNS)).T,
            )
        )
    )


def _with_slots(ranked: DataFrame, slots: pa.Table) -> DataFrame:
    """Range-join each piece to the slot containing its `rank`, using as many equal-width bins as there are slots."""
    bin_width = slots["end_rank"].to_numpy().max(initial=0) // max(len(slots), 1) + 1
    bins = F.expr(
        f"explode(sequence(first_rank div {bin_width}, end_rank div {bin_width}))"
    )
    # Safe to broadcast: the table's size depends on the phases and patterns, and the length classes bound the patterns.
    binned_slots = F.broadcast(
        ranked.sparkSession.createDataFrame(slots).withColumn("stretch", bins)
    )
    candidates = ranked.withColumn("stretch", F.expr(f"rank div {bin_width}")).join(
        binned_slots, "stretch"
    )
    return candidates.where("rank >= first_rank AND rank < end_rank")
