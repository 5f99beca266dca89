"""Sharded nearest-neighbour search over each query's probed cells, without replicating the query per cell.

Neighbouring cells are packed into shards that fit in a task's memory. A query is shuffled once to each shard it probes,
with a bitmask of the cells to search, and yields one neighbour list. The shard count only grows once shards are full,
so until then the rows shuffled per query do not grow with the number of points, however many cells it probes.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StructField, StructType

from carelake.functions.vectors import to_lists, to_matrix
from carelake.operators.neighbours import top_k_per_row, key_columns

_MIN_SHARDS = 16
_VALUES_PER_SHARD = 1 << 24
_QUERIES_PER_TASK = 1 << 19
_TASKS_PER_CORE = 2


@dataclass(frozen=True)
class ShardLayout:
    """Mapping of each cell to a shard and a slot within it, plus the number of `parts` each shard is split into.

    A shard has multiple parts only if one of its cells is oversized.
    """

    shard_of: np.ndarray
    slot_of: np.ndarray
    parts: np.ndarray

    def visits(self, cells: pa.Array) -> pa.Array:
        """Convert each list of cells to a list of (shard, slots), where `slots` is a bitmask of the cells to probe."""
        cell_ids = cells.flatten().to_numpy()
        num_shards = len(self.parts)
        probe_keys = (
            pc.list_parent_indices(cells).to_numpy() * num_shards
            + self.shard_of[cell_ids]
        )
        probe_keys, probe_indices = np.unique(probe_keys, return_inverse=True)
        mask = np.zeros((len(probe_keys), self.slot_of.max() + 1), bool)
        mask[probe_indices, self.slot_of[cell_ids]] = True
        packed = np.packbits(mask, axis=1)
        slots = pa.Array.from_buffers(
            pa.binary(packed.shape[1]),
            len(packed),
            [None, pa.py_buffer(packed.tobytes())],
        )
        fields = [
            pa.array(probe_keys % num_shards, pa.int32()),
            slots.cast(pa.binary()),
        ]
        probes = pa.StructArray.from_arrays(fields, ["shard", "slots"])
        return to_lists(
            probes, np.bincount(probe_keys // num_shards, minlength=len(cells))
        )


def assign_cells_to_shards(
    centroids: np.ndarray, cell_sizes: np.ndarray
) -> ShardLayout:
    """Group cells into shards of roughly equal size, given each cell's centroid and point count."""
    shard_size = min(
        math.ceil(cell_sizes.sum() / _MIN_SHARDS),
        math.ceil(_VALUES_PER_SHARD / centroids.shape[1]),
    )
    order = _order_cells_by_locality(centroids, np.arange(len(centroids)))
    bins = (cell_sizes[order].cumsum() - cell_sizes[order]) // shard_size
    _, offsets, shard_ids = np.unique(bins, return_index=True, return_inverse=True)
    parts = np.maximum(
        np.ceil(np.bincount(shard_ids, cell_sizes[order]) / (2 * shard_size)), 1
    ).astype(int)
    positions = order.argsort()
    return ShardLayout(
        shard_ids[positions], positions - offsets[shard_ids[positions]], parts
    )


def search_shards(
    queries: DataFrame, points: DataFrame, layout: ShardLayout, k: int
) -> DataFrame:
    """Return each query's top `k` neighbours in its `visits` cells as `nearest`, sorted by (distance, *point keys).

    `points` must have a `cell` column. `queries` is scanned twice, so it should be materialized. Each task buffers one
    part of a shard and streams queries against it. Hot shards have their queries split across several tasks.
    """
    query_keys = key_columns(queries.drop("visits"))
    point_keys = key_columns(points)
    probes = queries.select(
        F.struct(*query_keys).alias("query"), "embedding", F.inline("visits")
    )
    tasks, task_count = _plan_tasks(
        queries.sparkSession, dict(probes.groupBy("shard").count().collect()), layout
    )
    cells = pa.table(
        {
            "cell": np.arange(len(layout.shard_of)),
            "shard": layout.shard_of,
            "slot": layout.slot_of,
        }
    )
    shard_points = points.select(
        F.struct(*point_keys).alias("point"), "embedding", "cell"
    )
    shard_points = shard_points.join(
        F.broadcast(points.sparkSession.createDataFrame(cells)), "cell"
    ).drop("cell")

    def assign_tasks(df: DataFrame, key: str, salt: str, fanout: str) -> DataFrame:
        bucket = f"pmod(xxhash64({key}), {salt}s) AS {salt}"
        copies = f"explode(sequence(0, {fanout}s - 1)) AS {fanout}"
        salted = df.join(F.broadcast(tasks), "shard").selectExpr("*", bucket, copies)
        return salted.selectExpr(
            *df.columns, "int(first_task + turn * parts + part) AS task"
        ).drop("shard")

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        blocks: list[tuple[int, pa.RecordBatch]] = []
        for batch in batches:
            first_query = batch.num_rows - batch["slot"].null_count
            blocks += _iter_cell_blocks(batch[:first_query])
            if first_query < batch.num_rows:
                yield from _search_blocks(batch[first_query:], blocks, k)

    rows = assign_tasks(probes, "query", "turn", "part")
    rows = rows.unionByName(
        assign_tasks(shard_points, "point", "part", "turn"), allowMissingColumns=True
    )
    rows = rows.repartitionById(max(task_count, 1), "task").sortWithinPartitions(
        F.asc_nulls_last("slot")
    )
    neighbour = StructType(
        [
            StructField("distance", DoubleType()),
            *(points.schema[name] for name in point_keys),
        ]
    )
    local_top_k = rows.mapInArrow(
        search_partition,
        StructType([rows.schema["query"]])
        .add("found", ArrayType(neighbour))
        .toNullable(),
    )
    nearest = F.expr(
        f"slice(sort_array(flatten(collect_list(found))), 1, {k}) AS nearest"
    )
    return local_top_k.select("query.*", "found").groupBy(*query_keys).agg(nearest)


def _plan_tasks(
    spark: SparkSession, query_counts: dict[int, int], layout: ShardLayout
) -> tuple[DataFrame, int]:
    """Return each probed shard's first task, query splits (`turns`) and point splits (`parts`), plus the task count."""
    rows, task_count = [], 0
    per_task = min(
        sum(query_counts.values())
        / (_TASKS_PER_CORE * spark.sparkContext.defaultParallelism),
        _QUERIES_PER_TASK,
    )
    for shard, num_queries in sorted(query_counts.items()):
        query_splits = math.ceil(num_queries / max(per_task, 1))
        parts = int(layout.parts[shard])
        rows.append(
            {
                "shard": shard,
                "first_task": task_count,
                "turns": query_splits,
                "parts": parts,
            }
        )
        task_count += query_splits * parts
    schema = pa.schema(
        dict.fromkeys(("shard", "first_task", "turns", "parts"), pa.int32())
    )
    return spark.createDataFrame(pa.Table.from_pylist(rows, schema)), task_count


def _iter_cell_blocks(points: pa.RecordBatch) -> Iterator[tuple[int, pa.RecordBatch]]:
    """Yield one block of keys and vectors per slot. `points` must be sorted by slot."""
    block = pa.RecordBatch.from_struct_array(points["point"]).append_column(
        "embedding", points["embedding"]
    )
    for slot, offset, count in zip(
        *np.unique(points["slot"].to_numpy(), return_index=True, return_counts=True)
    ):
        yield int(slot), block.slice(offset, count)


def _search_blocks(
    queries: pa.RecordBatch, blocks: list[tuple[int, pa.RecordBatch]], k: int
) -> Iterator[pa.RecordBatch]:
    """Find each query's `k` nearest points in the blocks selected by its slot bitmask."""
    masks = np.frombuffer(b"".join(queries["slots"].to_pylist()), np.uint8).reshape(
        queries.num_rows, -1
    )
    probes = (
        (np.flatnonzero(masks[:, slot // 8] & (128 >> slot % 8)), block)
        for slot, block in blocks
    )
    top_k = top_k_per_row(to_matrix(queries["embedding"]), probes, k)
    if top_k is None:
        return
    hits = pa.StructArray.from_arrays(
        [column.combine_chunks() for column in top_k.columns[1:]],
        top_k.column_names[1:],
    )
    lengths = np.bincount(top_k["row"].to_numpy(), minlength=queries.num_rows)
    yield pa.record_batch({"query": queries["query"], "found": to_lists(hits, lengths)})


def _order_cells_by_locality(centroids: np.ndarray, cells: np.ndarray) -> np.ndarray:
    """Order cells by recursively bisecting them along the first principal component of their centroids."""
    if len(cells) < 3:
        return cells
    centred = centroids[cells] - centroids[cells].mean(axis=0)
    component = np.linalg.svd(centred, full_matrices=False)[2][0]
    scores = centred @ (component * np.sign(component[np.abs(component).argmax()]))
    min_size = math.ceil(len(cells) / 8)
    halves = np.split(
        cells[scores.argsort(kind="stable")],
        [np.clip((scores < 0).sum(), min_size, len(cells) - min_size)],
    )
    return np.concatenate(
        [_order_cells_by_locality(centroids, half) for half in halves]
    )
