"""Skew handling for similarity joins: split large cells into tiles so that no task receives all rows of a hot key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carelake.sources.scratch import materialize


def assign_tiles(
    points: DataFrame, cell_cols: Sequence[str], id_col: str, tile_size: int
) -> DataFrame:
    """Add a `tile` salt, replicating rows so that each (indexed, probe) pair in a cell shares exactly one tile.

    The boolean column `resident` is true for indexed rows and false for probe rows. Each tile holds at most about
    `tile_size` rows per side, assigned by the hash of `id_col`. Rows in cells that fit in one tile are not replicated.
    """

    def count_buckets(condition: str) -> Column:
        return F.expr(f"greatest(ceil(count_if({condition}) / {tile_size}), 1)")

    bucket_counts = points.groupBy(*cell_cols).agg(
        count_buckets("resident").alias("_height"),
        count_buckets("NOT resident").alias("_width"),
    )
    skewed_cells = materialize(bucket_counts.filter("_height * _width > 1"))
    tile_ids = F.expr(
        f"""
        CASE WHEN _height IS NULL THEN array(0L)
             WHEN resident THEN sequence(pmod(xxhash64({id_col}, 1), _height) * _width,
                                         pmod(xxhash64({id_col}, 1), _height) * _width + _width - 1)
             ELSE sequence(pmod(xxhash64({id_col}, 1), _width), _height * _width - 1, _width) END"""
    )
    return points.join(skewed_cells, list(cell_cols), "left").select(
        *points.columns, F.explode(tile_ids).alias("tile")
    )
