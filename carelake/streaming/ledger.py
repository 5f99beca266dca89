"""Parquet-backed state for streaming jobs.

These jobs accept arbitrarily late data, so no watermark could bound a state store and executors would have to hold
the full history. State is stored in Parquet instead, and each batch reads only the columns and days it needs.
"""

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from carelake.schemas import Schema, to_ddl
from carelake.sources.filesystem import FileSystem
from carelake.sources.tables import create_empty_df, write_parquet


@dataclass(frozen=True)
class MicroBatchTable:
    """An append-only table with one directory per micro-batch.

    A batch reads only earlier directories and overwrites its own, so replays are idempotent.
    Files are sorted by `sort_by`, which enables data skipping for filters on those columns.

    Compaction is tiered: every `fan_in` batch directories are merged into a segment next to the table, every `fan_in`
    segments into a larger one, and so on. The number of directories a batch reads is thus logarithmic in its ID.
    """

    spark: SparkSession
    path: str
    schema: Schema
    sort_by: tuple[str, ...] = ()
    fan_in: int = 8

    def record(self, batch_id: int, df: DataFrame) -> DataFrame:
        """Write the rows of one batch and return a DataFrame that reads them back."""
        df = df.selectExpr(*self.schema)
        if self.sort_by:
            df = df.sortWithinPartitions(*self.sort_by)
        return write_parquet(df, self._folder(batch_id, 1))

    def before(self, batch_id: int) -> DataFrame:
        """Read all batches before `batch_id`. They must be committed and no longer subject to replay."""
        paths, num_batches = [], 1
        while batch_id:
            while batch_id % (num_batches * self.fan_in):
                batch_id -= num_batches
                paths.append(self._segment(batch_id, num_batches))
            num_batches *= self.fan_in
        return self._scan(paths)

    def read(self) -> DataFrame:
        """Read all batches."""
        return self._scan([self.path] if self._files.exists(self.path) else [])

    @cached_property
    def _files(self) -> FileSystem:
        return FileSystem(self.spark, self.path)

    def _scan(self, paths: list[str]) -> DataFrame:
        if not paths:
            return create_empty_df(self.spark, self.schema)
        return self.spark.read.schema(to_ddl(self.schema)).parquet(
            *paths, recursiveFileLookup=True
        )

    def _folder(self, start_id: int, num_batches: int) -> str:
        return (
            f"{self.path}/batch={start_id}"
            if num_batches == 1
            else f"{self.path}.segments/{start_id}-{start_id + num_batches - 1}"
        )

    def _data_files(self, directory: str) -> list[str]:
        return [
            f"{directory}/{name}"
            for name in self._files.names_under(directory, "part-*")
        ]

    def _segment(self, start_id: int, num_batches: int) -> str:
        """Return the directory for `num_batches` batches from `start_id`, compacting smaller segments if needed."""
        segment_dir = self._folder(start_id, num_batches)
        child_size = num_batches // self.fan_in
        if num_batches > 1 and not (
            self._files.is_finished(segment_dir) and self._data_files(segment_dir)
        ):
            child_dirs = [
                self._segment(start, child_size)
                for start in range(start_id, start_id + num_batches, child_size)
            ]
            df = self._scan(child_dirs)
            write_parquet(
                df.orderBy(*self.sort_by) if self.sort_by else df.hint("rebalance"),
                segment_dir,
            )
            self._files.claim(self._data_files(segment_dir))
            for file in (
                file for child_dir in child_dirs for file in self._data_files(child_dir)
            ):
                self._files.remove_if_claimed(file)
        return segment_dir
