"""A plain Parquet table with a declared schema and layout, and crash-safe writes."""

from collections.abc import Collection, Iterable
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from carelake.schemas import Schema, SchemaError, to_ddl
from carelake.sources.partitions import PartitionValue
from carelake.sources.publishing import TableDirectory
from carelake.sources.tables import MissingTableError, create_empty_df

# Spark's directory name for a null partition value.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


@dataclass(frozen=True)
class ParquetTable:
    """A single-writer table that any Parquet reader can query.

    A write may read from the table itself. A failure while computing the rows leaves the table unchanged, and an
    interrupted commit is completed on the next access. If there are too few partitions to parallelize writes, set
    `spread_by` to an additional column to rebalance on.
    """

    spark: SparkSession
    path: str
    schema: Schema
    partition_by: str | None = None
    cluster_by: tuple[str, ...] = ()
    spread_by: str | None = None

    def exists(self) -> bool:
        """Return whether the table is fully written, after recovering any interrupted commit."""
        self._folder.recover()
        return self._folder.files.is_finished(self.path)

    def has_partition(self, value: PartitionValue) -> bool:
        """Return whether the partition contains any data."""
        return bool(
            self._folder.files.names_under(
                f"{self.path}/{self._folder_name(value)}", "[^_.]*"
            )
        )

    def read(self) -> DataFrame:
        """Read the table, or return an empty DataFrame if it was never written."""
        if self.exists():
            return (
                self.spark.read.schema(to_ddl(self.schema))
                .parquet(self.path)
                .selectExpr(*self.schema)
            )
        self._refuse_leftovers()
        return create_empty_df(self.spark, self.schema)

    def overwrite(self, df: DataFrame) -> None:
        """Replace the whole table."""
        self._change(df, None)

    def rewrite(
        self,
        df: DataFrame,
        partitions: Iterable[PartitionValue],
        rebalance: bool = True,
    ) -> None:
        """Overwrite only the given partitions. Any of them with no rows in `df` becomes empty.

        Pass `rebalance=False` to skip the shuffle when `df` is already distributed by the partition column.
        """
        if partition_dirs := {self._folder_name(value) for value in partitions}:
            self._change(df, partition_dirs, rebalance)

    def append(self, df: DataFrame) -> None:
        """Append rows to the table. If interrupted, either all or none of them are committed after recovery."""
        self._change(df, ())

    @cached_property
    def _folder(self) -> TableDirectory:
        return TableDirectory(
            self.spark, self.path, partitioned=bool(self.partition_by)
        )

    def _change(
        self,
        df: DataFrame,
        overwrite_dirs: Collection[str] | None,
        rebalance: bool = True,
    ) -> None:
        writer = self._writer(self._checked(df), rebalance)
        if overwrite_dirs is not None and not self.exists():
            self._refuse_leftovers()
        with self._folder.staging() as staging_dir:
            self._folder.stage(staging_dir, writer)
            self._folder.publish(staging_dir, overwrite_dirs)

    def _refuse_leftovers(self) -> None:
        if self._folder.files.exists(self.path):
            raise MissingTableError(
                f"The write of {self.path} did not finish. Run that job again first."
            )

    def _checked(self, df: DataFrame) -> DataFrame:
        actual_types = dict(df.dtypes)
        mismatches = [
            f"{name} should be {expected_type} but is {actual_types.get(name, 'absent')}"
            for name, expected_type in self.schema.items()
            if actual_types.get(name) != expected_type
        ]
        if mismatches:
            raise SchemaError(f"Rows do not fit {self.path}: {'; '.join(mismatches)}")
        return df.selectExpr(*self.schema)

    def _writer(self, df: DataFrame, rebalance: bool) -> DataFrameWriter:
        partition_columns = [self.partition_by] if self.partition_by else []
        # Rebalancing coalesces small partitions into fewer files and splits skewed ones across tasks.
        output_df = (
            df.hint("rebalance", *filter(None, (self.partition_by, self.spread_by)))
            if rebalance
            else df
        )
        if partition_columns or self.cluster_by:
            output_df = output_df.sortWithinPartitions(
                *partition_columns, *self.cluster_by
            )
        return output_df.write.partitionBy(*partition_columns)

    def _folder_name(self, value: PartitionValue) -> str:
        return f"{self.partition_by}={_NULL_PARTITION if value is None else value}"
