"""Helpers for reading and writing whole Parquet tables."""

from pyspark.sql import DataFrame, SparkSession

from carelake.schemas import TABLES, Schema, to_ddl
from carelake.session import apply_defaults
from carelake.sources.filesystem import COMPLETION_MARKER_OPTIONS, FileSystem


class MissingTableError(FileNotFoundError):
    """Raised when an upstream job's output table is missing or incomplete."""


def load_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the `<name>.parquet` file or directory from `data_dir` using its declared schema."""
    return (
        apply_defaults(spark)
        .read.schema(to_ddl(TABLES[name]))
        .parquet(f"{data_dir}/{name}.parquet")
    )


def read_required_table(spark: SparkSession, path: str) -> DataFrame:
    """Read an upstream job's output, raising MissingTableError if that job has not completed."""
    if not FileSystem(spark, path).is_finished(path):
        raise MissingTableError(
            f"There is no finished table at {path}. Run the job that writes it first."
        )
    return apply_defaults(spark).read.parquet(path)


def write_parquet(rows: DataFrame, path: str, **options: str) -> DataFrame:
    """Overwrite a Snappy-compressed Parquet table and return a DataFrame that reads it back."""
    rows.write.mode("overwrite").options(
        compression="snappy", **COMPLETION_MARKER_OPTIONS, **options
    ).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def create_empty_df(spark: SparkSession, schema: Schema) -> DataFrame:
    """Create an empty DataFrame that Catalyst can optimize out of joins and unions."""
    columns = ", ".join(
        f"CAST(NULL AS {data_type}) AS `{name}`" for name, data_type in schema.items()
    )
    return spark.sql(f"SELECT {columns} WHERE false")
