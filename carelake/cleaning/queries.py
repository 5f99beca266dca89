"""Entry points that run the cleaning steps on a data directory. Output tables are written to scratch space."""

from pyspark.sql import DataFrame, SparkSession

from carelake.cleaning import customers, detail, events, recovery, visits
from carelake.cleaning.previews import preview_rule
from carelake.functions import text
from carelake.operators.sizing import repartition_if_small
from carelake.sources.scratch import new_scratch_path
from carelake.sources.tables import load_table, write_parquet


def clean_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the cleaned visit table."""
    cleaned_df = visits.clean_visits(load_table(spark, data_dir, "atenciones"))
    return write_parquet(cleaned_df, new_scratch_path(spark, "atenciones_cleaned"))


def clean_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the cleaned customer table."""
    cleaned_df = customers.clean_customers(
        repartition_if_small(load_table(spark, data_dir, "clientes"))
    )
    return write_parquet(cleaned_df, new_scratch_path(spark, "clientes_cleaned"))


def clean_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the cleaned event table."""
    cleaned_df = events.clean_events(load_table(spark, data_dir, "eventos_app"))
    return write_parquet(cleaned_df, new_scratch_path(spark, "eventos_app_cleaned"))


def dedup_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest raw record and the version count for each visit."""
    return visits.deduplicate_visits(load_table(spark, data_dir, "atenciones"))


def parse_times(spark: SparkSession, data_dir: str, strict: bool = False) -> DataFrame:
    """Parse each raw visit's timestamp, flagging missing and unparseable values."""
    return visits.validate_visit_times(
        load_table(spark, data_dir, "atenciones"), strict
    )


def json_validate_flatten(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw visit's diagnosis, physician and JSON validation outcome."""
    details_df = repartition_if_small(
        load_table(spark, data_dir, "atenciones").select("fila", "json_detalle")
    )
    return detail.flatten_detail(details_df).drop("json_detalle")


def detail_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return raw visits whose JSON detail is malformed, with the diagnosis and physician where recoverable."""
    details_df = load_table(spark, data_dir, "atenciones").select(
        "fila", "id_atencion", "json_detalle"
    )
    return recovery.recover_details(repartition_if_small(details_df))


def repair_encoding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer row's city, repairing UTF-8 that was incorrectly decoded as Latin-1."""
    repaired_df = customers.repair_cities(
        repartition_if_small(load_table(spark, data_dir, "clientes"))
    )
    return repaired_df.select("fila", "repaired", "was_repaired", "ciudad_limpia")


def digits_only(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct identity number in the raw visits with its digits-only form."""
    return preview_rule(
        load_table(spark, data_dir, "atenciones"), "documento_cliente", text.digits_only
    )


def normalize_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct raw visit status with its normalised form."""
    return preview_rule(
        load_table(spark, data_dir, "atenciones"), "estado", visits.normalize_status
    )


def normalize_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct raw customer segment with its normalised form."""
    return preview_rule(
        load_table(spark, data_dir, "clientes"), "segmento", customers.normalize_segment
    )


def normalize_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct raw customer city with its normalised form."""
    return preview_rule(
        load_table(spark, data_dir, "clientes"), "ciudad", customers.normalize_city
    )
