"""Post-load deduplication of the visit fact table."""

from hashlib import sha256

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelake.functions.amounts import amount
from carelake.operators.joins import lookup_join
from carelake.operators.ranking import latest_per_key
from carelake.sources.scratch import materialize, scratch_scope
from carelake.sources.tables import MissingTableError
from carelake.warehouse.tables import Warehouse

REMOVED_ROWS_TABLE = "fct_atenciones_removed"


class DuplicateVisitsError(RuntimeError):
    """Raised when duplicate visit ids remain after a repair."""


def duplicate_keys(facts: DataFrame) -> DataFrame:
    """Return duplicate visit ids with their row counts. Null ids form one group."""
    return (
        facts.groupBy("id_atencion")
        .agg(F.count("*").alias("conteo"))
        .filter("conteo > 1")
    )


@scratch_scope()
def repair_visit_facts(warehouse: Warehouse) -> None:
    """Deduplicate and compact the table, keeping one whole row per visit id and all rows with a null id.

    Rows are ranked by visit time, load time, processing date and amount, all descending. Removed rows are
    archived first, in a directory named by a hash of the table's current file paths. A retry after an
    interruption therefore overwrites its own archive, while a later repair leaves it intact.
    """
    table = warehouse.visit_facts
    if not table.exists():
        raise MissingTableError(
            f"There is no finished table at {table.path} to repair."
        )
    facts = table.read()
    # Exact duplicates can only be distinguished by file path and row index.
    with_location = facts.selectExpr(
        "*", "struct(_metadata.file_path, _metadata.row_index) AS location"
    )
    duplicates = lookup_join(
        with_location, _find_duplicate_ids(facts), ["id_atencion"], "left_semi"
    )
    version = F.struct(
        "fecha_atencion", "etled_at", "fecha_proceso", amount(), "location"
    ).alias("version")
    latest = latest_per_key(
        duplicates.select("id_atencion", version), ["id_atencion"], F.col("version")
    )
    latest = materialize(latest.selectExpr("id_atencion", "version.location AS winner"))
    with_latest = with_location.join(latest, "id_atencion", "left")

    snapshot = sha256("\n".join(sorted(facts.inputFiles())).encode()).hexdigest()
    removed = (
        with_latest.filter("location <> winner").select(*table.schema).hint("rebalance")
    )
    removed.write.mode("overwrite").parquet(
        f"{warehouse.path(REMOVED_ROWS_TABLE)}/snapshot={snapshot}"
    )
    table.overwrite(with_latest.filter("winner IS NULL OR location = winner"))

    if remaining_duplicates := _find_duplicate_ids(table.read()).head(1):
        raise DuplicateVisitsError(
            f"Visit {remaining_duplicates[0].id_atencion} is still repeated in {table.path}"
        )


def _find_duplicate_ids(facts: DataFrame) -> DataFrame:
    return duplicate_keys(facts.filter("id_atencion IS NOT NULL")).select("id_atencion")
