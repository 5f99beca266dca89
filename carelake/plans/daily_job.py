"""Daily pipeline: clean the delivery, overwrite staging, rebuild the facts and upsert the daily total."""

import logging
import time
from collections.abc import Callable
from datetime import date, timedelta

from carelake.plans.cleaning_job import CLEANED_VISITS, run_cleaning
from carelake.sources.tables import read_required_table
from carelake.warehouse.kpis import merge_run_date
from carelake.warehouse.loads import load_staging, load_visit_facts
from carelake.warehouse.tables import Warehouse

logger = logging.getLogger(__name__)


def run_daily(
    warehouse: Warehouse,
    run_date: date,
    input_dir: str,
    cleaned_dir: str,
    max_retries: int = 2,
    retry_delay: timedelta = timedelta(minutes=5),
    strict: bool = False,
    discover_fields: bool = False,
) -> None:
    """Run the pipeline for one date. `strict` and `discover_fields` are passed to run_cleaning().

    Each stage reads the previous stage's output and overwrites its own. Stages are therefore idempotent:
    a failed stage is retried, and rerunning a date produces the same tables.
    """
    spark = warehouse.spark
    stages = {
        "cleaning": lambda: run_cleaning(
            spark, input_dir, cleaned_dir, strict, discover_fields
        ),
        "staging": lambda: load_staging(
            warehouse, read_required_table(spark, f"{cleaned_dir}/{CLEANED_VISITS}")
        ),
        "facts": lambda: load_visit_facts(warehouse, warehouse.staging.read()),
        "kpis": lambda: merge_run_date(
            warehouse, warehouse.visit_facts.read(), run_date
        ),
    }
    for name, stage in stages.items():
        _run_with_retries(f"{name} for {run_date}", stage, max_retries, retry_delay)


def _run_with_retries(
    name: str, stage: Callable[[], object], max_retries: int, delay: timedelta
) -> None:
    for retries_left in range(max_retries, -1, -1):
        try:
            stage()
        except Exception:
            if retries_left == 0:
                raise
            logger.exception("Failed %s; trying again in %s", name, delay)
            time.sleep(delay.total_seconds())
        else:
            logger.info("Finished %s", name)
            return
