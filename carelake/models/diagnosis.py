"""Impute a diagnosis using the mode for the procedure, falling back to the customer mode and then the overall mode."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelake.cleaning.detail import is_known
from carelake.session import run_concurrently
from carelake.sources.tables import read_required_table, write_parquet

# Features in fallback order, from most to least predictive.
_FEATURE_COLUMNS = ("codigo_cups", "id_cliente")


def train(facts: DataFrame, model_dir: str) -> None:
    """Train on visits with a known diagnosis and write one lookup table per feature, plus an overall fallback."""
    examples = facts.filter(is_known("diagnostico"))

    def write_mode_table(name: str, *keys: str) -> None:
        counts = examples.groupBy(*keys, "diagnostico").count()
        modes = counts.groupBy(*keys).agg(
            F.expr(f"max(struct(count, diagnostico)).diagnostico AS by_{name}")
        )
        write_parquet(modes, f"{model_dir}/{name}")

    feature_jobs = [
        partial(write_mode_table, feature, feature) for feature in _FEATURE_COLUMNS
    ]
    run_concurrently(
        facts.sparkSession, partial(write_mode_table, "overall"), *feature_jobs
    )


def score(facts: DataFrame, model_dir: str) -> DataFrame:
    """Add the `predicted` diagnosis without using or modifying the existing diagnosis column."""
    spark = facts.sparkSession
    scored = facts
    for feature in _FEATURE_COLUMNS:
        scored = scored.join(
            read_required_table(spark, f"{model_dir}/{feature}"), feature, "left"
        )
    overall_mode = F.lit(
        read_required_table(spark, f"{model_dir}/overall").first().by_overall
    )
    return scored.select(
        *facts.columns,
        F.coalesce(
            *(f"by_{feature}" for feature in _FEATURE_COLUMNS), overall_mode
        ).alias("predicted"),
    )
