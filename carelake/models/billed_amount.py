"""Predict a visit's billed amount as the median for its procedure, scaled by a per-channel factor.

Medians minimize absolute error, are robust to data entry errors, and can be computed from mergeable sketches.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carelake.functions.amounts import has_positive_amount
from carelake.sources.tables import read_required_table, write_parquet

_MIN_CHANNEL_VISITS = 30


def train(facts: DataFrame, model_dir: str) -> None:
    """Train on visits with a finite, positive amount and write the overall, procedure and channel tables."""
    examples = _with_features(facts.filter(has_positive_amount()))
    write_parquet(
        examples.agg(_median("valor_facturado").alias("typical")),
        f"{model_dir}/overall",
    )
    procedure_medians = examples.groupBy("procedure").agg(
        _median("valor_facturado").alias("typical")
    )
    procedure_medians = write_parquet(procedure_medians, f"{model_dir}/procedures")
    channel_factors = (
        examples.join(procedure_medians, "procedure")
        .groupBy("channel")
        .agg(
            _median("valor_facturado / typical").alias("factor"),
            F.count("*").alias("visits"),
        )
        .filter(F.col("visits") >= _MIN_CHANNEL_VISITS)
    )
    write_parquet(channel_factors, f"{model_dir}/channels")


def score(facts: DataFrame, model_dir: str) -> DataFrame:
    """Add the `predicted` amount. Procedures not seen in training fall back to the overall median."""
    overall_median, procedure_medians, channel_factors = (
        read_required_table(facts.sparkSession, f"{model_dir}/{name}")
        for name in ("overall", "procedures", "channels")
    )
    base_amount = F.coalesce("typical", F.lit(overall_median.first().typical or 1.0))
    scored = (
        _with_features(facts)
        .join(procedure_medians, "procedure", "left")
        .join(channel_factors, "channel", "left")
    )
    return scored.select(
        *facts.columns,
        (base_amount * F.coalesce("factor", F.lit(1.0))).alias("predicted"),
    )


def _with_features(facts: DataFrame) -> DataFrame:
    """Add normalized `procedure` and `channel` join keys, as padding, case and leading zeros vary in source data."""
    return facts.selectExpr(
        "*",
        "ltrim('0', trim(codigo_cups)) AS procedure",
        "upper(trim(canal_ingreso)) AS channel",
    )


def _median(expression: str) -> Column:
    return F.expr(f"percentile_approx({expression}, 0.5, 1000)")
