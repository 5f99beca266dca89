"""Logistic regression on a few named features: fitted with MLlib, stored as a table and scored in SQL."""

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.sources.scratch import materialize, scratch_scope
from carelake.sources.tables import read_required_table, write_parquet


@scratch_scope()
def fit_weights(
    examples: DataFrame, features: Sequence[str], label: str, path: str
) -> None:
    """Fit a logistic regression on a boolean label and write one row with the intercept and feature weights."""
    spark = examples.sparkSession
    features_sql = ", ".join(f"double({name})" for name in features)
    rows = examples.selectExpr(
        f"double({label}) AS label", f"array({features_sql}) AS features"
    )
    # Add one all-zero example per class as a weak prior so the fit is well-defined for any input.
    prior_examples = spark.sql(
        f"SELECT explode(array(0D, 1D)), array_repeat(0D, {len(features)})"
    )
    training = materialize(rows.union(prior_examples)).withColumn(
        "features", array_to_vector("features")
    )
    model = LogisticRegression(regParam=1e-3, maxIter=50).fit(training)
    # Round the weights for reproducibility, since their trailing digits depend on task completion order.
    weights = zip(["intercept", *features], [model.intercept, *model.coefficients])
    write_parquet(
        spark.sql(
            "SELECT "
            + ", ".join(f"{weight:.4f}D AS {name}" for name, weight in weights)
        ),
        path,
    )


def log_odds(spark: SparkSession, path: str) -> Column:
    """Return the saved model's log-odds as an expression over the feature columns."""
    weights = read_required_table(spark, path).first().asDict()
    intercept = F.lit(weights.pop("intercept"))
    return sum(
        (F.col(name).cast("double") * weight for name, weight in weights.items()),
        intercept,
    )


def probability(spark: SparkSession, path: str) -> Column:
    """Return the saved model's positive-class probability as a column expression."""
    return 1 / (1 + F.exp(-log_odds(spark, path)))
