"""Classify questions as in-domain or off-topic using only their text."""

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelake.functions.text import fold_accents
from carelake.retrieval.evaluation import IN_DOMAIN, OFF_TOPIC, filter_labelled
from carelake.sources.scratch import materialize, scratch_scope

_NUM_HASH_FEATURES = 1 << 16
_PLURAL_ENDING = r"(?<=\p{L}{3})(?:es|s|e)\b"


@scratch_scope()
def train(questions: DataFrame, model_dir: str) -> None:
    """Fit a logistic regression on the labelled questions and save it to `model_dir`."""
    examples = filter_labelled(questions).selectExpr(
        "pregunta", f"double(tipo = '{IN_DOMAIN}') AS label"
    )
    # Add one empty example per class as a weak prior so the fit is well-defined for any input.
    prior_examples = questions.sparkSession.sql("SELECT '', explode(array(0D, 1D))")
    training = materialize(
        _with_features(examples.union(prior_examples)).select("label", "features")
    )
    estimator = LogisticRegression(
        regParam=0.2 / training.count(), standardization=False, maxIter=40, tol=1e-4
    )
    estimator.fit(training).write().overwrite().save(model_dir)


def score(questions: DataFrame, model_dir: str) -> DataFrame:
    """Add each question's in-domain probability (`score`) and the resulting `predicted` label."""
    probability = vector_to_array("probability")[1]
    scored = LogisticRegressionModel.load(model_dir).transform(
        _with_features(questions)
    )
    predicted = F.when(probability >= 0.5, IN_DOMAIN).otherwise(OFF_TOPIC)
    return scored.select(
        *questions.columns, probability.alias("score"), predicted.alias("predicted")
    )


def _with_features(questions: DataFrame) -> DataFrame:
    """Add hashed bag-of-words features after lowercasing and stripping accents and plural suffixes."""
    normalized = fold_accents(F.lower(F.coalesce("pregunta", F.lit(""))))
    words = F.regexp_extract_all(
        F.regexp_replace(normalized, _PLURAL_ENDING, ""), F.lit(r"[\p{L}\p{Nd}_]+"), 0
    )
    hashing_tf = HashingTF(
        inputCol="words",
        outputCol="features",
        numFeatures=_NUM_HASH_FEATURES,
        binary=True,
    )
    return hashing_tf.transform(questions.withColumn("words", words))
