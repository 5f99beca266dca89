"""Topic clustering of the question log, using k-means on question embeddings."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelake.functions.vectors import is_valid_vector, squared_distance
from carelake.sources.tables import write_parquet

_VECTORS_PER_TASK = 250_000
_MIN_TASKS = 8


def cluster_questions(
    questions: DataFrame, centroids_path: str, num_topics: int = 20, width: int = 64
) -> DataFrame:
    """Return each question's `topic` and squared `distance` to its centroid. Write centroids to `centroids_path`."""
    assigned = _assign_topics(
        questions.filter(is_valid_vector(width)).select("id_pregunta", "embedding"),
        num_topics,
    )
    mean = vector_to_array(Summarizer.mean(array_to_vector("embedding")))
    centroids = assigned.groupBy("topic").agg(
        mean.alias("centre"), F.count("*").alias("questions")
    )
    distance = squared_distance("embedding", "centre").alias("distance")
    return assigned.join(write_parquet(centroids, centroids_path), "topic").select(
        "id_pregunta", "topic", distance
    )


def _assign_topics(questions: DataFrame, num_topics: int) -> DataFrame:
    """Assign topics by fitting k-means on the distinct embeddings, weighted by frequency.

    Training data is partitioned and sorted by embedding, so results do not depend on the input's storage layout.
    """
    row_count = questions.count()
    if row_count == 0:
        return questions.withColumn("topic", F.lit(0))
    num_partitions = max(_MIN_TASKS, row_count // _VECTORS_PER_TASK)
    embedding_counts = questions.groupBy("embedding").count()
    training = embedding_counts.repartition(
        num_partitions, F.xxhash64("embedding")
    ).sortWithinPartitions("embedding")
    features = {"features": array_to_vector("embedding")}
    k_means = KMeans(
        weightCol="count", predictionCol="topic", k=num_topics, maxIter=25, seed=0
    )
    return k_means.fit(training.withColumns(features)).transform(
        questions.withColumns(features)
    )
