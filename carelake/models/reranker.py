"""A learned reranker for each question's nearest neighbours, replacing the hand-tuned score boosts.

Training first learns a word-to-topic mapping, then fits a logistic regression on two features of each
question-passage pair: topic agreement and embedding distance. Scoring uses only texts and embeddings,
never labels.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from carelake.models.logistic import fit_weights, log_odds
from carelake.operators.joins import lookup_join
from carelake.operators.sizing import repartition_if_small
from carelake.retrieval.answers import Retriever
from carelake.retrieval.terms import Lexicon
from carelake.session import run_concurrently
from carelake.sources.scratch import scratch_scope
from carelake.sources.tables import read_required_table, write_parquet

_FEATURES = ("distance", "agreement")

# Added to each word's count to down-weight words seen only once or twice.
_SMOOTHING = 2


@scratch_scope()
def train(retriever: Retriever, questions: DataFrame, model_dir: str) -> None:
    """Train the reranker on questions labelled with a `tema`, treating passages with the same `tema` as relevant."""
    labelled_questions = questions.filter("tema IS NOT NULL")
    texts = retriever.passages.select("tema", "texto").union(
        labelled_questions.select("tema", "pregunta")
    )
    pairs, word_topics = run_concurrently(
        questions.sparkSession,
        lambda: retriever.neighbours(labelled_questions),
        lambda: write_parquet(
            _compute_word_topics(retriever.lexicon, texts), f"{model_dir}/word_topics"
        ),
    )
    examples = (
        _with_topic_agreement(retriever, labelled_questions, pairs, word_topics)
        .join(
            labelled_questions.selectExpr("id_pregunta", "tema AS wanted"),
            "id_pregunta",
        )
        .join(retriever.passages.select(*retriever.key, "tema"), list(retriever.key))
    )
    fit_weights(examples, _FEATURES, "tema <=> wanted", f"{model_dir}/weights")


def score(retriever: Retriever, questions: DataFrame, model_dir: str) -> DataFrame:
    """Return each question's neighbours with the model's `score` and the resulting `new_rank`."""
    spark = questions.sparkSession
    word_topics = read_required_table(spark, f"{model_dir}/word_topics")
    rank_window = Window.partitionBy("id_pregunta").orderBy(F.desc("score"), "knn_rank")
    return (
        _with_topic_agreement(
            retriever, questions, retriever.neighbours(questions), word_topics
        )
        .select(
            "id_pregunta",
            *retriever.key,
            "knn_rank",
            log_odds(spark, f"{model_dir}/weights").alias("score"),
        )
        .withColumn("new_rank", F.row_number().over(rank_window))
    )


def _explode_lemmas(lexicon: Lexicon, texts: DataFrame) -> DataFrame:
    """Explode `texto` into one `word` row per distinct lemma, keeping the other columns."""
    lemmatised = lexicon.lemmatise(repartition_if_small(texts), "texto")
    return lemmatised.withColumn("word", F.explode(F.array_distinct("lemmas"))).drop(
        "texto", "lemmas"
    )


def _compute_word_topics(lexicon: Lexicon, texts: DataFrame) -> DataFrame:
    """Return each word's most frequent topic, with a `vote` weight that is higher for topic-specific words."""
    counts = (
        _explode_lemmas(lexicon, texts.filter("tema IS NOT NULL"))
        .groupBy("word", "tema")
        .count()
    )
    return counts.groupBy("word").agg(
        F.expr("max(struct(count, tema)).tema AS topic"),
        F.expr(
            f"ceil(1000 * pow(max(count) / (sum(count) + {_SMOOTHING}), 3)) AS vote"
        ),
    )


def _with_topic_agreement(
    retriever: Retriever, questions: DataFrame, pairs: DataFrame, word_topics: DataFrame
) -> DataFrame:
    """Add `agreement`, the similarity from 0 to 1 between the question and passage topic distributions."""

    def compute_topic_distribution(
        texts: DataFrame, key_cols: list[str], output_col: str
    ) -> DataFrame:
        return (
            _explode_lemmas(retriever.lexicon, texts.select(*key_cols, "texto"))
            .join(word_topics, "word")
            .groupBy(*key_cols, "topic")
            .agg(F.sum("vote").alias("vote"))
            .groupBy(*key_cols)
            .agg(
                F.expr("sort_array(collect_list(struct(topic, vote))) AS votes"),
                F.sum("vote").alias("total"),
            )
            .selectExpr(
                *key_cols,
                f"transform_values(map_from_entries(votes), (topic, vote) -> vote / total) AS {output_col}",
            )
        )

    passage_key = list(retriever.key)
    question_topics = compute_topic_distribution(
        questions.withColumnRenamed("pregunta", "texto"), ["id_pregunta"], "asked"
    )
    passage_topics = compute_topic_distribution(
        retriever.passages_among(pairs), passage_key, "offered"
    )
    dot_product = "aggregate(map_entries(asked), 0D, (sum, entry) -> sum + entry.value * coalesce(offered[entry.key], 0))"
    pairs_with_topics = lookup_join(
        pairs.join(question_topics, "id_pregunta", "left"), passage_topics, passage_key
    )
    return pairs_with_topics.withColumn(
        "agreement", F.expr(f"sqrt(coalesce({dot_product}, 0))")
    )
