"""Retrieval evaluation on labelled questions and knowledge base coverage analysis."""

from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelake.operators.sizing import repartition_if_small
from carelake.retrieval.answers import (
    ANSWERED,
    GLOSSARY_FILES,
    REFUSALS,
    Retriever,
    file_starts_with,
)
from carelake.retrieval.terms import Lexicon
from carelake.sources.tables import write_parquet

# Labels for questions that should be answered and refused, respectively.
IN_DOMAIN = "dominio"
OFF_TOPIC = "ruido"

# Distance thresholds to sweep, in hundredths.
TERM_THRESHOLDS = (130, 150, 170, 190)
PLAIN_THRESHOLDS = (75, 95, 115, 135, 155)


def filter_labelled(questions: DataFrame) -> DataFrame:
    """Return the questions labelled as in-domain or off-topic."""
    return questions.filter(F.col("tipo").isin(IN_DOMAIN, OFF_TOPIC))


def run_scorecard(
    retriever: Retriever, questions: DataFrame, results_path: str
) -> DataFrame:
    """Write each labelled question's status and pass/fail result, and return pass rate and status counts per label.

    An in-domain question passes if it is answered; an off-topic question passes if it is refused.
    """
    labelled = filter_labelled(questions)
    results = labelled.join(
        retriever.answers(labelled).select("id_pregunta", "status"), "id_pregunta"
    ).selectExpr(
        "id_pregunta",
        "pregunta",
        "tipo",
        "status",
        f"(tipo = '{IN_DOMAIN}') = (status = '{ANSWERED}') AS passed",
    )
    return (
        write_parquet(results, results_path)
        .groupBy("tipo")
        .agg(
            F.count("*").alias("total"),
            F.count_if("passed").alias("passed"),
            F.expr("count_if(passed) / count(*) AS pass_rate"),
            *(
                F.expr(f"count_if(status = '{status}') AS {status}")
                for status in (ANSWERED, *REFUSALS)
            ),
        )
    )


def threshold_sweep(
    retriever: Retriever,
    questions: DataFrame,
    term_thresholds: tuple[int, ...] = TERM_THRESHOLDS,
    plain_thresholds: tuple[int, ...] = PLAIN_THRESHOLDS,
) -> DataFrame:
    """Count answered in-domain and refused off-topic questions for each threshold pair, using a single search."""
    labelled = filter_labelled(questions)
    min_distances = (
        retriever.candidates(labelled)
        .filter("NOT blocked")
        .groupBy("id_pregunta")
        .agg(
            F.expr("min(if(has_term, adjusted, NULL)) AS term"),
            F.expr("min(if(has_term, NULL, adjusted)) AS plain"),
        )
    )
    grid = ", ".join(
        f"({term}, {plain})"
        for term, plain in product(term_thresholds, plain_thresholds)
    )
    # This unlabelled row affects no counts, but ensures every threshold pair appears even with no questions.
    placeholder = questions.sparkSession.sql("SELECT string(NULL) AS tipo")
    return (
        labelled.join(min_distances, "id_pregunta", "left")
        .unionByName(placeholder, allowMissingColumns=True)
        .selectExpr(
            "tipo",
            "term",
            "plain",
            f"inline(array({grid})) AS (term_limit, plain_limit)",
        )
        .withColumn(
            "answered",
            F.expr("(term <= term_limit / 100 OR plain <= plain_limit / 100) IS TRUE"),
        )
        .groupBy("term_limit", "plain_limit")
        .agg(
            F.expr(f"count_if(tipo = '{IN_DOMAIN}') AS domain_total"),
            F.expr(f"count_if(tipo = '{IN_DOMAIN}' AND answered) AS domain_answered"),
            F.expr(f"count_if(tipo = '{OFF_TOPIC}') AS noise_total"),
            F.expr(f"count_if(tipo = '{OFF_TOPIC}' AND NOT answered) AS noise_refused"),
        )
    )


def ranking_quality(
    retriever: Retriever, questions: DataFrame, k_values: tuple[int, ...] = (1, 3, 15)
) -> DataFrame:
    """Compute hits@k and mean reciprocal rank of passages matching the question's topic, before and after reranking."""
    labelled = questions.filter("tema IS NOT NULL")
    relevant = (
        retriever.reranked(labelled)
        .join(labelled.select("id_pregunta", "tema"), "id_pregunta")
        .join(retriever.passages, [*retriever.key, "tema"], "left_semi")
    )
    best_ranks = relevant.groupBy("id_pregunta").agg(
        F.min("knn_rank").alias("knn"), F.min("new_rank").alias("reranked")
    )

    def build_metrics(ranking: str) -> str:
        hits = ", ".join(f"count_if({ranking} <= {k}) AS hits_at_{k}" for k in k_values)
        return f"struct('{ranking}' AS ranking, count(*) AS questions, {hits}, avg(coalesce(1 / {ranking}, 0)) AS mrr)"

    ranks = labelled.join(best_ranks, "id_pregunta", "left")
    return ranks.selectExpr(
        f"array({build_metrics('knn')}, {build_metrics('reranked')}) AS both"
    ).selectExpr("inline(both)")


def knowledge_gaps(
    lexicon: Lexicon, questions: DataFrame, passages: DataFrame
) -> DataFrame:
    """Count the questions and passages that mention each domain term.

    A term is a gap if it appears in at least one question but in no glossary passage.
    """
    question_terms = lexicon.gate(
        repartition_if_small(questions.select("pregunta"))
    ).select(F.explode("terms").alias("term"))
    searchable = lexicon.searchable(
        repartition_if_small(passages.select("archivo", "texto"))
    )
    matched = lexicon.vocabulary.select_listed(searchable, "lemmas", "as_lemma")
    matched = lexicon.vocabulary.find_in_text(matched, "folded", "as_text")
    coverage = (
        matched.selectExpr("archivo", "explode(array_union(as_lemma, as_text)) AS term")
        .groupBy("term")
        .agg(
            F.count("*").alias("passages"),
            F.count_distinct("archivo").alias("file_count"),
            F.count_if(file_starts_with(GLOSSARY_FILES)).alias("glossary_passages"),
        )
    )
    return (
        lexicon.vocabulary.entries.selectExpr("word AS term")
        .join(
            question_terms.groupBy("term").agg(F.count("*").alias("questions")),
            "term",
            "left",
        )
        .join(coverage, "term", "left")
        .fillna(0)
        .withColumn("is_gap", F.expr("questions > 0 AND glossary_passages = 0"))
    )
