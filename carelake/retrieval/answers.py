"""Answer each embedded question with a single cited passage or a refusal."""

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carelake.functions.vectors import is_valid_vector
from carelake.operators.joins import semi_join
from carelake.operators.neighbours import nearest_neighbours
from carelake.operators.sizing import repartition_if_small
from carelake.retrieval.terms import Lexicon
from carelake.schemas import Schema
from carelake.sources.scratch import materialize

ANSWERED = "answered"
REFUSALS = {
    "out_of_domain": "La pregunta no trata de los temas de esta base de conocimiento.",
    "below_threshold": "Ningún documento responde a la pregunta con suficiente certeza.",
    "no_results": "No se encontró ningún pasaje para la pregunta.",
}

# File name prefixes for documents that define terms (glossary) and documents that state rules (guidance).
GLOSSARY_FILES = ("definiciones", "glosario")
GUIDANCE_FILES = ("faq", "politicas", "instrucciones")

# Called as search(queries, points, k), like nearest_neighbours() and approximate_neighbours().
Search = Callable[[DataFrame, DataFrame, int], DataFrame]


def file_starts_with(prefixes: tuple[str, ...]) -> Column:
    """Check whether the passage's file name starts with any of the prefixes."""
    return reduce(or_, (F.col("archivo").startswith(prefix) for prefix in prefixes))


@dataclass(frozen=True)
class RetrievalPolicy:
    """Retrieval settings: number of neighbours, domain term bonus per document type, and distance thresholds.

    For unit vectors the squared distance is 2 - 2 cos. Thresholds apply after the bonus is subtracted.
    """

    neighbours: int = 15
    bonuses: tuple[tuple[tuple[str, ...], float], ...] = (
        (GLOSSARY_FILES, 0.6),
        (GUIDANCE_FILES, 0.3),
    )
    term_limit: float = 1.7
    plain_limit: float = 1.15

    def adjusted_distance(self) -> Column:
        """Return the candidate's distance minus its bonus, clamped to a minimum of 0."""
        bonus_exprs = [
            F.when(F.col("has_term") & file_starts_with(prefixes), bonus)
            for prefixes, bonus in self.bonuses
        ]
        return F.greatest(
            F.col("distance") - F.coalesce(*bonus_exprs, F.lit(0.0)), F.lit(0.0)
        )

    def qualifies(self) -> Column:
        """Check whether the candidate's adjusted distance is within the threshold for citation."""
        return F.expr(
            f"adjusted <= if(has_term, {self.term_limit}D, {self.plain_limit}D)"
        )


@dataclass(frozen=True)
class Retriever:
    """Answers questions (id_pregunta, pregunta, embedding) from passages (*key, archivo, texto, embedding).

    Only embeddings with exactly `width` finite values are included in the search.
    """

    passages: DataFrame
    lexicon: Lexicon
    key: tuple[str, ...] = ("id_fragmento",)
    width: int = 64
    policy: RetrievalPolicy = RetrievalPolicy()
    search: Search = nearest_neighbours

    @property
    def answer_schema(self) -> Schema:
        """The output schema of answers()."""
        return {
            "id_pregunta": "bigint",
            "status": "string",
            **self._citation,
            "confidence": "int",
            "answer": "string",
        }

    def neighbours(self, questions: DataFrame) -> DataFrame:
        """Find and materialize each question's nearest passages (id_pregunta, *key, distance, knn_rank)."""
        has_valid_embedding = is_valid_vector(self.width)
        queries = questions.filter(has_valid_embedding).select(
            "id_pregunta", "embedding"
        )
        points = self.passages.filter(has_valid_embedding).select(
            *self.key, "embedding"
        )
        return materialize(self.search(queries, points, self.policy.neighbours))

    def passages_among(self, knn_pairs: DataFrame) -> DataFrame:
        """Return the passages retrieved for at least one question, without the embedding and topic columns."""
        return semi_join(self.passages.drop("embedding", "tema"), knn_pairs, self.key)

    def candidates(self, questions: DataFrame) -> DataFrame:
        """Return the neighbours with their file, text, lemmas, `blocked` and `has_term` flags and `adjusted` distance.

        Only retrieved passages are lemmatised, once each.
        """
        knn_pairs = self.neighbours(questions)
        return self._scored(questions, knn_pairs, self.passages_among(knn_pairs))

    def reranked(self, questions: DataFrame) -> DataFrame:
        """Return the candidates with `new_rank`, ordered by adjusted distance with ties broken by k-NN rank."""
        window = Window.partitionBy("id_pregunta").orderBy("adjusted", "knn_rank")
        return self.candidates(questions).withColumn(
            "new_rank", F.row_number().over(window)
        )

    def answers(self, questions: DataFrame) -> DataFrame:
        """Return one row per question with its `status` and, if answered, the best qualifying passage and confidence.

        The aggregation carries passage keys instead of text, which is joined back only for the top candidate.
        """
        knn_pairs = self.neighbours(questions)
        passage_keys = [*self.key, "_repeat"]
        duplicate_rank = F.row_number().over(
            Window.partitionBy(*self.key).orderBy("archivo", "texto")
        )
        passages = materialize(
            self.passages_among(knn_pairs).withColumn("_repeat", duplicate_rank)
        )
        sort_key = F.struct("adjusted", "knn_rank", *passage_keys, "distance")
        best_candidate = F.min(
            F.when(self.policy.qualifies() & ~F.col("blocked"), sort_key)
        ).alias("winner")
        by_question = self._scored(questions, knn_pairs, passages).groupBy(
            "id_pregunta"
        )
        best_matches = by_question.agg(
            F.max("blocked").alias("blocked"), best_candidate
        )
        status = f"""CASE WHEN blocked IS NULL THEN 'no_results'
                          WHEN blocked THEN 'out_of_domain'
                          WHEN winner IS NULL THEN 'below_threshold'
                          ELSE '{ANSWERED}' END AS status"""
        return (
            questions.select("id_pregunta")
            .join(best_matches, "id_pregunta", "left")
            .selectExpr(
                "id_pregunta",
                status,
                *(f"winner.{name}" for name in (*passage_keys, "distance")),
            )
            .join(
                passages.select(*dict.fromkeys([*passage_keys, "archivo", "texto"])),
                passage_keys,
                "left",
            )
            .select("id_pregunta", "status", *self._citation)
            .withColumn("confidence", confidence(F.col("distance")))
            .withColumn("answer", _answer_text())
        )

    def _scored(
        self, questions: DataFrame, knn_pairs: DataFrame, passages: DataFrame
    ) -> DataFrame:
        question_terms = self.lexicon.gate(
            repartition_if_small(questions.select("id_pregunta", "pregunta"))
        )
        has_term = F.expr(
            "exists(terms, term -> array_contains(lemmas, term) OR contains(folded, term))"
        )
        return (
            knn_pairs.join(
                question_terms.select("id_pregunta", "terms", "blocked"), "id_pregunta"
            )
            .join(
                self.lexicon.searchable(repartition_if_small(passages)), list(self.key)
            )
            .withColumn("has_term", has_term)
            .withColumn("adjusted", self.policy.adjusted_distance())
            .drop("terms", "folded")
        )

    @property
    def _citation(self) -> Schema:
        dtypes = dict(self.passages.dtypes)
        return {name: dtypes[name] for name in (*self.key, "archivo", "texto")} | {
            "distance": "double"
        }


def confidence(distance: Column) -> Column:
    """Return a percentage, capped at 99, that decreases with the unadjusted distance; null if the distance is null."""
    return F.when(
        distance.isNotNull(),
        F.round(100 / (1 + F.greatest(distance, F.lit(0.01)))).cast("int"),
    )


def _answer_text() -> Column:
    refusals = [
        F.when(F.col("status") == status, message)
        for status, message in REFUSALS.items()
    ]
    return F.coalesce(
        *refusals,
        F.expr(
            r"concat(texto, '\n\nFuente: ', archivo, ' (confianza: ', confidence, '%)')"
        ),
    )
