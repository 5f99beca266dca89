"""Text lemmatisation and off-topic question detection."""

from collections.abc import Callable
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.functions.text import fold_accents, split_words
from carelake.operators.word_table import WordTable
from carelake.operators.workers import cache_per_worker
from carelake.schemas import LEXICON
from carelake.sources.tables import create_empty_df

# Punctuation trimmed from both ends of each word in a question.
EDGE_PUNCTUATION = "?,.¿()¡!"


@dataclass(frozen=True)
class Lemmatiser:
    """A callable that derives a lowercase, accent-folded `lemmas` column from the given text column.

    An index stores `name` and recomputes its terms when the name changes.
    """

    name: str
    add_lemmas: Callable[[DataFrame, str], DataFrame]

    def __call__(self, df: DataFrame, text: str) -> DataFrame:
        return self.add_lemmas(df, text)


# Fallback when no lemmatiser is available: treat each token as its own lemma.
PLAIN_LEMMATISER = Lemmatiser(
    "plain",
    lambda df, text: df.withColumn("lemmas", _fold_word_accents(plain_terms(text))),
)


def plain_terms(text: str) -> Column:
    """Lowercase the text column and split it on whitespace. This is the fallback when there is no lemmatiser."""
    return split_words(_lowercase_text(text))


def question_words(text: str) -> Column:
    """Return sorted, distinct lowercase words of two or more characters, stripped of edge punctuation and accents."""
    trimmed = F.transform(
        plain_terms(text), lambda word: F.btrim(word, F.lit(EDGE_PUNCTUATION))
    )
    return sorted_set(
        _fold_word_accents(F.filter(trimmed, lambda word: F.length(word) > 1))
    )


def sorted_set(words: Column | str) -> Column:
    """Deduplicate an array of words and sort it by code point."""
    return F.sort_array(F.array_distinct(words))


def table_lemmatiser(word_forms: WordTable) -> Lemmatiser:
    """Create a lemmatiser backed by a lookup table of word forms, in which stop words map to null."""

    def add_lemmas(df: DataFrame, text: str) -> DataFrame:
        tokens = df.withColumn(
            "lemmas",
            F.regexp_extract_all(
                _lowercase_text(text), F.lit(r"[\p{L}\p{M}\p{Nd}_]{2,}+"), 0
            ),
        )
        return word_forms.translate(tokens, "lemmas", "lemmas").withColumn(
            "lemmas", _fold_word_accents("lemmas")
        )

    return Lemmatiser(f"table-{word_forms.digest()}", add_lemmas)


def model_lemmatiser(
    name: str, load_model: Callable[[], Callable[[list[str]], list[list[str]]]]
) -> Lemmatiser:
    """Create a lemmatiser backed by an arbitrary model.

    `load_model` runs once per worker and returns a function that lemmatises a batch of lowercase texts.
    """

    def add_lemmas(df: DataFrame, text: str) -> DataFrame:
        get_model = cache_per_worker(df.sparkSession, load_model)

        @F.arrow_udf("array<string>")
        def lemmatise_batch(texts: pa.Array) -> pa.Array:
            return pa.array(get_model()(texts.to_pylist()), pa.list_(pa.string()))

        return df.withColumn(
            "lemmas", _fold_word_accents(lemmatise_batch(_lowercase_text(text)))
        )

    return Lemmatiser(name, add_lemmas)


@dataclass(frozen=True)
class Lexicon:
    """A lemmatiser, the domain vocabulary and the noise words that indicate an off-topic question."""

    lemmatise: Lemmatiser
    vocabulary: WordTable
    noise: WordTable

    @classmethod
    def from_table(
        cls, table: DataFrame, lemmatiser: Lemmatiser | None = None
    ) -> "Lexicon":
        """Build a lexicon from (forma, lema, clase) rows, where clase is dominio, ruido, vacia (stop word) or null."""

        def build_word_table(word_class: str) -> WordTable:
            return WordTable(
                table.filter(f"clase = '{word_class}'").selectExpr(
                    "forma AS word", "forma AS value"
                )
            )

        word_forms = WordTable(
            table.selectExpr(
                "forma AS word", "if(clase = 'vacia', NULL, lema) AS value"
            )
        )
        return cls(
            lemmatiser or table_lemmatiser(word_forms),
            build_word_table("dominio"),
            build_word_table("ruido"),
        )

    @classmethod
    def without_terms(
        cls, spark: SparkSession, lemmatiser: Lemmatiser | None = None
    ) -> "Lexicon":
        """Build an empty lexicon for use when there is no table. It blocks no questions and boosts no passages."""
        return cls.from_table(
            create_empty_df(spark, LEXICON), lemmatiser or PLAIN_LEMMATISER
        )

    def gate(self, questions: DataFrame) -> DataFrame:
        """Add each question's `words`, its domain `terms`, and the `is_technical` and `blocked` flags.

        Terms are the lemmas that match the vocabulary, falling back to matching words only if no lemma matches.
        A question is blocked if it has a noise word and no domain term. A question with neither is not blocked.
        """
        df = self.lemmatise(questions, "pregunta").withColumn(
            "words", question_words("pregunta")
        )
        df = self.vocabulary.select_listed(df, "lemmas", "lemma_terms")
        df = self.vocabulary.select_listed(df, "words", "word_terms")
        df = self.noise.select_listed(df, "words", "noise")
        terms = sorted_set(F.expr("if(size(lemma_terms) > 0, lemma_terms, word_terms)"))
        return df.withColumn("terms", terms).selectExpr(
            *questions.columns,
            "words",
            "terms",
            "size(terms) > 0 AS is_technical",
            "size(terms) = 0 AND size(noise) > 0 AS blocked",
        )

    def searchable(self, passages: DataFrame) -> DataFrame:
        """Add the `folded` text and `lemmas` columns used for term matching, reusing stored `terms` if present."""
        has_stored_terms = "terms" in passages.columns
        df = (
            passages.withColumnRenamed("terms", "lemmas")
            if has_stored_terms
            else self.lemmatise(passages, "texto")
        )
        return df.withColumn("folded", F.lower("texto")).withColumn(
            "folded", fold_accents(F.col("folded"))
        )


def _lowercase_text(text: str) -> Column:
    return F.expr(f"lower(coalesce({text}, ''))")


def _fold_word_accents(words: Column | str) -> Column:
    return F.transform(words, fold_accents)
