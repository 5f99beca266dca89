"""Entry points that run each retrieval step on a data directory. Output tables are written to scratch space."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.operators.approx_neighbours import approximate_neighbours
from carelake.operators.neighbours import nearest_neighbours
from carelake.operators.sizing import repartition_if_small
from carelake.retrieval import chunks, evaluation
from carelake.retrieval.answers import Retriever, Search
from carelake.retrieval.encoders import DEFAULT_ENCODER, Encoder, embed
from carelake.retrieval.index import ChunkIndex
from carelake.retrieval.terms import Lemmatiser, Lexicon, plain_terms
from carelake.sources.documents import decode_documents
from carelake.sources.scratch import new_scratch_path
from carelake.sources.tables import load_table, write_parquet


def corpus_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the Markdown files in the knowledge base's file listing."""
    return decode_documents(load_table(spark, data_dir, "kb_archivos"))


def markdown_chunks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the documents into chunks, each prefixed with its heading."""
    return chunks.markdown_chunks(repartition_if_small(corpus_ingest(spark, data_dir)))


def embed_texts(
    spark: SparkSession, data_dir: str, encoder: Encoder = DEFAULT_ENCODER
) -> DataFrame:
    """Compute a unit-length embedding for each text in the documents table."""
    texts = repartition_if_small(
        load_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    return texts.select("doc_id", embed(F.col("text"), encoder).alias("embedding"))


def extract_terms(
    spark: SparkSession, data_dir: str, lemmatiser: Lemmatiser | None = None
) -> DataFrame:
    """Extract each indexed passage's lemmas and the fallback terms used when there is no lemmatiser."""
    lexicon = Lexicon.from_table(load_table(spark, data_dir, "lexico"), lemmatiser)
    passages = repartition_if_small(
        load_table(spark, data_dir, "kb_indice").select("id_fragmento", "texto")
    )
    fallback_terms = plain_terms("texto").alias("plain_terms")
    return lexicon.lemmatise(passages, "texto").select(
        "id_fragmento", "lemmas", fallback_terms
    )


def domain_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract words and domain terms from each logged question, and flag off-topic questions as blocked."""
    questions = repartition_if_small(
        load_table(spark, data_dir, "preguntas").select("id_pregunta", "pregunta")
    )
    return stored_lexicon(spark, data_dir).gate(questions).drop("pregunta")


def index_corpus(
    spark: SparkSession, data_dir: str, encoder: Encoder = DEFAULT_ENCODER
) -> DataFrame:
    """Index the document chunks with their terms and embeddings, and return the indexed chunks."""
    index = ChunkIndex(
        spark,
        new_scratch_path(spark, "index"),
        encoder,
        stored_lexicon(spark, data_dir).lemmatise,
    )
    index.sync(corpus_ingest(spark, data_dir))
    return index.chunks()


def search_documents(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """Index the documents and return the `k` nearest chunks to each test question's text."""
    index = ChunkIndex(spark, new_scratch_path(spark, "index"))
    index.sync(corpus_ingest(spark, data_dir))
    return index.search(_load_test_questions(spark, data_dir), k)


def knn_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 15 nearest indexed passages for each test question using exact search."""
    retriever = stored_retriever(spark, data_dir)
    pairs = retriever.neighbours(_load_test_questions(spark, data_dir)).join(
        retriever.passages, "id_fragmento"
    )
    return pairs.select(
        "id_pregunta", "knn_rank", "id_fragmento", "archivo", "distance"
    )


def approx_knn_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 15 nearest indexed passages for each logged question using approximate search."""
    retriever = stored_retriever(spark, data_dir, approximate_neighbours)
    pairs = retriever.neighbours(load_table(spark, data_dir, "preguntas"))
    return pairs.select("id_pregunta", "knn_rank", "id_fragmento", "distance")


def lexical_rerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rerank each test question's neighbours, boosting glossary and rule passages that contain its terms."""
    reranked = stored_retriever(spark, data_dir).reranked(
        _load_test_questions(spark, data_dir)
    )
    return reranked.select(
        "id_pregunta",
        "new_rank",
        "id_fragmento",
        "knn_rank",
        "distance",
        "has_term",
        "adjusted",
    )


def answer_from_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one cited passage or a refusal for each test question."""
    return stored_retriever(spark, data_dir).answers(
        _load_test_questions(spark, data_dir)
    )


def answer_question_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return an answer or a refusal for each logged question using approximate search."""
    retriever = stored_retriever(spark, data_dir, approximate_neighbours)
    return write_parquet(
        retriever.answers(load_table(spark, data_dir, "preguntas")),
        new_scratch_path(spark, "answers"),
    )


def retrieval_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how many in-domain test questions are answered and how many off-topic ones are refused."""
    results_path = new_scratch_path(spark, "scorecard")
    return evaluation.run_scorecard(
        stored_retriever(spark, data_dir),
        _load_test_questions(spark, data_dir),
        results_path,
    )


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count answers and refusals over a grid of the two distance thresholds."""
    return evaluation.threshold_sweep(
        stored_retriever(spark, data_dir), _load_test_questions(spark, data_dir)
    )


def ranking_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hits@k and MRR for passages on the question's topic, before and after reranking."""
    return evaluation.ranking_quality(
        stored_retriever(spark, data_dir), _load_test_questions(spark, data_dir)
    )


def knowledge_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the questions that mention each domain term and the passages that cover it."""
    questions = load_table(spark, data_dir, "preguntas")
    passages = load_table(spark, data_dir, "kb_indice")
    return evaluation.knowledge_gaps(
        stored_lexicon(spark, data_dir), questions, passages
    )


def stored_lexicon(spark: SparkSession, data_dir: str) -> Lexicon:
    """Load the lexicon of word forms and term lists from the data directory."""
    return Lexicon.from_table(load_table(spark, data_dir, "lexico"))


def stored_retriever(
    spark: SparkSession, data_dir: str, search: Search = nearest_neighbours
) -> Retriever:
    """Create a retriever over the passage index in the data directory."""
    return Retriever(
        load_table(spark, data_dir, "kb_indice"),
        stored_lexicon(spark, data_dir),
        search=search,
    )


def _load_test_questions(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "preguntas_prueba")
