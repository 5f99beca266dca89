"""Question-answering job that indexes documents and writes answers with citations."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.retrieval.answers import Retriever
from carelake.retrieval.encoders import DEFAULT_ENCODER, Encoder, embed
from carelake.retrieval.index import CHUNK_KEY, ChunkIndex
from carelake.retrieval.terms import PLAIN_LEMMATISER, Lemmatiser, Lexicon
from carelake.sources.documents import read_documents
from carelake.sources.scratch import materialize, scratch_scope
from carelake.sources.tables import write_parquet


def index_folder(
    spark: SparkSession,
    folder: str,
    lexicon: Lexicon,
    index_path: str,
    encoder: Encoder = DEFAULT_ENCODER,
) -> DataFrame:
    """Build or refresh the index for a folder of Markdown files and return each file's sync status."""
    return ChunkIndex(spark, index_path, encoder, lexicon.lemmatise).sync(
        read_documents(spark, folder)
    )


def search_folder(
    folder: str,
    queries: DataFrame,
    k: int,
    index_path: str,
    encoder: Encoder = DEFAULT_ENCODER,
    lemmatiser: Lemmatiser = PLAIN_LEMMATISER,
) -> DataFrame:
    """Return the `k` nearest chunks in a folder of Markdown files for each query (id_pregunta, pregunta).

    Content already indexed at `index_path` is not re-encoded.
    """
    index = ChunkIndex(queries.sparkSession, index_path, encoder, lemmatiser)
    index.sync(read_documents(queries.sparkSession, folder))
    return index.search(queries, k)


@scratch_scope()
def run_answering(
    documents: DataFrame,
    questions: DataFrame,
    lexicon: Lexicon,
    index_path: str,
    answers_path: str,
    encoder: Encoder = DEFAULT_ENCODER,
) -> DataFrame:
    """Answer questions (id_pregunta, pregunta) from documents, then write and return the answers.

    `documents` comes from read_documents() for a folder or from decode_documents() for a file listing.
    """
    retriever = build_indexed_retriever(documents, lexicon, index_path, encoder)
    return write_parquet(
        retriever.answers(encode_questions(questions, encoder)), answers_path
    )


def build_indexed_retriever(
    documents: DataFrame,
    lexicon: Lexicon,
    index_path: str,
    encoder: Encoder = DEFAULT_ENCODER,
) -> Retriever:
    """Incrementally sync the index at `index_path` with the documents and return a retriever over it."""
    index = ChunkIndex(documents.sparkSession, index_path, encoder, lexicon.lemmatise)
    index.sync(documents)
    return Retriever(index.chunks(), lexicon, CHUNK_KEY, encoder.width)


def encode_questions(
    questions: DataFrame, encoder: Encoder = DEFAULT_ENCODER
) -> DataFrame:
    """Add an `embedding` of each lower-cased question, materialized so it is computed only once."""
    return materialize(
        questions.withColumn("embedding", embed(F.lower("pregunta"), encoder))
    )
