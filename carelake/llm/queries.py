"""Queries that run each operator over a full table with production settings, as functions of (spark, data_dir).

`data_dir` contains `documents`, `labels`, `embeddings` and `pages` as `<table>.parquet`. Queries that train a model
exclude a fixed fold of the documents from training and flag it as `held_out` for evaluation.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.llm import (
    language,
    mixing,
    neighbour_graph,
    ngram_model,
    packing,
    repeats,
    simhash,
    toxicity,
    warc,
)
from carelake.llm.product_quantiser import find_near_duplicate_vectors
from carelake.operators.sizing import repartition_if_small
from carelake.session import apply_defaults
from carelake.sources.scratch import new_scratch_path

SOURCE_WEIGHTS = (3, 1, 2)
MIX_BUDGET = 1.5
MAX_EPOCHS = 2
TOKENIZER_FILE = "byte_bpe_50k.json"
END_OF_DOCUMENT = 1


def load_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a table, repartitioning it for parallelism if it is a single small file."""
    df = apply_defaults(spark).read.parquet(f"{data_dir}/{table_name}.parquet")
    return repartition_if_small(df) if len(df.inputFiles()) == 1 else df


def in_fold(fold: int, n_folds: int) -> Column:
    """Return whether a row belongs to `fold`, based on the CRC32 of `doc_id`. Null ids belong to no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def graph_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 20 neighbours by inner product for every twentieth vector."""
    embeddings = load_corpus_table(spark, data_dir, "embeddings")
    return neighbour_graph.search_graph(
        neighbour_graph.build_graph(embeddings), embeddings.filter("vec_id % 20 = 0")
    )


def embedding_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's near-duplicate count within its label and the smallest id in its cluster."""
    return find_near_duplicate_vectors(load_corpus_table(spark, data_dir, "embeddings"))


def simhash_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's fingerprint and the smallest id in its near-duplicate cluster."""
    clusters = simhash.cluster_by_simhash(
        load_corpus_table(spark, data_dir, "documents")
    )
    return clusters.withColumn("fingerprint", F.format_string("%016x", "fingerprint"))


def lm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under an n-gram model (80% training split) and a unigram baseline."""
    documents = load_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    documents = documents.withColumn("held_out", in_fold(1, 5))
    model = ngram_model.fit_ngram_model(documents.filter("NOT held_out"))
    scored = ngram_model.score_unigram_baseline(
        ngram_model.score_documents(documents, model), model.vocabulary
    )
    train_tokens = F.lit(model.vocabulary.n_tokens).cast("bigint").alias("train_tokens")
    return scored.select(
        "doc_id", "held_out", "n_tokens", "n_known", train_tokens, "base_score", "score"
    )


def suffix_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's repeated byte and span counts, and the SHA-256 of the remaining bytes."""
    return repeats.find_repeated_spans(
        load_corpus_table(spark, data_dir, "documents")
    ).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - length(kept) AS n_removed",
        "bigint(size(spans)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def standard_packing(
    documents: DataFrame, tokenizer_dir: str | None = None, order: Column | None = None
) -> DataFrame:
    """Pack documents into 2048-token sequences, returning each chunk's placement and a checksum of its token ids.

    Sequences follow `order`, or are shuffled if it is None. `tokenizer_dir` defaults to $TOKENIZER_DIR.
    """
    tokenizer_path = f"{tokenizer_dir or 'file://' + os.path.abspath(os.environ['TOKENIZER_DIR'])}/{TOKENIZER_FILE}"
    tokenized = packing.tokenize_documents(
        documents, tokenizer_path, END_OF_DOCUMENT, order=order
    )
    chunks, plan = packing.plan_sequences(tokenized)
    checksummed = chunks.select(
        "doc_id",
        "start",
        "length",
        F.crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "position",
    )
    return packing.assign_sequences(checksummed, plan).drop("position")


def sequence_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into training sequences."""
    return standard_packing(load_corpus_table(spark, data_dir, "documents"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and toxic passages, using a model trained on 80% of the labels."""
    documents = load_corpus_table(spark, data_dir, "documents")
    held_out = in_fold(0, 5)
    model = toxicity.fit_toxicity_model(
        documents, load_corpus_table(spark, data_dir, "labels").filter(~held_out)
    )
    predicted = (F.col("score") >= 0.5).cast("int").alias("predicted")
    scored = toxicity.score_toxicity(documents, model)
    return scored.select(
        "doc_id", held_out.alias("held_out"), "score", predicted, "passages"
    )


def warc_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC archives, then read them back and build a capture index."""
    archive_dir = new_scratch_path(spark, "archives")
    warc.write_archives(load_corpus_table(spark, data_dir, "pages"), archive_dir)
    return warc.build_capture_index(warc.read_archives(spark, archive_dir)).drop("url")


def standard_mix(documents: DataFrame) -> DataFrame:
    """Plan a data mix of 1.5 times the corpus size, capped at two epochs per source, ramping to the source weights."""
    measured = mixing.measure_documents(documents)
    sources = mixing.allocate_budget(
        mixing.assign_round_robin_weights(measured, SOURCE_WEIGHTS),
        MIX_BUDGET,
        MAX_EPOCHS,
    )
    return mixing.plan_mix(
        measured, sources.withColumn("schedule", mixing.ramp_schedule(MIX_BUDGET))
    )


def curriculum_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words sampled from each document and its positions in the training order."""
    plan = mixing.with_positions(
        standard_mix(load_corpus_table(spark, data_dir, "documents"))
    )
    return plan.select("doc_id", "size", "source_size", "target", "taken", "positions")


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, using a model trained on two thirds of the documents."""
    documents = load_corpus_table(spark, data_dir, "documents").withColumn(
        "held_out", in_fold(1, 3)
    )
    model = language.fit_language_model(documents.filter("NOT held_out"))
    return language.identify_language(documents, model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )
