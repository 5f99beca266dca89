"""Build training sequences from raw documents: language filtering, deduplication, source mixing and packing.

Each stage takes (spark, docs, sf_dir) and derives any models or statistics from `docs` alone. All but the last
preserve the columns of `docs`, including any extra ones. Empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.functions.text import quoted
from carelake.llm.language import UNDETERMINED, fit_language_model, identify_language
from carelake.llm.mixing import apply_mix
from carelake.llm.packing import storage_order_key
from carelake.llm.queries import load_corpus_table, standard_mix, standard_packing
from carelake.llm.repeats import remove_repeated_spans
from carelake.llm.simhash import drop_near_duplicates
from carelake.sources.scratch import new_scratch_path, scratch_scope
from carelake.sources.tables import write_parquet

MIN_LANGUAGE_SCORE = 0.9


def filter_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with null text, no letters, or a low-confidence language prediction.

    The model is trained on the `lang` labels in `docs`. If there are no labels, all documents are dropped.
    """
    model_input = docs.select("text", F.struct(*map(quoted, docs.columns)).alias("row"))
    scored = identify_language(model_input, fit_language_model(docs))
    return scored.filter(
        (F.col("lang_pred") != UNDETERMINED) & (F.col("score") >= MIN_LANGUAGE_SCORE)
    ).select("row.*")


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest id (nulls last) in each cluster of SimHash near-duplicates."""
    return drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove duplicate spans of at least 200 bytes, drop documents this leaves empty, and update `n_chars`."""
    return remove_repeated_spans(docs).withColumn(
        "n_chars", F.length("text").cast("bigint")
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample whole rows to per-source targets, in curriculum order. Drop documents with no words."""
    return apply_mix(docs, standard_mix(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all rows, including duplicates, into 2048-token sequences. Null text is treated as empty.

    Sequences are numbered in input row order, so reading them sequentially preserves the curriculum.
    """
    return standard_packing(docs, order=storage_order_key(docs))


STAGES = [
    ("language_id", filter_language),
    ("simhash_dedup", drop_near_copies),
    ("suffix_dedup", cut_repeated_passages),
    ("curriculum_mix", mix_sources),
    ("sequence_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`, writing each result to the cluster's shared storage."""
    docs = load_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        output_path = new_scratch_path(spark, name)
        with scratch_scope():
            docs = write_parquet(stage(spark, docs, sf_dir), output_path)
    return docs
