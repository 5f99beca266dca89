"""Helpers for building small synthetic test corpora."""

from random import Random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import create_df

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
# Names of the operators' intermediate and output columns, plus one that requires quoting.
CONFLICTING_COLUMNS = (
    "row",
    "size",
    "rank",
    "score",
    "offset",
    "start",
    "length",
    "spans",
    "kept",
    "node",
    "vector",
    "fingerprint",
    "component_id",
    "identity",
    "document",
    "position",
    "target",
    "digest",
    "payload",
    "parcel",
    "number",
    "a.b",
)
SYLLABLES = {
    "north": ["ka", "tor", "vek", "sto", "hul", "ny"],
    "south": ["mi", "ñe", "lo", "chá", "dii", "qua"],
    "east": ["да", "ро", "ми", "же"],
}


def generate_text(rng: Random, num_words: int, language: str = "north") -> str:
    return " ".join(
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(num_words)
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: F.lit("other") for name in CONFLICTING_COLUMNS})


def documents(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Create documents from (doc_id, text, lang, source) tuples, padding with nulls and adding conflicting columns."""
    return with_conflicting_columns(
        create_df(
            spark, DOCUMENTS_SCHEMA, [(*row, *[None] * (5 - len(row))) for row in rows]
        )
    )


def find_connected_components(
    nodes: list[int], edges: list[tuple[int, int]]
) -> dict[int, int]:
    components = {node: {node} for node in nodes}
    for left, right in edges:
        if components[left] is not components[right]:
            merged = components[left] | components[right]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}
