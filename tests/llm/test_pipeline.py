"""Tests for the pipeline stages on synthetic documents, and for every query on empty tables."""

from collections import Counter
from random import Random

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from carelake.llm import queries
from carelake.sources.tables import write_parquet
from tests.llm.corpus import DOCUMENTS_SCHEMA, documents, generate_text
from tests.support import create_arrow_table, collect_sorted_rows

TABLE_SCHEMAS = {
    "documents": DOCUMENTS_SCHEMA,
    "labels": "doc_id bigint, quality int, toxic int",
    "embeddings": "vec_id bigint, embedding array<float>, label int",
    "pages": "page_id bigint, url string, html string",
}


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    rng = Random(0)
    languages = ["north", "south"]
    shared_passage = generate_text(rng, 60)
    clean_rows = [
        (
            n,
            generate_text(rng, 150, languages[n % 2]),
            languages[n % 2],
            "ab"[n % 3 // 2],
        )
        for n in range(40)
    ]
    clean_rows += [
        (40, generate_text(rng, 30_000), None, None),
        (None, generate_text(rng, 150), "north", "a"),
    ]
    overlapping_rows = [
        (50 + n, f"{generate_text(rng, 200)} {n}{shared_passage}{n}", "north", "b")
        for n in range(3)
    ]
    duplicate_rows = [
        clean_rows[0],
        (60, clean_rows[1][1], "south", "a"),
        (61, clean_rows[40][1] + " ka", "north", "b"),
    ]
    non_alpha_rows = [
        (70, None, "north", "a"),
        (71, "", None, "a"),
        (72, "12 34", "south", None),
    ]
    docs_df = documents(
        spark, clean_rows + overlapping_rows + duplicate_rows + non_alpha_rows
    )
    stage_outputs = []
    columns = docs_df.columns
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.columns == columns
        docs_df = write_parquet(
            stage(spark, docs_df, str(tmp_path)), f"{tmp_path}/{name}"
        )
        stage_outputs.append(docs_df)

    filtered, deduplicated, spans_removed, mixed = (
        Counter(collect_sorted_rows(df, "doc_id", "text")) for df in stage_outputs[:4]
    )
    assert filtered == Counter(
        row[:2] for row in clean_rows + overlapping_rows + duplicate_rows
    )
    assert deduplicated == Counter(row[:2] for row in clean_rows + overlapping_rows)
    assert spans_removed == Counter(
        (doc_id, text.replace(shared_passage, "")) for doc_id, text in deduplicated
    )
    assert stage_outputs[2].filter("NOT n_chars <=> length(text)").isEmpty()
    assert mixed.keys() <= spans_removed.keys() and set(mixed.values()) == {1, 2}
    assert Counter(collect_sorted_rows(docs_df.filter("start = 0"), "doc_id")) == {
        (doc_id,): n for (doc_id, _), n in mixed.items()
    }


@pytest.mark.parametrize(
    "query",
    [
        queries.graph_neighbours,
        queries.embedding_dedup,
        queries.simhash_dedup,
        queries.lm_scores,
        queries.suffix_dedup,
        queries.sequence_packing,
        queries.toxicity_scores,
        queries.warc_round_trip,
        queries.curriculum_mix,
        queries.language_id,
        corpus_pipeline.run,
    ],
)
def test_empty_tables_give_empty_results(spark, tmp_path, query):
    for name, schema in TABLE_SCHEMAS.items():
        pq.write_table(create_arrow_table(schema, []), tmp_path / f"{name}.parquet")
    assert query(spark, str(tmp_path)).collect() == []
