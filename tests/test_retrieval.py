"""Tests for retrieval steps that have no reference SQL because their results are encoder-dependent or approximate."""

import math
import os
import sys
from dataclasses import replace
from types import SimpleNamespace
from unittest.mock import MagicMock, patch

import numpy as np
import pytest
from pyspark.sql import functions as F

from carelake.plans.queries import answer_questions
from carelake.retrieval import pretrained, queries
from carelake.retrieval.answers import Retriever
from carelake.retrieval.chunks import chunk_texts
from carelake.retrieval.encoders import Encoder, embed, hashing_encoder
from carelake.retrieval.index import ChunkIndex
from carelake.retrieval.terms import Lexicon, model_lemmatiser, sorted_set
from carelake.schemas import LEXICON
from carelake.sources.publishing import TableDirectory
from carelake.sources.scratch import materialize
from carelake.sources.tables import load_table
from tests.support import (
    Stopped,
    assert_tables_equal,
    list_data_files,
    evaluate_expression,
    create_df,
    recorded_shuffles,
    collect_sorted_rows,
    stop_at,
)


def test_chunking_splits_on_headings_blank_lines_and_list_items(spark):
    lines = [
        "short",
        "",
        "# Billing",
        "Billing runs every night.",
        "",
        "* first   item",
        "continues here",
    ]
    lines += [
        "1. numbered step",
        "10. not a new step",
        "## Q",
        "- tiny",
        "¿Is this a question?",
        "###",
    ]
    lines += ["no heading applies here"]
    assert evaluate_expression(spark, chunk_texts, ["\n".join(lines)])[0] == [
        "Billing runs every night.",
        "Billing: * first item continues here",
        "Billing: 1. numbered step 10. not a new step",
        "Q: ¿Is this a question?",
        "no heading applies here",
    ]


def test_embed_returns_unit_vector_for_each_non_blank_text(spark):
    texts = [
        "?!",
        "日本語",
        "🙏",
        "\N{COMBINING ACUTE ACCENT}",
        "\0",
        "palabra " * 50_000,
        "palabra " * 50_000 + "fin",
    ]
    *vectors, null, empty, blank = evaluate_expression(
        spark, embed, [*texts, None, "", " \N{NO-BREAK SPACE}\n"]
    )
    assert (null, empty, blank) == (None, None, None)
    assert np.allclose(np.linalg.norm(vectors, axis=1), 1, atol=1e-5)
    assert vectors[-1] != vectors[-2]
    assert [evaluate_expression(spark, embed, [text])[0] for text in texts] == vectors


def test_embeddings_cluster_by_language(spark, data_dirs):
    folder = data_dirs["sf0.001"]
    embedded_df = (
        queries.embed_texts(spark, folder)
        .join(load_table(spark, folder, "documents"), "doc_id")
        .dropna()
    )
    languages, vectors = map(
        np.array, zip(*collect_sorted_rows(embedded_df, "lang", "embedding"))
    )
    distances = 2 - 2 * vectors @ vectors.T
    same_language = languages[:, None] == languages
    assert (
        distances[same_language & ~np.eye(len(vectors), dtype=bool)].mean()
        < 0.9 * distances[~same_language].mean()
    )


def test_supports_custom_encoder_and_lemmatiser(spark):
    length_encoder = Encoder(
        "lengths", 2, lambda: lambda texts: np.array([[len(text), 4] for text in texts])
    )
    assert evaluate_expression(
        spark, lambda text: embed(text, length_encoder), ["abc"]
    ) == [pytest.approx([0.6, 0.8])]

    lemmatiser = model_lemmatiser(
        "first",
        lambda: lambda texts: [[word[0] for word in text.split()] for text in texts],
    )
    lemmatised_df = lemmatiser(
        create_df(spark, "text string", [("Él Vino",), (None,)]), "text"
    )
    assert collect_sorted_rows(lemmatised_df) == [("Él Vino", ["e", "v"]), (None, [])]


def test_pretrained_encoder_loads_model_lazily():
    encoder = pretrained.sentence_encoder("a-model", 3)
    mock_model = MagicMock()
    with patch.dict(
        sys.modules,
        sentence_transformers=SimpleNamespace(SentenceTransformer=mock_model),
    ):
        assert encoder.load() is mock_model.return_value.encode
    mock_model.assert_called_once_with("a-model")


def test_pretrained_lemmatiser_keeps_only_content_words():
    def make_token(text, is_stop=False, is_punct=False):
        return MagicMock(
            lemma_=text.rstrip("s"),
            is_stop=is_stop,
            is_punct=is_punct,
            __len__=lambda _: len(text),
        )

    tokens = [
        make_token("las", is_stop=True),
        make_token("citas"),
        make_token("...", is_punct=True),
        make_token("x"),
    ]
    spacy = SimpleNamespace(
        load=lambda name, disable: SimpleNamespace(
            pipe=lambda texts: [tokens for _ in texts]
        )
    )
    with patch.dict(sys.modules, spacy=spacy), patch.object(
        pretrained, "model_lemmatiser", lambda _, load: load()
    ):
        assert pretrained.spacy_lemmatiser()(["las citas... x"]) == [["cita"]]


@pytest.mark.parametrize("folder", ["awkward", "empty"])
def test_index_contains_all_chunks_with_terms_and_embeddings(spark, data_dirs, folder):
    folder = data_dirs[folder]
    chunks_df = queries.stored_lexicon(spark, folder).lemmatise(
        queries.markdown_chunks(spark, folder), "texto"
    )
    expected_df = chunks_df.withColumns(
        {"terms": sorted_set("lemmas"), "embedding": embed(F.col("texto"))}
    ).drop("lemmas")
    assert_tables_equal(queries.index_corpus(spark, folder), expected_df)


def documents(spark, **texts):
    return create_df(spark, "archivo string, texto string", list(texts.items()))


def make_constant_encoder(vector):
    return Encoder("stamp", 2, lambda: lambda texts: np.array([vector] * len(texts)))


@pytest.mark.parametrize(
    ("interrupted", "max_deleted"), [(False, 1), (True, 1), (False, 0)]
)
def test_sync_encodes_only_changed_documents(spark, tmp_path, interrupted, max_deleted):
    text = "un párrafo bastante largo"
    new_text = "otro párrafo bastante largo"
    index = ChunkIndex(
        spark,
        f"{tmp_path}/index",
        make_constant_encoder([1, 0]),
        max_deleted=max_deleted,
    )
    index.sync(
        documents(
            spark,
            kept=text,
            edited=f"{text}\n\n{text}",
            emptied=text,
            gone=text,
            short="-",
        )
    )
    index = replace(index, encoder=make_constant_encoder([0, 1]))
    updated_docs_df = documents(
        spark, kept=text, edited=new_text, emptied="-", new=new_text, short="-"
    )

    if interrupted:
        with stop_at(TableDirectory, "_move"), pytest.raises(Stopped):
            index.sync(updated_docs_df)
    else:
        assert collect_sorted_rows(index.sync(updated_docs_df)) == [
            ("edited", "replaced", 2, 1),
            ("emptied", "replaced", 1, 0),
            ("gone", "removed", 1, 0),
            ("kept", "kept", 1, 1),
            ("new", "added", 0, 1),
            ("short", "kept", 0, 0),
        ]
    assert set(collect_sorted_rows(index.sync(updated_docs_df), "outcome")) == {
        ("kept",)
    }
    expected = [
        ("edited", new_text, [0, 1]),
        ("kept", text, [1, 0]),
        ("new", new_text, [0, 1]),
    ]
    assert (
        collect_sorted_rows(index.chunks(), "archivo", "texto", "embedding") == expected
    )

    files = list_data_files(index.path)
    index.sync(updated_docs_df)
    assert list_data_files(index.path) == files


def test_incremental_sync_writes_small_fraction_of_index(spark, tmp_path):
    def make_corpus(suffix_expr):
        text_expr = f"concat('el documento número ', {suffix_expr}) AS texto"
        return spark.range(10_000).selectExpr("string(id) AS archivo", text_expr)

    index = ChunkIndex(spark, f"{tmp_path}/index", hashing_encoder(16))
    index.sync(make_corpus("id"))
    old_files = list_data_files(index.path)
    index.sync(make_corpus("if(id % 100 = 1, -id, id)"))
    assert old_files < list_data_files(index.path)
    new_bytes, old_bytes = (
        sum(map(os.path.getsize, files))
        for files in (list_data_files(index.path) - old_files, old_files)
    )
    assert new_bytes < 0.05 * old_bytes
    assert collect_sorted_rows(
        index.chunks().selectExpr("count(*)", "count_if(contains(texto, '-'))")
    ) == [(10_000, 100)]


def test_lexicon_change_refreshes_terms_without_reencoding(spark, tmp_path):
    docs_df = documents(spark, only="los afiliados piden citas")
    lexicon = Lexicon.from_table(create_df(spark, LEXICON, []))
    ChunkIndex(
        spark, f"{tmp_path}/index", make_constant_encoder([1, 0]), lexicon.lemmatise
    ).sync(docs_df)
    lexicon = Lexicon.from_table(
        create_df(spark, LEXICON, [("piden", "pedir", None), ("los", "el", "vacia")])
    )
    index = ChunkIndex(
        spark, f"{tmp_path}/index", make_constant_encoder([0, 1]), lexicon.lemmatise
    )
    assert collect_sorted_rows(index.sync(docs_df)) == [("only", "kept", 1, 1)]
    assert collect_sorted_rows(index.chunks(), "terms", "embedding") == [
        (["afiliados", "citas", "pedir"], [1, 0])
    ]


def test_model_is_loaded_once_per_worker(spark, tmp_path):
    def load_model():
        (tmp_path / str(os.getpid())).touch(exist_ok=False)
        return lambda texts: np.ones((len(texts), 1))

    texts_df = spark.range(64, numPartitions=64).selectExpr("string(id) AS text")
    assert (
        len(
            texts_df.select(
                embed(F.col("text"), Encoder("counted", 1, load_model))
            ).collect()
        )
        == 64
    )


@pytest.mark.parametrize("folder", ["sf0.01", "empty"])
def test_document_search_matches_brute_force_search(spark, data_dirs, folder):
    folder = data_dirs[folder]
    chunks = (
        queries.index_corpus(spark, folder).orderBy("archivo", "chunk_no").collect()
    )
    vectors = np.array([chunk.embedding for chunk in chunks])
    expected = []
    questions_df = (
        load_table(spark, folder, "preguntas_prueba")
        .select("id_pregunta", embed(F.col("pregunta")))
        .dropna()
    )
    for question_id, query_vector in collect_sorted_rows(questions_df):
        distances = np.square(vectors - query_vector).sum(axis=1)
        for rank, idx in enumerate(distances.argsort(kind="stable")[:3], start=1):
            expected.append(
                (
                    question_id,
                    rank,
                    *chunks[idx][:3],
                    pytest.approx(distances[idx]),
                    query_vector,
                )
            )
    assert collect_sorted_rows(queries.search_documents(spark, folder)) == expected


def test_encoder_change_replaces_all_embeddings(spark, tmp_path):
    index = ChunkIndex(spark, f"{tmp_path}/index")
    docs_df = documents(spark, only="un párrafo bastante largo")
    index.sync(docs_df)
    assert collect_sorted_rows(
        replace(index, encoder=hashing_encoder(64)).sync(docs_df)
    ) == [("only", "replaced", 1, 1)]
    assert collect_sorted_rows(index.chunks().select(F.size("embedding"))) == [(64,)]


@pytest.mark.parametrize("folder", ["awkward", "sf0.01"])
def test_answers_satisfy_status_distance_and_citation_rules(spark, data_dirs, folder):
    folder = data_dirs[folder]
    chunks = (
        queries.index_corpus(spark, folder).orderBy("archivo", "chunk_no").collect()
    )
    vectors = np.array([chunk.embedding for chunk in chunks])
    lemmas = {t for chunk in chunks for t in chunk.terms}
    questions_df = queries.stored_lexicon(spark, folder).gate(
        load_table(spark, folder, "preguntas_prueba")
    )
    questions_df = questions_df.withColumn("embedding", embed(F.lower("pregunta")))
    results = questions_df.join(
        answer_questions(spark, folder), "id_pregunta"
    ).collect()
    assert len(results) == questions_df.count()

    for result in results:
        assert (result.status == "no_results") == (not (result.pregunta or "").strip())
        assert (result.status == "out_of_domain") == result.blocked
        assert (result.status == "answered") == (result.texto is not None)
        if result.status == "answered":
            distances = np.square(vectors - result.embedding).sum(axis=1)
            top_k_distances = {
                chunks[idx][:3]: distances[idx]
                for idx in distances.argsort(kind="stable")[:15]
            }
            assert top_k_distances[
                result.archivo, result.chunk_no, result.texto
            ] == pytest.approx(result.distance)
            assert result.distance <= (2.3 if result.terms else 1.15)
            assert all(
                str(part) in result.answer
                for part in (result.archivo, result.texto, result.confidence)
            )
    assert (
        np.mean(
            [
                result.status == "answered"
                for result in results
                if lemmas & set(result.terms)
            ]
        )
        >= 0.5
    )


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1"])
def test_question_log_answers_match_exact_search_within_tolerance(
    spark, data_dirs, folder
):
    folder = data_dirs[folder]
    retriever = queries.stored_retriever(spark, folder)
    questions_df = load_table(spark, folder, "preguntas")

    kth_distance_df = (
        retriever.neighbours(questions_df)
        .filter("knn_rank = 15")
        .selectExpr("id_pregunta", "distance AS farthest")
    )
    pairs_df = queries.approx_knn_join(spark, folder).join(
        kth_distance_df, "id_pregunta"
    )
    assert (
        pairs_df.select("id_pregunta", "id_fragmento").distinct().count()
        == 15 * kth_distance_df.count()
    )
    assert (
        pairs_df.selectExpr("avg(int(distance <= 1.02 * farthest))").first()[0] >= 0.9
    )

    exact = collect_sorted_rows(
        retriever.answers(questions_df), "id_pregunta", "status", "texto"
    )
    approximate = collect_sorted_rows(
        queries.answer_question_log(spark, folder), "id_pregunta", "status", "texto"
    )
    assert sum(
        a[1] != b[1] for a, b in zip(exact, approximate, strict=True)
    ) <= math.ceil(0.05 * len(exact))
    assert (
        np.mean([a[2] != b[2] for a, b in zip(exact, approximate) if a[2] and b[2]])
        <= 0.25
    )


@pytest.mark.usefixtures("no_broadcast")
def test_candidate_shuffle_excludes_text_and_duplicate_key_is_cited_once(spark):
    rows = [(key, "faq.md", f"texto {key}", [float(key)]) for key in range(20)] + [
        (0, "faq.md", "otro", [0.0])
    ]
    passages_df = create_df(
        spark,
        "id_fragmento bigint, archivo string, texto string, embedding array<float>",
        rows,
    )
    question_rows = [
        (question_id, "cita", [question_id % 20 + 0.25]) for question_id in range(400)
    ]
    questions_df = create_df(
        spark,
        "id_pregunta bigint, pregunta string, embedding array<float>",
        question_rows,
    )

    with recorded_shuffles() as count_shuffled_rows:
        answers_df = materialize(
            Retriever(passages_df, Lexicon.without_terms(spark), width=1).answers(
                questions_df
            )
        )
    texts = ["otro", *(f"texto {key}" for key in range(1, 20))]
    assert collect_sorted_rows(answers_df, "id_pregunta", "texto") == [
        (idx, texts[idx % 20]) for idx in range(400)
    ]
    assert count_shuffled_rows("texto") <= 5 * len(rows)
