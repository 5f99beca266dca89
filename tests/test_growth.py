"""Test how shuffle volume scales with input size."""

import numpy as np

from carelake.retrieval.queries import approx_knn_join
from tests.support import recorded_shuffles, write_tables


def test_approx_knn_join_shuffle_volume_scales_linearly(spark, tmp_path_factory):
    def count_shuffled_vectors(num_rows):
        passages, questions = (
            np.random.default_rng(0).normal(size=(2, num_rows, 64)).tolist()
        )
        tables = {
            "kb_indice": [
                {"id_fragmento": key, "embedding": vector}
                for key, vector in enumerate(passages)
            ],
            "preguntas": [
                {"id_pregunta": key, "embedding": vector}
                for key, vector in enumerate(questions)
            ],
            "lexico": [],
        }
        with recorded_shuffles() as count_shuffled:
            assert (
                approx_knn_join(
                    spark, write_tables(tmp_path_factory.mktemp("log"), tables)
                ).count()
                == 15 * num_rows
            )
        return count_shuffled("embedding")

    assert count_shuffled_vectors(6000) <= 1.15 * 4 * count_shuffled_vectors(1500)
