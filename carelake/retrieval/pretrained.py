"""Adapters for pretrained models, which handle paraphrases and multilingual text.

Every executor needs the `pretrained` extra and the model files. Model libraries are imported lazily when a task runs.
"""

from collections.abc import Callable

import numpy as np

from carelake.retrieval.encoders import Encoder
from carelake.retrieval.terms import Lemmatiser, model_lemmatiser


def sentence_encoder(
    model_name: str = "paraphrase-multilingual-MiniLM-L12-v2", width: int = 384
) -> Encoder:
    """Create an encoder backed by a sentence-transformers model."""

    def load_model() -> Callable[[list[str]], np.ndarray]:
        from sentence_transformers import SentenceTransformer

        return SentenceTransformer(model_name).encode

    return Encoder(model_name, width, load_model)


def spacy_lemmatiser(model_name: str = "es_core_news_lg") -> Lemmatiser:
    """Create a spaCy lemmatiser that drops stop words, punctuation and single-character tokens."""

    def load_model() -> Callable[[list[str]], list[list[str]]]:
        import spacy

        nlp = spacy.load(model_name, disable=["parser", "ner"])
        return lambda texts: [
            [
                token.lemma_
                for token in doc
                if len(token) > 1 and not (token.is_stop or token.is_punct)
            ]
            for doc in nlp.pipe(texts)
        ]

    return model_lemmatiser(model_name, load_model)
