"""Texts at the borders of chunks, and the language model's probabilities."""

import os

import numpy as np
import pytest

from almanac.llm import gated_network, sentence_pieces

TOKENIZERS = os.environ.get("TOKENIZER_DIR")


def test_probabilities_add_up_to_one():
    rng = np.random.default_rng(1)
    net = gated_network.start_weights(rng.integers(1, 99, gated_network.VOCABULARY).astype(float), 50.0)
    state = rng.standard_normal((1, gated_network.STATE)).astype(np.float32)
    words = np.arange(gated_network.VOCABULARY + 1)
    logs = gated_network.log_likelihood(net, np.repeat(state, len(words), axis=0), words)
    assert np.exp(logs).sum() == pytest.approx(1, abs=1e-4)


@pytest.mark.skipif(not TOKENIZERS, reason="TOKENIZER_DIR names no folder of tokenizer files")
def test_pieces_are_as_good_in_chunks_of_any_remainder(spark):
    path = os.path.join(TOKENIZERS, "piece_bpe_32k.model")
    longest = sentence_pieces.load_model(path).longest
    texts = ["internationalization of the house " * 3, "x" * 40 + "houses" * 14, " " * 30 + "information " * 9]
    rows = [(k * 1000 + n, text[:n]) for k, text in enumerate(texts) for n in range(64, 64 + longest + 2)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")

    def scores(chunk):
        encoded = sentence_pieces.encode_texts(spark, docs, path, chunk)
        return {r.doc_id: r.s for r in encoded.groupBy("doc_id").agg({"score": "sum"}).toDF("doc_id", "s").collect()}
    assert scores(64) == pytest.approx(scores(10 ** 6), abs=1e-9)


def _all_splits(text, table):
    if not text:
        return 0.0
    return max((table[text[:n]][0] + _all_splits(text[n:], table) for n in range(1, len(text) + 1) if text[:n] in table),
               default=-np.inf)


@pytest.mark.skipif(not TOKENIZERS, reason="TOKENIZER_DIR names no folder of tokenizer files")
@pytest.mark.parametrize("text", [b" house", b"theatre", b"ababab", "ünï".encode(), b"\x00zq"])
def test_split_is_the_best_of_all(text):
    model = sentence_pieces.load_model(os.path.join(TOKENIZERS, "piece_bpe_32k.model"))
    ids = model.best_split(text)
    assert b"".join(model.bytes[i] for i in ids) == text
    assert model.scores[ids].sum() == pytest.approx(_all_splits(text, model.table))
