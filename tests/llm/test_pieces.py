"""Counts and ids against the SentencePiece library, for both kinds of models."""

import math
import random

import pytest
import sentencepiece
from sentencepiece import sentencepiece_model_pb2

from paddock.llm.piece_codec import decode, encode, stream_ids
from paddock.llm.pieces import WordCache, load_model
from paddock.llm.token_counts import count_pieces, token_count

TEXTS = ["The cat sat on the mat.", " two  spaces   inside ", "a\n\nb\tc", "naïve 漢字 \U0001f40e", "    ", "\n", "x",
         "aaaaaaaaaaaaaaaaaaaaaaa", "tick" * 400, "Zażółć gęślą jaźń", "the the the", "a▁b", "!!!???###", "1234567890" * 9]


def made_up_texts(n=300):
    rng = random.Random(5)
    return ["".join(rng.choice(["th", "er", "on", " ", "a", "e", "s", "\n", ".", "é", "ß", "漢", "0", "▁"]) for _ in range(rng.randrange(60)))
            for _ in range(n)]


@pytest.fixture(scope="module")
def unigram_file(piece_file, tmp_path_factory):
    """The same pieces with made-up log probabilities, as a unigram model."""
    proto = sentencepiece_model_pb2.ModelProto()
    proto.ParseFromString(open(piece_file, "rb").read())
    proto.trainer_spec.model_type = 1
    for i, piece in enumerate(proto.pieces):
        if piece.type == 1:
            piece.score = -math.log(i + 10)
    path = tmp_path_factory.mktemp("models") / "unigram.model"
    path.write_bytes(proto.SerializeToString())
    return str(path)


@pytest.mark.parametrize("kind", ["merges", "unigram"])
def test_ids_and_counts_equal_the_library(kind, piece_file, unigram_file):
    path = piece_file if kind == "merges" else unigram_file
    model, library = load_model(path), sentencepiece.SentencePieceProcessor(model_file=path)
    for text in TEXTS + made_up_texts():
        expected = library.encode(text)
        assert list(stream_ids(model, " " + text)) == expected or not text
        assert count_pieces(model, " " + text) == len(expected) or not text


def test_columns_round_trip(spark, piece_file):
    texts = [t for t in TEXTS + made_up_texts(50) if "▁" not in t]
    rows = [(i, t, "clash") for i, t in enumerate([None, "", *texts, *texts])]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids string")
    library = sentencepiece.SentencePieceProcessor(model_file=piece_file)
    found = docs.select("doc_id", "text", encode(docs.text, piece_file).alias("coded"), token_count(docs.text, piece_file).alias("n"))
    for row in found.withColumn("back", decode(found.coded, piece_file)).collect():
        expected = library.encode(row.text) if row.text else []
        assert (row.coded, row.n, row.back) == (expected, len(expected), row.text or "")


def test_empty_table(spark, piece_file):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert docs.select(encode(docs.text, piece_file), token_count(docs.text, piece_file)).count() == 0


def test_word_cache_is_bounded_and_keeps_frequent_words():
    asked = []
    cache = WordCache(lambda word: asked.append(word) or len(word), most_bytes=40_000)
    for i in range(2000):
        assert cache[f"word{i}"] == len(f"word{i}") and cache["often"] == 5
    assert len(cache) + len(cache.older) < 300 and asked.count("often") == 1
