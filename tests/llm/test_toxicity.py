"""Toxicity learned from document labels, on made-up texts with invented insults."""

import numpy as np
import pytest

from paddock.llm import toxicity

PLAIN = "the a house river walks blue and slowly over small stones while birds sing in tall trees near town".split()
RUDE = ["grobnik", "Schmufel!", "zarkhead"]


def _text(rng, rude):
    sentences = [" ".join(rng.choice(PLAIN, rng.integers(3, 12))) + "." for _ in range(rng.integers(2, 15))]
    if rude:
        at = rng.integers(len(sentences))
        sentences[at] = f"you {rng.choice(RUDE)} {sentences[at]}"
    return " ".join(sentences)


@pytest.fixture(scope="module")
def labelled(spark):
    rng = np.random.default_rng(4)
    rows = [(i, _text(rng, i % 5 == 0), int(i % 5 == 0), None) for i in range(1200)]
    odd = [(2000, None, 1, None), (2001, "", 0, None), (2002, " \n ", None, None), (2003, rows[0][1], 1, None), (2004, "river " * 30_000, 0, None)]
    return spark.createDataFrame(rows + odd, "doc_id long, text string, toxic int, _key string").cache()


def test_new_texts_and_their_sentences(spark, labelled):
    labels = labelled.select("doc_id", "toxic")
    model = toxicity.fit(labelled.drop("toxic"), labels.where("doc_id % 3 != 0"))
    found = labelled.select("doc_id", "text", "toxic", toxicity.toxicity(labelled.text, model).alias("t")).collect()
    new = [row for row in found if row.doc_id % 3 == 0 and row.doc_id < 2000]
    assert np.mean([(row.t.score >= 0.3) == bool(row.toxic) for row in new]) > 0.98
    for row in new:
        for sentence in row.t.sentences:
            assert any(word.lower().strip("!") in row.text[sentence.start:sentence.end].lower() for word in RUDE)
    odd = {row.doc_id: row.t for row in found if row.doc_id >= 2000}
    assert all(odd[i].score == 0 and odd[i].sentences == [] for i in (2000, 2001, 2002))
    assert odd[2003].score > 0.5 > odd[2004].score


def test_without_examples(spark, labelled):
    for labels in (labelled.select("doc_id", "toxic").where("toxic = 0"), labelled.select("doc_id", "toxic").limit(0)):
        model = toxicity.fit(labelled, labels)
        assert labelled.agg({"doc_id": "count"}).head()[0] and max(r[0] for r in labelled.select(toxicity.toxicity(labelled.text, model)["score"]).collect()) < 0.01


def test_noisy_or_and_sentences():
    odds = np.array([-1.0, 0.5, -3.0])
    assert toxicity.noisy_or(odds) == pytest.approx(1 - np.prod(1 - 1 / (1 + np.exp(-odds)))) and toxicity.noisy_or(np.zeros(0)) == 0
    text = "One two. " + "word " * 120 + "end! Last"
    starts = toxicity.sentence_starts(toxicity.word_codes(text))
    assert starts.tolist() == [0, 2, 52, 102, 123]
