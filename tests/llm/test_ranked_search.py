"""Ranked search against the reference SQL, on made-up rows with odd ones among them."""

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pytest

from paddock.llm import ranked_search

SQL = (Path(ranked_search.__file__).parent / "best_documents.sql").read_text()
SCHEMA = "doc_id long, text string, rank int, query long, term string"


def _rows(seed=1, size=900):
    rng = np.random.default_rng(seed)
    words = [f"w{i}" for i in range(60)] + ["Ünder", "x9", "É"]
    odds = 1 / np.arange(1, len(words) + 1)
    texts = [" ".join(rng.choice(words, rng.integers(1, 80), p=odds / odds.sum())) for _ in range(size)]
    texts += [None, "", " .,; ", texts[0], texts[0], "W1-w1_w1 w2", "w0 " * 20_000, "w59 w58 w57"]
    return [(i, text, None, None, None) for i, text in enumerate(texts)], list(enumerate(texts[:280:7]))


def _expected(docs, items):
    con = duckdb.connect()
    con.register("documents", docs.select("doc_id", "text").toPandas())
    con.register("benchmark", items.toPandas())
    return sorted(con.execute(SQL).fetchall())


@pytest.mark.parametrize("block_terms", [100_000, 50])
def test_equals_the_reference(spark, monkeypatch, block_terms):
    monkeypatch.setattr(ranked_search, "BUCKET", 16)
    docs, items = _rows()
    docs = spark.createDataFrame(docs, SCHEMA).repartition(3)
    items = spark.createDataFrame([*items, (90, None), (91, "?!"), (92, "absent"), (93, "w3 W3 w3"), (93, "w3 w5")], "item_id long, text string")
    found = ranked_search.search(docs, items, block_terms=block_terms)
    assert found.columns == ["item_id", "rank", "doc_id", "score"]
    assert sorted(map(tuple, found.collect())) == _expected(docs, items)


def test_nothing_to_search(spark):
    docs, items = _rows(size=5)
    empty, items = spark.createDataFrame([], SCHEMA), spark.createDataFrame(items[:1], "item_id long, text string")
    assert ranked_search.search(empty, items).count() == 0
    assert ranked_search.search(spark.createDataFrame(docs, SCHEMA), items.limit(0)).count() == 0


def test_later_slices_are_pruned():
    """With short matching texts first, most later documents are never scored."""
    rng = np.random.default_rng(2)
    weights = np.array([5000, 4000, 100, 90, 80, 70], np.int64)
    best = ranked_search.BestDocuments([np.array([0, 1, 2])], weights, 10_000, 100_000, 10)
    vocabulary = {b"a": 0, b"b": 1, b"c": 2, b"d": 3, b"e": 4, b"f": 5}
    best.look_at(np.arange(20), ranked_search.count_terms(pa.array(["a b c"] * 20), vocabulary))
    floor, scored = best.floor[0], []
    best._score = lambda *given: scored.append(given)
    best.look_at(np.arange(20, 1020), ranked_search.count_terms(pa.array([" ".join(rng.choice(list("def"), 5)) for _ in range(1000)]), vocabulary))
    assert floor > 1 and not scored
