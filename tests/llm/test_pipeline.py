"""The corpus pipeline stage by stage on made-up documents, and the held-out splits."""

import zlib

import numpy as np
import pytest

import corpus_pipeline
from paddock.llm import queries

WORDS = {"en": "the of and that with this from have which were river house stone".split(), "de": "der und nicht auch eine wird über für sich mit Haus Fluss Stein".split()}
#: An invented address, to see it go.
CONTACT = "Write to ann.lee@mail.example.com."


def _prose(rng, lang, size=120):
    return " ".join(" ".join(rng.choice(WORDS[lang], 12)) + "." for _ in range(size // 12))


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    rng, rows, labels = np.random.default_rng(8), [], []
    for i in range(400):
        lang, bad = ("en", "de")[i % 2], i % 10 == 7
        text = "$$$ !!! 000 " * 40 if bad else _prose(rng, lang)
        rows.append((i, text + (f" {CONTACT}" if i == 4 else ""), lang, f"src{i % 5}", len(text)))
        labels.append((i, int(not bad), int(i % 9 == 0)))
    rows += [(1000, rows[0][1], "en", "src1", 1), (1001, rows[0][1] + " the end", None, None, None), (1002, None, None, None, None), (1003, "", "en", "x", 0), (1004, "12 34", "en", "x", 5)]
    path = str(tmp_path_factory.mktemp("corpus"))
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    return path


def test_each_stage_keeps_what_it_should(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    stages, columns, kept = dict(corpus_pipeline.STAGES), docs.columns, {}
    for name in ("language", "quality", "near_duplicates", "personal_data"):
        docs = stages[name](spark, docs, folder).checkpoint()
        assert docs.columns == columns
        kept[name] = {row.doc_id: row.text for row in docs.collect()}
    bad = {i for i in range(400) if i % 10 == 7}
    assert not {1002, 1003, 1004} & kept["language"].keys() and kept["language"].keys() >= set(range(400)) - bad
    assert kept["quality"].keys() == set(range(400)) - bad | {1000, 1001}
    assert kept["near_duplicates"].keys() == set(range(400)) - bad
    assert kept["personal_data"].keys() == kept["near_duplicates"].keys()
    assert "ann.lee" not in kept["personal_data"][4] and kept["personal_data"][6] == kept["near_duplicates"][6]
    pieces = stages["packing"](spark, docs, folder).collect()
    assert {p.doc_id for p in pieces} == kept["personal_data"].keys()


@pytest.mark.parametrize("query, part, rest", [("quality_scores", 5, 0), ("document_languages", 3, 1), ("toxicity_scores", 4, 2)])
def test_held_out_rows_are_not_learned_from(spark, folder, tmp_path, query, part, rest):
    """Other labels on the held-out rows change no score."""
    def scores(path):
        return {r.doc_id: (r.held_out, round(r.score, 9)) for r in getattr(queries, query)(spark, path).collect()}

    docs, labels = spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/labels.parquet")
    held_out = f"crc32(cast(doc_id AS string)) % {part} = {rest}"
    docs.selectExpr("doc_id", "text", f"CASE WHEN {held_out} THEN 'xx' ELSE lang END AS lang").write.parquet(f"{tmp_path}/documents.parquet")
    labels.selectExpr("doc_id", f"CASE WHEN {held_out} THEN 1 - quality ELSE quality END AS quality",
                      f"CASE WHEN {held_out} THEN 1 - toxic ELSE toxic END AS toxic").write.parquet(f"{tmp_path}/labels.parquet")
    found = scores(folder)
    assert found == scores(str(tmp_path))
    assert all(held == (zlib.crc32(str(i).encode()) % part == rest) for i, (held, _) in found.items())
