"""The text, vector and page operators over a folder of tables.

Each function takes (spark, folder) and returns one DataFrame over whole tables.
Tokenizer files come from the folder that the environment variable TOKENIZER_DIR
names; it must exist on every worker.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.llm import (
    language_id, nearest_vectors, packing, page_text, personal_data, piece_codec, quality_classifier, quality_rules,
    ranked_search, similar_sets, toxicity)
from paddock.llm import token_counts as counts


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of every document under the 32k piece vocabulary, to size a corpus."""
    docs = _table(spark, folder, "documents")
    return docs.select("doc_id", counts.token_count(docs.text, _tokenizer("piece_bpe_32k.model")).alias("n_tokens"))


def piece_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Token ids of every document, and whether decoding them gives the text back."""
    docs, model = _table(spark, folder, "documents"), _tokenizer("piece_bpe_32k.model")
    coded = docs.select("doc_id", "text", piece_codec.encode(docs.text, model).alias("ids"))
    back = piece_codec.decode(coded.ids, model) == F.coalesce("text", F.lit(""))
    return coded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), "ids", back.alias("round_trip"))


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Measures of every document, fixed base rules, and calibrated cutoffs per language."""
    docs = _table(spark, folder, "documents")
    measured = docs.select("doc_id", "lang", quality_rules.text_measures(docs.text).alias("m"))
    measured = measured.select("doc_id", "lang", "m.*", *quality_rules.rates(F.col("m"))).checkpoint()
    labels = _table(spark, folder, "labels").where("quality = 1").select("doc_id").distinct()
    cutoffs = quality_rules.calibrate_cutoffs(measured.join(labels, "doc_id", "left_semi"), "lang")
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return quality_rules.apply_cutoffs(measured, cutoffs, "lang").select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        failed.alias("base_failed"), (~failed & F.col("within_cutoffs")).alias("kept"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's pieces placed in training sequences of 2048 tokens."""
    return packing.pack_documents(_table(spark, folder, "documents"), _tokenizer("word_bpe_49k.json"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document; a third of the documents is held out of training."""
    docs = _table(spark, folder, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    sample = language_id.training_words(docs.where(~held_out))
    model = language_id.train(sample["word"].tolist(), sample["lang"].tolist())
    found = language_id.identify(docs.text, model)
    return docs.select("doc_id", held_out.alias("held_out"), found.alias("l")).select("doc_id", "held_out", "l.*")


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The quality of every document; a fifth of the documents is held out of training."""
    docs = _table(spark, folder, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = quality_classifier.fit(docs, _table(spark, folder, "labels").where(~held_out))
    scored = docs.select("doc_id", held_out.alias("held_out"), quality_classifier.quality_score(docs.text, model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.3).cast("int"))


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest other embeddings of every hundredth one."""
    vectors = _table(spark, folder, "embeddings").select("vec_id", "embedding")
    return nearest_vectors.nearest(vectors, F.col("vec_id") % 100 == 0)


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The article of every page."""
    pages = _table(spark, folder, "pages")
    found = pages.select("page_id", "url", page_text.extract_text(pages.html).alias("text"))
    return found.withColumn("n_chars", F.length("text").cast("long"))


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document: counts by kind, and where it stands."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    model = personal_data.learn_from(docs)
    found = docs.select("doc_id", personal_data.personal_spans(docs.text, model).alias("spans"))

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    base = F.filter("spans", lambda s: s["base"])
    counts = [F.size(F.filter(base, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}") for kind in personal_data.KINDS]
    return found.select("doc_id", *counts, F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Documents grouped by nearly equal sets of three-word phrases."""
    return similar_sets.similar_groups(_table(spark, folder, "documents"), words=3, percent=90)


def best_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that fit each benchmark item best, by the terms they share."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    return ranked_search.search(docs, _table(spark, folder, "benchmark"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The toxicity of every document and the sentences it comes from; a quarter of the
    documents is held out of training."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    model = toxicity.fit(docs, _table(spark, folder, "labels").where(~held_out))
    found = docs.select("doc_id", held_out.alias("held_out"), toxicity.toxicity(docs.text, model).alias("t"))
    return found.select("doc_id", "held_out", "t.score", (F.col("t.score") >= 0.3).cast("int").alias("predicted"), "t.sentences")
