"""From raw documents to packed training sequences, in five stages.

Each stage takes (spark, docs, folder) and returns the documents that it keeps, with the
columns of ``documents``; the last one returns pieces placed in sequences. ``run`` writes
each result to the cluster's shared folder and reads it again for the next stage, so a
failed run loses one stage at most and no plan spans several stages.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.llm import language_id, packing, personal_data, quality_classifier, similar_sets
from paddock.session import scratch_dir

#: Documents in no known language, or with less than this share of it, are rejected.
LANGUAGE_SHARE = 0.5
#: Documents less likely to be good than this are rejected.
QUALITY_SHARE = 0.3


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep documents whose language is certain enough; learned from their own labels."""
    sample = language_id.training_words(docs)
    if sample.empty:
        return docs
    model = language_id.train(sample["word"].tolist(), sample["lang"].tolist())
    found = language_id.identify(docs.text, model)
    return docs.where((found["lang_pred"] != language_id.UNDETERMINED) & (found["score"] >= LANGUAGE_SHARE))


def keep_good_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep documents that the quality classifier accepts; learned from ``labels``."""
    model = quality_classifier.fit(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    return docs.where(quality_classifier.quality_score(docs.text, model) >= QUALITY_SHARE)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Of near-duplicate documents, keep the one with the smallest id."""
    groups = similar_sets.similar_groups(docs)
    return docs.join(groups.where("doc_id != component_id").select("doc_id"), "doc_id", "left_anti").select(*docs.columns)


def hide_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace personal data in every text by its kind."""
    hidden = docs.withColumn("text", personal_data.redacted(docs.text, personal_data.learn_from(docs)))
    return hidden.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut the documents into pieces and place them in sequences of 2048 tokens."""
    return packing.pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("language", keep_known_languages),
    ("quality", keep_good_quality),
    ("near_duplicates", keep_one_of_each_group),
    ("personal_data", hide_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the ``documents`` table in ``folder``."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        path = scratch_dir(spark, name)
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
