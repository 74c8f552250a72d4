"""Ranked lexical search: the best documents of a whole corpus for each query text.

A document's score for a query is the sum, over the query's distinct terms, of the term's
weight (rarer terms weigh more) times its impact (repeats count less and less, more so in
long documents). Both are integers, so scores are exact and equal on every machine.

Impacts form a vector per document, and a score is an inner product. Each task puts the
vectors of its documents in order of length and cuts them into buckets. For each query it
then goes from the longest bucket down:

* a bucket is skipped if its greatest length times the query's length can't reach the
  query's tenth best score so far (Cauchy-Schwarz);
* inside, the coordinates of the query's heaviest terms are added up, and the same bound
  on all other coordinates says which documents can still reach that score;
* only those are scored, in 64-bit integers.

Nothing is shuffled but the best documents of each task. Lengths weigh every coordinate
with the root of its term's weight, which leaves inner products as they are.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Everything in ASCII but digits and letters separates terms.
SEPARATORS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
#: How soon repeats of a term stop counting (0.8), and how much a document's length matters (0.9 of 1).
SATURATION, LENGTH_PERCENT = 8, 90
#: Texts are read in slices of about so many bytes, and their vectors cut into buckets of so many documents.
SLICE_BYTES, BUCKET = 8 << 20, 512
#: The heaviest terms that hold this share of a query's squared length are looked at first.
FIRST_SHARE = 0.7

_FOLDED = bytes(b if b > 127 else ord(chr(b).lower()) if chr(b).isalnum() else 32 for b in range(256))
DOCUMENTS, TERMS = -1, -2


def query_terms(text: Column) -> Column:
    """The distinct terms of a text; none for NULL."""
    letters = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    words = F.split(F.translate(F.coalesce(text, F.lit("")), letters, letters.lower()), SEPARATORS)
    return F.array_distinct(F.filter(words, lambda word: word != ""))


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The rows in parts whose texts (the last column) have a bounded size."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.columns[-1]), 0).to_numpy(zero_copy_only=False)
        cuts = np.flatnonzero(np.diff(np.cumsum(sizes, dtype=np.int64) // SLICE_BYTES)) + 1
        for start, end in zip([0, *cuts], [*cuts, len(batch)]):
            yield batch.slice(start, end - start)


@dataclass
class TermCounts:
    """How often the terms of a vocabulary stand in each text of a slice: parallel arrays of
    term, row and count, by term and then row; and the number of all terms per row."""

    term: np.ndarray
    row: np.ndarray
    count: np.ndarray
    lengths: np.ndarray


def count_terms(texts: pa.Array, vocabulary: dict[bytes, int]) -> TermCounts:
    rows, lengths = len(texts), np.zeros(len(texts), np.int64)
    found = [np.zeros(0, np.int64)]
    for row, text in enumerate(texts.cast(pa.binary())):
        words = (text.as_py() or b"").translate(_FOLDED).split()
        terms = np.fromiter(map(vocabulary.get, words, repeat(-1)), np.int64, len(words))
        lengths[row] = len(words)
        found.append(terms[terms >= 0] * rows + row)
    places, counts = np.unique(np.concatenate(found), return_counts=True)
    return TermCounts(places // max(rows, 1), places % max(rows, 1), counts, lengths)


def corpus_counts(docs: DataFrame, vocabulary: dict[bytes, int], text: str = "text") -> tuple[int, int, np.ndarray]:
    """The number of texts with a term, the number of all terms, and in how many texts each
    term of the vocabulary stands. Each task adds up its own texts first."""
    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        documents, terms, holding = 0, 0, np.zeros(len(vocabulary), np.int64)
        for part in _slices(batches):
            counts = count_terms(part.column(0), vocabulary)
            documents, terms = documents + int((counts.lengths > 0).sum()), terms + int(counts.lengths.sum())
            holding += np.bincount(counts.term, minlength=len(vocabulary))
        held = np.flatnonzero(holding)
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.r_[DOCUMENTS, TERMS, held]), pa.array(np.r_[documents, terms, holding[held]])], ["term", "n"])

    found = docs.select(text).mapInArrow(add_up, "term long, n long").groupBy("term").agg(F.sum("n").alias("n")).toPandas()
    sums = dict(zip(found["term"], found["n"]))
    return int(sums.get(DOCUMENTS, 0)), int(sums.get(TERMS, 0)), np.array([sums.get(i, 0) for i in range(len(vocabulary))], np.int64)


def _ranges(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """All numbers from each start up to its end."""
    sizes = ends - starts
    return np.arange(sizes.sum()) + np.repeat(starts - np.cumsum(sizes) + sizes, sizes)


class BestDocuments:
    """The best documents so far for each query of a block, kept while slices of texts go by."""

    def __init__(self, queries: list[np.ndarray], weights: np.ndarray, documents: int, terms: int, best: int):
        self.weights, self.documents, self.terms, self.best = weights, documents, max(terms, 1), best
        self.queries = [q[np.argsort(-weights[q], kind="stable")] for q in queries]
        self.squares = np.array([weights[q].sum() for q in self.queries], float)
        self.first = [int(np.searchsorted(np.cumsum(weights[q]), FIRST_SHARE * s)) + 1 for q, s in zip(self.queries, self.squares)]
        self.later = np.array([weights[q[f:]].sum() for q, f in zip(self.queries, self.first)], float)
        self.scores = [np.zeros(0, np.int64) for _ in queries]
        self.keys = [np.zeros(0, np.int64) for _ in queries]
        self.floor = np.ones(len(queries))

    def look_at(self, keys: np.ndarray, counts: TermCounts) -> None:
        norm = 100 - LENGTH_PERCENT + LENGTH_PERCENT * counts.lengths * self.documents // self.terms
        impact = 10 ** 9 * counts.count // (1000 * counts.count + SATURATION * norm[counts.row])
        score = self.weights[counts.term] * impact
        squares = np.bincount(counts.row, score * impact.astype(float), len(keys))
        order = np.argsort(-squares, kind="stable")
        place = np.empty_like(order)
        place[order] = np.arange(len(order))
        keys, squares, row = keys[order], squares[order], place[counts.row]
        by_bucket = (row // BUCKET) * len(self.weights) + counts.term
        order = np.argsort(by_bucket, kind="stable")
        by_bucket, row, score, impact = by_bucket[order], row[order], score[order], impact[order]
        for bucket, start in enumerate(range(0, len(keys), BUCKET)):
            longest = squares[start]
            if not longest:
                break
            wanted = np.flatnonzero(np.sqrt(self.squares * longest) * (1 + 1e-9) >= self.floor)
            for query in wanted:
                terms = self.queries[query] + bucket * len(self.weights)
                starts, ends = np.searchsorted(by_bucket, terms), np.searchsorted(by_bucket, terms, "right")
                own = squares[start:start + BUCKET]
                self._score(query, keys[start:start + BUCKET], own, row - start, score, impact, starts, ends)

    def _score(self, query, keys, squares, row, score, impact, starts, ends) -> None:
        first = self.first[query]
        heavy = _ranges(starts[:first], ends[:first])
        reached = np.bincount(row[heavy], score[heavy], len(keys))
        seen = np.bincount(row[heavy], score[heavy] * impact[heavy].astype(float), len(keys))
        bound = reached + np.sqrt(self.later[query] * np.maximum(squares - seen, 0) + 1e-6 * squares)
        near = bound >= self.floor[query]
        if not near.any():
            return
        every = np.concatenate([heavy, _ranges(starts[first:], ends[first:])])
        every = every[near[row[every]]]
        exact = np.zeros(len(keys), np.int64)
        np.add.at(exact, row[every], score[every])
        found = np.flatnonzero(exact >= self.floor[query])
        scores, ids = np.r_[self.scores[query], exact[found]], np.r_[self.keys[query], keys[found]]
        kept = np.lexsort((ids, -scores))[:self.best]
        self.scores[query], self.keys[query] = scores[kept], ids[kept]
        if len(kept) == self.best:
            self.floor[query] = scores[kept[-1]]


def search(docs: DataFrame, queries: DataFrame, best: int = 10, key: str = "doc_id", text: str = "text",
           query_key: str = "item_id", query_text: str = "text", block_terms: int = 100_000) -> DataFrame:
    """The ``best`` documents of each query with a score above 0: query_key, rank from 1,
    key and score. Equal scores go by ascending key.

    Queries are taken in blocks of about ``block_terms`` terms, each held by every task. Rows
    that share a query key are one query. NULL and empty texts have no terms: such queries
    find nothing, such documents are never found. Documents with a NULL key count in the
    statistics but aren't returned; a repeated document is ranked as often as it occurs.
    """
    asked = (queries.where(F.col(query_key).isNotNull()).select(F.col(query_key).cast("long").alias("query"), query_terms(F.col(query_text)).alias("terms"))
             .groupBy("query").agg(F.array_distinct(F.flatten(F.collect_list("terms"))).alias("terms")).where(F.size("terms") > 0))
    total = asked.agg(F.sum(F.size("terms"))).head()[0] or 0
    blocks = max(1, -(-total // block_terms))
    found = [_search_block(docs, asked.where(F.pmod(F.xxhash64("query"), F.lit(blocks)) == block), best, key, text) for block in range(blocks)]
    by_score = Window.partitionBy("query").orderBy(F.desc("score"), "key")
    return (reduce(DataFrame.unionByName, found).withColumn("rank", F.row_number().over(by_score)).where(F.col("rank") <= best)
            .select(F.col("query").alias(query_key), "rank", F.col("key").alias(key), "score"))


def _search_block(docs: DataFrame, asked: DataFrame, best: int, key: str, text: str) -> DataFrame:
    """The best documents of every task for one block of queries: query, key, score."""
    block = asked.orderBy("query").collect()
    vocabulary = {term: i for i, term in enumerate(sorted({t.encode() for row in block for t in row.terms}))}
    documents, terms, holding = corpus_counts(docs, vocabulary, text)
    weights = np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * int(n) + 1))) for n in holding], np.int64)
    names = np.array([row["query"] for row in block], np.int64)
    wanted = [np.array([vocabulary[t.encode()] for t in row.terms], np.int64) for row in block]

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = BestDocuments(wanted, weights, documents, terms, best)
        for part in _slices(batches):
            held.look_at(part.column(0).to_numpy(zero_copy_only=False), count_terms(part.column(1), vocabulary))
        if len(names):
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.repeat(names, [len(k) for k in held.keys])), pa.array(np.concatenate(held.keys)), pa.array(np.concatenate(held.scores))],
                ["query", "key", "score"])

    rows = docs.where(F.col(key).isNotNull()).select(F.col(key).cast("long").alias("key"), F.col(text).alias("text"))
    return rows.mapInArrow(scan, "query long, key long, score long")
