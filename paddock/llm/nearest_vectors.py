"""Approximate nearest neighbours by multi-index hashing.

Vectors become binary codes: the signs after a rotation that is learned to lose little
(principal axes, then alternating between signs and the best rotation). A code is cut into
substrings, and each substring is indexed. Two codes within a Hamming radius r agree in at
least one of m substrings up to r / m bits, so looking up all such substring values finds
every code within the radius. Those are then ranked by distance on the original vectors.

The index lies in blocks of rows, and queries meet every block, so no group of equal
vectors makes any task larger. A block with too few codes within the radius is ranked in
full, so that a query always gets as many neighbours as there are.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SUBSTRING = 8
RESULT = "query_id long, vec_id long, score double"


@dataclass
class Codebook:
    """Centre and rotation that give the codes, and the search radius in bits."""

    centre: np.ndarray
    rotation: np.ndarray
    radius: int

    def codes(self, vectors: np.ndarray) -> np.ndarray:
        """One byte per substring."""
        return np.packbits((vectors - self.centre) @ self.rotation > 0, axis=1)


def learn_codebook(sample: np.ndarray, neighbours: int = 10, recall: float = 0.97, rounds: int = 50) -> Codebook:
    """Fit the rotation to a sample, and take the radius that holds the share ``recall``
    of true neighbours within it. In a larger table neighbours are closer, not further."""
    rng, size = np.random.default_rng(1), sample.shape[1]
    centre = sample.mean(0) if len(sample) else np.zeros(size)
    axes = np.linalg.svd(sample - centre, full_matrices=False)[2].T if len(sample) >= size else np.eye(size)
    bits = size // SUBSTRING * SUBSTRING or size
    projected = (sample - centre) @ axes[:, :bits]
    turn = np.linalg.qr(rng.standard_normal((bits, bits)))[0]
    for _ in range(rounds if len(sample) else 0):
        left, _, right = np.linalg.svd(np.where(projected @ turn > 0, 1.0, -1.0).T @ projected)
        turn = (left @ right).T
    book = Codebook(centre, axes[:, :bits] @ turn, bits)
    if len(sample) > neighbours:
        probes = np.arange(0, len(sample), max(1, len(sample) // 200))
        distances = ((sample[probes] ** 2).sum(1)[:, None] - 2 * sample[probes] @ sample.T + (sample ** 2).sum(1))
        distances[np.arange(len(probes)), probes] = np.inf
        nearest = np.argpartition(distances, neighbours - 1, 1)[:, :neighbours]
        codes = book.codes(sample)
        apart = np.bitwise_count(codes[probes][:, None] ^ codes[nearest]).sum(2)
        book.radius = int(np.quantile(apart, recall, method="higher"))
    return book


class SubstringIndex:
    """For each substring, the rows in order of its value and where each value starts."""

    def __init__(self, codes: np.ndarray, radius: int):
        self.codes, self.radius = codes, radius
        self.order = [np.argsort(column, kind="stable") for column in codes.T]
        self.starts = [np.searchsorted(column[order], np.arange(257)) for column, order in zip(codes.T, self.order)]
        flips = min(SUBSTRING, radius // max(1, codes.shape[1]))
        self.masks = np.array([sum(1 << b for b in bits) for n in range(flips + 1) for bits in combinations(range(SUBSTRING), n)])

    def within(self, code: np.ndarray) -> np.ndarray:
        """Rows whose code is within the radius."""
        found = np.zeros(len(self.codes), bool)
        for value, order, starts in zip(code, self.order, self.starts):
            values = self.masks ^ int(value)
            first, sizes = starts[values], starts[values + 1] - starts[values]
            places = np.arange(sizes.sum()) + np.repeat(first - np.cumsum(sizes) + sizes, sizes)
            found[order[places]] = True
        rows = np.flatnonzero(found)
        return rows[np.bitwise_count(self.codes[rows] ^ code).sum(1) <= self.radius]


def usable(vector: Column, size: int) -> Column:
    """True for vectors of the given size with finite components that aren't all zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce((F.size(vector) == size) & finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def _matrix(column: pa.ChunkedArray, size: int) -> np.ndarray:
    return column.combine_chunks().flatten().to_numpy(zero_copy_only=False).astype(float).reshape(-1, size)


def nearest(vectors: DataFrame, is_query: Column, neighbours: int = 10, key: str = "vec_id", vector: str = "embedding",
            sample_rows: int = 10_000, block_rows: int = 4_000) -> DataFrame:
    """The nearest other rows of each row where ``is_query`` holds: query_id, rank from 1,
    vec_id and score, the Euclidean distance; ties go to the smaller key.

    NULL and zero vectors and those with NULL or non-finite components take no part, nor
    do vectors of another size than the commonest. An empty table gives no rows. The
    codebook is fitted on ``sample_rows`` rows picked by a hash of the key.
    """
    sizes = vectors.where(F.size(vector) > 0).groupBy(F.size(vector).alias("size")).count().orderBy(F.desc("count"), "size").head(1)
    size = sizes[0]["size"] if sizes else 1
    rows = vectors.where(usable(F.col(vector), size)).select(F.col(key).cast("long").alias("id"), F.col(vector).alias("v"), is_query.alias("q"))
    sample = rows.orderBy(F.xxhash64("id"), "id").limit(sample_rows).select("v").toArrow()
    book = learn_codebook(_matrix(sample["v"], size), neighbours)
    total, asked = rows.agg(F.count("*"), F.count_if("q")).head()
    blocks, groups = max(1, -(-total // block_rows)), max(1, -(-asked // block_rows))

    def search(index: pa.Table, queries: pa.Table) -> pa.Table:
        own, ids = _matrix(index["v"], size), index["id"].to_numpy()
        table = SubstringIndex(book.codes(own), book.radius)
        asking, wanted = _matrix(queries["v"], size), queries["id"].to_numpy()
        found: list[tuple[np.ndarray, ...]] = []
        for query, query_id, code in zip(asking, wanted, book.codes(asking)):
            near = table.within(code)
            if len(near) <= neighbours:
                near = np.arange(len(own))
            near = near[ids[near] != query_id]
            distances = np.sqrt(((own[near] - query) ** 2).sum(1))
            best = np.lexsort((ids[near], distances))[:neighbours]
            found.append((np.full(len(best), query_id), ids[near[best]], distances[best]))
        columns = [np.concatenate(c) for c in zip(*found)] if found else [np.zeros(0, int), np.zeros(0, int), np.zeros(0)]
        return pa.table(dict(zip(("query_id", "vec_id", "score"), columns)))

    def dealt(part: DataFrame, own: int, other: int, names: tuple[str, str]) -> DataFrame:
        return part.select("id", "v", F.pmod(F.xxhash64("id"), F.lit(own)).alias(names[0]),
                           F.explode(F.sequence(F.lit(0).cast("long"), F.lit(other - 1).cast("long"))).alias(names[1]))

    index = dealt(rows, blocks, groups, ("block", "group")).groupBy("block", "group")
    queries = dealt(rows.where("q"), groups, blocks, ("group", "block")).groupBy("block", "group")
    found = index.cogroup(queries).applyInArrow(search, RESULT)
    ranked = found.withColumn("rank", F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id")))
    return ranked.where(F.col("rank") <= neighbours).select("query_id", "rank", "vec_id", "score")
