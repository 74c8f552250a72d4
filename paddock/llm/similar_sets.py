"""Groups of near-duplicate texts by an exact Jaccard join on word n-grams.

Texts whose sets of n-grams are alike enough are linked; a group is everything that links
reach. The join runs over inverted lists of each set's rarest n-grams (a prefix long
enough that two linked sets must share one). Two relations between sets keep it small:

* Within a list, sets stand in blocks of equal size and equal position of the n-gram. Size
  and position bound what two sets can share, so pairs of whole blocks are skipped.
* Each list names one central set. The others are compared with it first, and sets that are
  linked to the same one already share their answer. Only sets of different groups are
  compared further, so thousands of copies of one text cost one comparison each.

Equal sets count once. Which n-grams are rare is estimated from the whole corpus; the
estimate decides how fast the join is, never what it finds.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paddock.llm.pieces import forget_words
from paddock.session import scratch_dir

FACTORS = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F], np.uint64)
#: Longs in a set's sketch, in the wider one of sets beyond a size, and rows in the filter on keys.
SKETCH, WIDE_SKETCH, WIDE_FROM, FILTER_ROWS = 8, 64, 1000, 1 << 17
#: Cells in the tables of frequent n-grams and words, how often a task must see one to
#: report it, and how many n-grams a task counts at once.
GRAM_CELLS, WORD_CELLS, NOTICED_GRAM, NOTICED_WORD, COUNTED_AT_ONCE = 1 << 22, 1 << 18, 4, 64, 1_000_000

#: Lists of so many sets count as long when n-grams are put in order of frequency.
LONG_LIST = 8

_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
_BYTE = np.random.default_rng(17).integers(0, 1 << 64, 256, np.uint64) * ~_SPACE
_STEP = 0x5851F42D4C957F2D
_POWERS = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def _powers(size: int) -> list[np.ndarray]:
    """Powers of a number and of its inverse modulo 2^64, as many as a text has bytes."""
    if len(_POWERS[0]) < size:
        size = max(2 * size, 1 << 17)
        for i, base in enumerate((_STEP, pow(_STEP, -1, 1 << 64))):
            _POWERS[i] = np.concatenate([np.ones(1, np.uint64), np.cumprod(np.full(size - 1, base, np.uint64))])
    return _POWERS


def word_hashes(text: str | bytes | None) -> np.ndarray:
    """A 64-bit hash of each word: words end at ASCII white space, A to Z are lower-cased.
    Bytes are weighted by their place and added up, and the start's weight is taken out."""
    data = np.frombuffer((text.encode("utf-8", "replace") if isinstance(text, str) else text or b"").lower(), np.uint8)
    space = _SPACE[data]
    if space.all():
        return np.zeros(0, np.uint64)
    power, inverse = _powers(len(data))
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(_BYTE[data] * power[:len(data)])])
    edges = np.flatnonzero(np.diff(np.concatenate([[True], space, [True]]).astype(np.int8)))
    starts, ends = edges[::2], edges[1::2]
    found = (sums[ends] - sums[starts]) * inverse[starts]
    return (found ^ (found >> np.uint64(32))) * FACTORS[1]


def _grams(hashes: np.ndarray, words: int) -> np.ndarray:
    """Hashes of all n-grams in order; of the whole text if it has fewer words."""
    width = min(words, len(hashes))
    if not width:
        return hashes
    mixed = np.full(len(hashes) - width + 1, width, np.uint64)
    for i in range(width):
        mixed = (mixed ^ hashes[i:len(hashes) - width + 1 + i]) * FACTORS[0]
        mixed ^= mixed >> np.uint64(32)
    return mixed * FACTORS[1]


def shingles(text: str | bytes | None, words: int) -> np.ndarray:
    """Sorted 64-bit hashes of the distinct n-grams of a text."""
    found = np.sort(_grams(word_hashes(text), words))
    return found[np.concatenate([[True], found[1:] != found[:-1]])[:len(found)]]


def _signed(values: np.ndarray) -> pa.Array:
    return pa.array(np.ascontiguousarray(values).view(np.int64))


def _sketch(own: np.ndarray, longs: int = SKETCH) -> np.ndarray:
    """Parity of the number of members per bit: sets differ in at least as many members
    as their sketches differ in bits."""
    odd = np.bincount((own >> np.uint64(20)).astype(np.int64) & (64 * longs - 1), minlength=64 * longs) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


def _summaries(docs: DataFrame, words: int) -> DataFrame:
    """Per document: n (set size), node (hash of the set) and its sketches. Besides, rows
    without a sketch say how often a task saw an n-gram (kind 1) or word (kind 2): the cell
    of its table in node and the count in n."""
    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["kind", "id", "n", "node", "sketch", "wide"]
        forget_words()
        grams: list[np.ndarray] = []
        spoken = np.zeros(WORD_CELLS, np.int64)

        def counted(kind: int, cells: np.ndarray, counts: np.ndarray) -> pa.RecordBatch:
            size = len(cells)
            return pa.RecordBatch.from_arrays([pa.array(np.full(size, kind)), pa.nulls(size, pa.int64()), pa.array(counts), pa.array(cells.astype(np.int64)),
                                               pa.nulls(size, pa.list_(pa.int64())), pa.nulls(size, pa.list_(pa.int64()))], names)

        def frequent_grams() -> pa.RecordBatch:
            seen = np.sort(np.concatenate(grams))
            first = np.flatnonzero(np.concatenate([[True], seen[1:] != seen[:-1]])[:len(seen)])
            counts = np.diff(np.append(first, len(seen)))
            often = counts >= NOTICED_GRAM
            return counted(1, seen[first[often]] % np.uint64(GRAM_CELLS), counts[often])

        for batch in batches:
            ids = batch.column(0)
            for at in range(0, len(ids), 1000):
                sets, spoken_now = [], []
                for text in batch.column(1)[at:at + 1000].cast(pa.binary()).to_pylist():
                    hashes = word_hashes(text)
                    spoken_now.append(hashes % np.uint64(WORD_CELLS))
                    found = np.sort(_grams(hashes, words))
                    sets.append(found[np.concatenate([[True], found[1:] != found[:-1]])[:len(found)]])
                spoken += np.bincount(np.concatenate(spoken_now).astype(np.int64), minlength=WORD_CELLS)
                nodes = np.array([xxhash.xxh64_intdigest(s.tobytes()) for s in sets], np.uint64)
                sketches = pa.ListArray.from_arrays(pa.array(np.arange(len(sets) + 1, dtype=np.int32) * SKETCH), pa.array(np.concatenate([_sketch(s) for s in sets])))
                wide = pa.array([_sketch(s, WIDE_SKETCH) if len(s) > WIDE_FROM else [] for s in sets], pa.list_(pa.int64()))
                yield pa.RecordBatch.from_arrays([pa.array(np.zeros(len(sets), np.int64)), ids[at:at + 1000], pa.array([len(s) for s in sets], pa.int64()),
                                                  _signed(nodes), sketches, wide], names)
                grams += sets
                if sum(map(len, grams)) > COUNTED_AT_ONCE:
                    yield frequent_grams()
                    grams.clear()
        if grams:
            yield frequent_grams()
        often = np.flatnonzero(spoken >= NOTICED_WORD)
        yield counted(2, often, spoken[often])

    return docs.mapInArrow(summarise, "kind long, id long, n long, node long, sketch array<long>, wide array<long>")


@dataclass
class Frequencies:
    """Base-2 logarithms of counts over the corpus, rounded, per cell of two tables."""

    grams: np.ndarray
    words: np.ndarray

    @classmethod
    def read(cls, summaries: DataFrame) -> "Frequencies":
        """Tables of fixed size, whatever the corpus holds. N-grams or words that share a
        cell share its count."""
        found = (summaries.where("kind > 0").groupBy("kind", "node").agg(F.sum("n").alias("n"))
                 .select("kind", F.col("node").cast("int").alias("node"), F.round(F.log2("n")).cast("byte").alias("level")).toArrow())
        kind, cell, level = (found[c].to_numpy() for c in ("kind", "node", "level"))
        tables = [np.zeros(size, np.uint8) for size in (GRAM_CELLS, WORD_CELLS)]
        for i, table in enumerate(tables):
            table[cell[kind == i + 1]] = level[kind == i + 1]
        return cls(*tables)

    def notice(self, lists: DataFrame) -> None:
        """Take in the n-grams whose lists became long. Tasks overlook n-grams that each of
        them sees a few times only, however many tasks there are."""
        cell = F.pmod("gram", F.lit(GRAM_CELLS)).cast("int")  # GRAM_CELLS divides 2^64, so the sign doesn't matter
        found = (lists.groupBy("gram").agg(F.count("*").alias("n")).where(F.col("n") >= LONG_LIST)
                 .groupBy(cell.alias("cell")).agg(F.round(F.log2(F.max("n"))).cast("byte").alias("level")).toArrow())
        cells = found["cell"].to_numpy()
        self.grams[cells] = np.maximum(self.grams[cells], found["level"].to_numpy())

    def ranks(self, hashes: np.ndarray, grams: np.ndarray, words: int) -> tuple[np.ndarray, np.ndarray]:
        """How frequent each n-gram is, and whether it was seen often itself. One made of
        frequent words only is expected to be frequent, even if no task noticed it."""
        seen = self.grams[grams % np.uint64(GRAM_CELLS)]
        level = self.words[hashes % np.uint64(WORD_CELLS)].astype(np.int64)
        width = min(words, len(hashes))
        parts = [level[i:len(level) - width + 1 + i] for i in range(width)]
        expected = np.where(np.minimum.reduce(parts) > 0, np.maximum(1, sum(parts) - (width - 1) * (int(self.words.max()) + 3)), 0)
        return np.maximum(2 * seen.astype(np.int64), expected), seen > 0


def _prefixes(docs: DataFrame, words: int, percent: int, frequencies: Frequencies) -> DataFrame:
    """The inverted lists: per document the rarest n-grams of its set, each with the set's
    size, the n-gram's place in the order, and how many rare n-grams the set has."""
    def list_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        done: set[int] = set()
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                parts = []
                for hashes in map(word_hashes, batch.column(0)[at:at + 1000].cast(pa.binary()).to_pylist()):
                    if not len(hashes):
                        continue
                    grams = _grams(hashes, words)
                    order = np.argsort(grams)
                    new = order[np.concatenate([[True], np.diff(grams[order]) != 0])]
                    own = grams[new]
                    name = xxhash.xxh64_intdigest(own.tobytes())
                    if name in done:
                        continue
                    done.add(name)
                    rank, often = frequencies.ranks(hashes, grams, words)
                    first = np.argsort(rank[new], kind="stable")[:len(own) - -(-percent * len(own) // 100) + 1]
                    parts.append((own[first], np.full(len(first), name, np.uint64), np.full(len(first), len(own)), np.arange(len(first)),
                                  np.full(len(first), len(own) - often[new].sum())))
                if parts:
                    gram, node, *numbers = (np.concatenate(c) for c in zip(*parts))
                    yield pa.RecordBatch.from_arrays([_signed(gram), _signed(node), *[pa.array(c.astype(np.int32)) for c in numbers]], ["gram", "node", "n", "place", "rare"])

    return docs.mapInArrow(list_up, "gram long, node long, n int, place int, rare int")


def _stored(frame: DataFrame, label: str) -> DataFrame:
    """The frame, written to the cluster's shared folder and read again."""
    path = scratch_dir(frame.sparkSession, label)
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def _can_share(percent: int, n: str, place: str, other_n: str, other_place: str) -> Column:
    """False if two sets that first meet at these places are too different."""
    most = F.least(F.col(n) - F.col(place), F.col(other_n) - F.col(other_place))
    return (100 + percent) * most >= percent * (F.col(n) + F.col(other_n))


def _probably_in(frame: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    """``frame`` without most rows whose key is not among ``keys``. The filter is a table of
    fixed size; with very many keys it lets others pass too, which costs time only."""
    row = F.pmod(F.xxhash64(key), F.lit(FILTER_ROWS)).alias("_row")
    mark = F.call_function("shiftleft", F.lit(1).cast("long"), F.pmod(F.xxhash64(key, F.lit(1)), F.lit(64)).cast("int"))
    marks = keys.groupBy(row).agg(F.bit_or(mark).alias("_marks"))
    return frame.withColumn("_row", row).join(F.broadcast(marks), "_row").where(F.col("_marks").bitwiseAND(mark) != 0).drop("_row", "_marks")


def _linked(pairs: DataFrame, nodes: DataFrame, docs: DataFrame, words: int, percent: int) -> DataFrame:
    """Those pairs (a, b) of sets that are similar enough, by their exact intersection."""
    def side(name: str, frame: DataFrame) -> DataFrame:
        return frame.select(F.col("node").alias(name), *[F.col(c).alias(f"{c}_{name}") for c in frame.columns if c != "node"])

    apart = sum((F.bit_count(F.col("sketch_a")[i].bitwiseXOR(F.col("sketch_b")[i])) for i in range(SKETCH)), F.lit(0))
    wide = F.aggregate(F.zip_with("wide_a", "wide_b", lambda x, y: F.bit_count(x.bitwiseXOR(y))), F.lit(0), lambda s, v: s + F.coalesce(v, F.lit(0)))
    close = (pairs.join(side("a", nodes), "a").join(side("b", nodes), "b")
             .where((100 + percent) * F.greatest(apart, wide) <= (100 - percent) * (F.col("n_a") + F.col("n_b")))
             .select("a", "b", "id_a", "id_b")).checkpoint()
    ids = close.select(F.explode(F.array(F.struct(F.col("a").alias("node"), F.col("id_a").alias("id")), F.struct(F.col("b").alias("node"), F.col("id_b").alias("id")))).alias("x")).select("x.*").distinct()

    def to_sets(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for at in range(0, len(texts), 200):
                sets = [shingles(t, words) for t in texts[at:at + 200].cast(pa.binary()).to_pylist()]
                ends = np.cumsum([0, *map(len, sets)]).astype(np.int32)
                yield pa.ListArray.from_arrays(pa.array(ends), _signed(np.concatenate(sets)))

    sets = _probably_in(docs, ids, "id").join(ids, "id").select("node", F.arrow_udf(to_sets, "array<long>")("text").alias("grams"))
    both = F.size(F.array_intersect("grams_a", "grams_b"))
    return (close.select("a", "b").join(side("a", sets), "a").join(side("b", sets), "b")
            .where(100 * both >= percent * (F.size("grams_a") + F.size("grams_b") - both)).select("a", "b").distinct())


def components(links: DataFrame) -> DataFrame:
    """(node, root) for every node of the links (a, b): the groups that links connect.

    In each round every node merges into its smallest neighbour, and links are carried
    over to the merged nodes, until none is left."""
    roots = None
    while True:
        both = links.select("a", "b").union(links.select("b", "a"))
        merged = both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("root")).withColumn("root", F.least("node", "root")).checkpoint()
        if merged.isEmpty():
            return merged if roots is None else roots
        if roots is None:
            roots = merged
        else:
            later = merged.select(F.col("node").alias("root"), F.col("root").alias("next"))
            roots = roots.join(later, "root", "left").select("node", F.coalesce("next", "root").alias("root")).checkpoint()
        a, b = (merged.select(F.col("node").alias(c), F.col("root").alias(f"root_{c}")) for c in "ab")
        links = (links.join(a, "a").join(b, "b").where("root_a != root_b")
                 .select(F.least("root_a", "root_b").alias("a"), F.greatest("root_a", "root_b").alias("b")).distinct().checkpoint())


def _ordered(a: Column, b: Column) -> list[Column]:
    return [F.least(a, b).alias("a"), F.greatest(a, b).alias("b")]


def similar_groups(docs: DataFrame, words: int = 5, percent: int = 80, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Per document: the key, n_shingles (its number of distinct n-grams) and component_id,
    the smallest key that links reach. Two documents are linked if their sets' intersection
    is at least ``percent`` of their union.

    NULL texts and texts without words have no n-grams and are linked with nothing. Keys must
    be integers; repeated rows give repeated rows. Other columns are ignored.
    """
    docs = docs.select(F.col(key).alias("id"), F.col(text).alias("text"))
    summaries = _stored(_summaries(docs, words), "summaries")
    rows = summaries.where("kind = 0")
    nodes = rows.where("n > 0").groupBy("node").agg(F.min("id").alias("id"), F.first("n").alias("n"), F.first("sketch").alias("sketch"), F.first("wide").alias("wide"))

    frequencies = Frequencies.read(summaries)
    frequencies.notice(_prefixes(docs.select("text"), words, percent, frequencies))
    lists = _stored(_prefixes(docs.select("text"), words, percent, frequencies), "lists")
    shared = lists.groupBy("gram").agg(F.min("node").alias("low"), F.max("node").alias("high")).where("low != high")
    shared = shared.select("gram").checkpoint()
    lists = _stored(_probably_in(lists, shared, "gram").join(shared, "gram", "left_semi"), "shared-lists")

    # Each list's central set is the one with fewest rare n-grams. Every set is first compared
    # with the most central one that it meets.
    centres = lists.groupBy("gram").agg(F.min(F.struct("rare", "node", "n", "place")).alias("c")).select(
        "gram", F.col("c.node").alias("centre"), F.col("c.n").alias("centre_n"), F.col("c.place").alias("centre_place"), F.col("c.rare").alias("centre_rare"))
    first = (lists.join(centres, "gram").where((F.col("node") != F.col("centre")) & _can_share(percent, "n", "place", "centre_n", "centre_place"))
             .groupBy("node").agg(F.min(F.struct("centre_rare", "centre")).alias("c"))
             .select(*_ordered(F.col("node"), F.col("c.centre"))).distinct().checkpoint())
    links = _linked(first, nodes, docs, words, percent).checkpoint()

    # What is left: sets of different groups, in blocks of lists that can still match.
    grouped = lists.join(components(links), "node", "left").withColumn("root", F.coalesce("root", "node"))
    mixed = grouped.groupBy("gram").agg(F.min("root").alias("low"), F.max("root").alias("high")).where("low != high")
    folded = [F.col("sketch")[i].bitwiseXOR(F.col("sketch")[i + SKETCH // 2]).alias(f"s{i}") for i in range(SKETCH // 2)]
    left = (grouped.join(mixed, "gram", "left_semi").select("gram", "node", "n", "place", "root").distinct()
            .join(nodes.select("node", *folded), "node").checkpoint())
    blocks = left.select("gram", "n", "place").distinct()
    others = blocks.select("gram", F.col("n").alias("n_b"), F.col("place").alias("place_b"))
    matching = blocks.join(others, "gram").where((F.struct("n", "place") <= F.struct("n_b", "place_b")) & _can_share(percent, "n", "place", "n_b", "place_b"))
    right = left.select("gram", F.col("node").alias("node_b"), F.col("n").alias("n_b"), F.col("place").alias("place_b"), F.col("root").alias("root_b"),
                        *[F.col(f"s{i}").alias(f"s{i}_b") for i in range(SKETCH // 2)])
    apart = sum((F.bit_count(F.col(f"s{i}").bitwiseXOR(F.col(f"s{i}_b"))) for i in range(SKETCH // 2)), F.lit(0))
    second = (left.join(matching, ["gram", "n", "place"]).join(right, ["gram", "n_b", "place_b"])
              .where((F.col("root") != F.col("root_b")) & ((100 + percent) * apart <= (100 - percent) * (F.col("n") + F.col("n_b"))))
              .select(*_ordered(F.col("node"), F.col("node_b"))).distinct().join(first, ["a", "b"], "left_anti"))
    links = links.union(_linked(second, nodes, docs, words, percent)).checkpoint()

    found = nodes.select("node", "id").join(components(links), "node", "left").withColumn("root", F.coalesce("root", "node"))
    smallest = found.groupBy("root").agg(F.min("id").alias("component_id"))
    found = found.join(smallest, "root").select("node", "component_id")
    return (rows.select("id", "n", F.when(F.col("n") > 0, F.col("node")).alias("node")).join(found, "node", "left")
            .select(F.col("id").alias(key), F.col("n").alias("n_shingles"), F.coalesce("component_id", "id").alias("component_id")))
