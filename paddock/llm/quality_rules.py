"""Quality rules whose cutoffs come with a limit on false rejections.

``text_measures`` counts words, symbols, repeated lines and repeated phrases of each
whole text. ``calibrate_cutoffs`` then picks, for every stratum and measured rate, the
strictest cutoff that labelled good documents support: the exact binomial tail must
show that the share of good documents above it is within the limit, at a level divided
by the number of cutoffs tested (Bonferroni). Where too few labels exist to show that,
the rule rejects nothing. Everything runs as built-in Spark expressions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SPACES = r"[\x20\x09-\x0D]+"
SYMBOLS = "#*$%&|<>"
#: Rates from 0 to 1, all of them higher in worse texts.
RATES = ("symbol_rate", "dup_line_rate", "repeat_rate")
STEPS = 40


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, however often the body uses it."""
    return F.transform(F.array(value), body)[0]


def repeated_words(words: Column) -> Column:
    """Number of words that lie in a three-word window occurring at least twice.

    Windows are hashed, and sorted with their position in the low bits, so that equal
    ones are neighbours; the work grows as n log n with the length of the text.
    """
    def over_hashes(hashes: Column) -> Column:
        bits = F.ceil(F.log2(F.size(hashes) + F.lit(1))).cast("int")
        keyed = F.sort_array(F.transform(hashes, lambda h, i: F.call_function("shiftleft", h, bits).bitwiseOR(i.cast("long"))))
        mask = F.call_function("shiftleft", F.lit(1).cast("long"), bits) - 1
        return let(F.struct(keyed.alias("k"), mask.alias("m"), bits.alias("b")), lambda s: over_sorted(hashes, s["k"], s["m"]))

    def over_sorted(hashes: Column, keyed: Column, mask: Column) -> Column:
        def same(i: Column, j: Column) -> Column:
            return hashes[keyed[i].bitwiseAND(mask).cast("int")] == hashes[keyed[j].bitwiseAND(mask).cast("int")]

        last = F.size(keyed) - 1
        found = F.filter(keyed, lambda k, i: F.when(i > 0, same(i, i - 1)).otherwise(False) | F.when(i < last, same(i, i + 1)).otherwise(False))
        starts = F.sort_array(F.transform(found, lambda k: k.bitwiseAND(mask)))
        return F.aggregate(
            starts, F.struct(F.lit(0).cast("long").alias("end"), F.lit(0).cast("long").alias("n")),
            lambda s, at: F.struct((at + 3).alias("end"), (s["n"] + at + 3 - F.greatest(s["end"], at)).alias("n")),
            lambda s: s["n"])

    windows = let(words, lambda w: F.transform(F.sequence(F.lit(0), F.size(w) - 3), lambda i: F.xxhash64(w[i], w[i + 1], w[i + 2])))
    return F.when(F.size(words) < 4, F.lit(0).cast("long")).otherwise(let(windows, over_hashes))


def text_measures(text: Column) -> Column:
    """n_words, word_chars, n_symbols, n_dup_lines and n_repeat_words of a whole text,
    as a struct of longs; all 0 for NULL and empty texts."""
    text = F.coalesce(text, F.lit(""))
    words = F.filter(F.split(text, SPACES), lambda w: w != "")
    lines = F.filter(F.split(text, "\n"), lambda line: F.translate(line, " \t\n\x0b\x0c\r", "") != "")
    return let(F.struct(words.alias("words"), lines.alias("lines")), lambda s: F.struct(
        F.size(s["words"]).cast("long").alias("n_words"),
        F.length(F.translate(text, " \t\n\x0b\x0c\r", "")).cast("long").alias("word_chars"),
        (F.length(text) - F.length(F.translate(text, SYMBOLS, ""))).cast("long").alias("n_symbols"),
        (F.size(s["lines"]) - F.size(F.array_distinct(s["lines"]))).cast("long").alias("n_dup_lines"),
        repeated_words(s["words"]).alias("n_repeat_words"),
        F.size(s["lines"]).cast("long").alias("n_lines")))


def rates(m: Column) -> list[Column]:
    """The rates that cutoffs apply to, from a struct of measures."""
    def share(part: Column, whole: Column) -> Column:
        return F.least(F.lit(1.0), F.coalesce(F.try_divide(part, whole), F.lit(0.0)))

    return [share(m["n_symbols"], m["word_chars"]).alias("symbol_rate"),
            share(m["n_dup_lines"], m["n_lines"]).alias("dup_line_rate"),
            share(m["n_repeat_words"], m["n_words"]).alias("repeat_rate")]


def log_factorial(n: Column) -> Column:
    """ln(n!): exact up to 20, then Stirling's series, whose error is below 1e-12."""
    x = F.greatest(n, F.lit(1)).cast("double")
    series = x * F.log(x) - x + F.log(2 * F.pi() * x) / 2 + 1 / (12 * x) - 1 / (360 * F.pow(x, F.lit(3))) + 1 / (1260 * F.pow(x, F.lit(5)))
    return F.when(n <= 20, F.log(F.factorial(F.least(n, F.lit(20)).cast("int")).cast("double"))).otherwise(series)


def binomial_tail(k: Column, n: Column, p: float, terms: int = 2000) -> Column:
    """P(X <= k) for X binomial (n, p) and k below the mean; 1 otherwise.

    Terms are summed from k downwards, each from the one before. What lies beyond
    ``terms`` of them is bounded by a geometric series, so the result is never too low.
    """
    first = F.exp(log_factorial(n) - log_factorial(k) - log_factorial(n - k) + k * F.log(F.lit(p)) + (n - k) * F.log(F.lit(1 - p)))

    def ratio(i: Column) -> Column:
        return i * (1 - p) / ((n - i + 1) * p)

    summed = F.aggregate(
        F.sequence(F.lit(0), F.least(k, F.lit(terms)).cast("int")),
        F.struct(first.alias("term"), F.lit(0.0).alias("total")),
        lambda s, j: F.struct((s["term"] * ratio((k - j).cast("double"))).alias("term"), (s["total"] + s["term"]).alias("total")),
        lambda s: s["total"] + F.when(k > terms, s["term"] / (1 - ratio(k.cast("double")))).otherwise(0.0))
    return F.when(k >= n * p, F.lit(1.0)).otherwise(F.least(summed, F.lit(1.0)))


def calibrate_cutoffs(good: DataFrame, stratum: str, limit: float = 0.02, level: float = 0.05) -> DataFrame:
    """One row per stratum with a cutoff for each rate in ``RATES``; NULL means none.

    ``good`` holds measured documents that are known to be good. Together the rules
    reject at most the share ``limit`` of good documents in every stratum, with
    probability 1 - ``level`` over the draw of the labels. Strata should be few, like
    languages; a NULL stratum is one of its own. An empty table gives no rows.
    """
    rules = F.explode(F.array(*[F.struct(F.lit(r).alias("rule"), F.ceil(F.col(r) * STEPS).alias("step")) for r in RATES]))
    counts = (good.select(F.col(stratum).alias("stratum"), rules.alias("r"))
              .groupBy("stratum", "r.rule", "r.step").agg(F.count("*").alias("n")))
    # Every step is tested, also those where no document lies.
    steps = (counts.groupBy("stratum", "rule").agg(F.sum("n").alias("n"), F.collect_list(F.struct("step", "n")).alias("held"))
             .select("stratum", "rule", "n", "held", F.explode(F.sequence(F.lit(1), F.lit(STEPS - 1))).alias("cutoff")))
    above = F.aggregate("held", F.lit(0).cast("long"), lambda s, h: s + F.when(h["step"] > F.col("cutoff"), h["n"]).otherwise(0))
    tests = F.size(F.collect_set("stratum").over(Window.partitionBy(F.lit(0)))) + 1
    tested = steps.select("stratum", "rule", "cutoff", "n", above.alias("k"), tests.alias("strata"))
    shown = binomial_tail(F.col("k"), F.col("n"), limit / len(RATES)) <= level / (len(RATES) * (STEPS - 1)) / F.col("strata")
    return tested.groupBy("stratum").agg(*[
        (F.min(F.when((F.col("rule") == r) & shown, F.col("cutoff"))) / STEPS).alias(f"max_{r}") for r in RATES])


def apply_cutoffs(measured: DataFrame, cutoffs: DataFrame, stratum: str) -> DataFrame:
    """Add ``within_cutoffs``: false where a rate is above its stratum's cutoff."""
    cutoffs = F.broadcast(cutoffs.withColumnRenamed("stratum", "_stratum"))
    joined = measured.join(cutoffs, F.col(stratum).eqNullSafe(F.col("_stratum")), "left")
    above = [F.coalesce(F.col(r) > F.col(f"max_{r}"), F.lit(False)) for r in RATES]
    return joined.withColumn("within_cutoffs", ~(above[0] | above[1] | above[2])).drop("_stratum", *[f"max_{r}" for r in RATES])
