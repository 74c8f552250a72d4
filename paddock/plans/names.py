"""Names that differ by a slip of spelling.

Two names that a few edits turn into each other become equal if at most as many characters
are left out of each. So every name is listed under all its shortened forms, names meet in
these lists, and only they are compared: no list of all names is held or crossed with itself.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator
from itertools import combinations

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paddock.functions.columns import full_name


def plain_form(name: str) -> str:
    """Lower case, without accents, with single spaces inside and none outside."""
    letters = unicodedata.normalize("NFD", name.lower())
    return " ".join(part for part in "".join(c for c in letters if not unicodedata.combining(c)).split(" ") if part)


def shortened_forms(name: str, most: int) -> set[str]:
    """The name without any ``most`` or fewer of its characters."""
    return {"".join(c for i, c in enumerate(name) if i not in left_out)
            for size in range(min(most, len(name)) + 1) for left_out in combinations(range(len(name)), size)}


def _forms(name: Column, most: int) -> Column:
    def forms(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for names in batches:
            plain = [plain_form(n) for n in names.to_pylist()]
            yield pa.StructArray.from_arrays([pa.array(plain, pa.string()), pa.array([sorted(shortened_forms(p, most)) for p in plain], pa.list_(pa.string()))], ["plain", "short"])

    return F.arrow_udf(forms, "struct<plain:string,short:array<string>>")(name)


def misspelt_names(drivers: DataFrame, constructors: DataFrame, max_edits: int = 1) -> DataFrame:
    """Pairs of different driver or team names, as delivered, that at most ``max_edits``
    inserted, deleted or replaced characters turn into each other, leaving aside case,
    accents and spare spaces. ``same_id`` tells whether one id has had both names."""
    named = (drivers.select(F.lit("driver").alias("kind"), full_name(F.col("name.forename"), F.col("name.surname")).alias("name"), F.col("driverId").alias("id"))
             .union(constructors.select(F.lit("team"), "name", "constructorId")).where("name IS NOT NULL").distinct())
    forms = named.select("kind", "name").distinct().withColumn("f", _forms(F.col("name"), max_edits))
    listed = forms.select("kind", "name", "f.plain", F.explode("f.short").alias("short"))
    a, b = listed.alias("a"), listed.alias("b")
    met = (a.join(b, (F.col("a.kind") == F.col("b.kind")) & (F.col("a.short") == F.col("b.short")) & (F.col("a.name") < F.col("b.name")))
           .select("a.kind", F.col("a.name").alias("name_a"), F.col("b.name").alias("name_b"), F.levenshtein("a.plain", "b.plain").alias("edits"))
           .where(F.col("edits") <= max_edits).distinct())
    ids = named.alias("x").join(named.alias("y"), (F.col("x.kind") == F.col("y.kind")) & (F.col("x.id") == F.col("y.id")) & (F.col("x.name") < F.col("y.name")))
    both = ids.select("x.kind", F.col("x.name").alias("name_a"), F.col("y.name").alias("name_b")).distinct().withColumn("same_id", F.lit(True))
    return met.join(both, ["kind", "name_a", "name_b"], "left").select("kind", "name_a", "name_b", "edits", F.coalesce("same_id", F.lit(False)).alias("same_id"))
