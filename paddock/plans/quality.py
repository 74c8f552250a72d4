"""Data-quality jobs over raw deliveries: validation before load, quarantine,
orphans, repeated rows, manifests, corrections and snapshot changes."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paddock.functions.columns import full_name, race_start
from paddock.sources.feeds import DIMENSIONS, FACTS, FEEDS
from paddock.sources.raw import check_file_date

CHECKS = ("rows", "null_key", "repeated")
SEQ_COLUMN = {"results": "positionOrder", "pit_stops": "stop", "lap_times": "lap", "qualifying": "qualifyId"}
DIMENSION_ID = {"circuits": "circuitId", "races": "raceId", "constructors": "constructorId", "drivers": "driverId"}


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)


def validate_delivery(source, file_date: str) -> DataFrame:
    """Per feed of one delivery: rows, rows with a NULL required field, and
    repeated rows (rows minus distinct rows). Every (feed, check) appears."""
    check_file_date(file_date)
    frames = []
    for feed in FEEDS.values():
        rows = source.read(feed, file_date)
        cols = [f.name for f in feed.raw_schema.fields]
        null_key = (reduce(lambda a, b: a | b, [F.col(c).isNull() for c in feed.required])
                    if feed.required else F.lit(False))
        counts = rows.agg(F.count(F.lit(1)).alias("rows"), F.count(F.when(null_key, True)).alias("null_key"),
                          F.count_distinct(F.struct(*cols)).alias("_distinct"))
        frames.append(counts.select(
            F.lit(feed.name).alias("feed"),
            F.array(
                F.struct(F.lit("rows").alias("check"), F.col("rows").alias("bad_rows")),
                F.struct(F.lit("null_key").alias("check"), F.col("null_key").alias("bad_rows")),
                F.struct(F.lit("repeated").alias("check"),
                         (F.col("rows") - F.col("_distinct")).alias("bad_rows")),
            ).alias("_c")))
    return _union(frames).select("feed", F.explode("_c").alias("_c")).select("feed", "_c.check", "_c.bad_rows")


class EmptyFeed(RuntimeError):
    """A delivery is missing a feed, so its batch must not be loaded."""


def require_complete(report: DataFrame) -> None:
    """Raise :class:`EmptyFeed` if any feed of a validated delivery has no rows.

    The report has one row per feed and check (32 rows), so it is read on the
    Spark driver.
    """
    empty = [r.feed for r in report.filter((F.col("check") == "rows") & (F.col("bad_rows") == 0)).collect()]
    if empty:
        raise EmptyFeed(f"feeds without rows: {sorted(empty)}")


def quarantine_results(results: DataFrame, races: DataFrame, drivers: DataFrame,
                       constructors: DataFrame) -> DataFrame:
    """Every raw result row with the first reason it cannot be loaded, or NULL.

    Reasons, in order: 'unreadable' (race, driver and team ids all NULL),
    'no_race', 'no_driver', 'no_team' (id absent from the snapshot of the row's
    own delivery), 'repeat' (a later copy of an identical row of the same delivery).
    """
    def keys(df: DataFrame, col: str, flag: str) -> DataFrame:
        return df.select(F.col(col).alias(f"_{flag}_id"), F.col("file_date").alias(f"_{flag}_fd")).distinct() \
            .withColumn(flag, F.lit(True))

    cols = [f.name for f in FEEDS["results"].raw_schema.fields] + ["file_date"]
    # Identical copies are told apart by a row id, fixed by a checkpoint (written
    # to the shared checkpoint folder) so that every use of it sees the same ids.
    # The first copy of each group is its least id: a partial aggregate, joined
    # back on the unique id, so even a group holding a large share of the rows
    # never meets in one task.
    numbered = results.select(*cols).withColumn("_row", F.monotonically_increasing_id()).checkpoint(eager=True)
    firsts = numbered.groupBy(*cols).agg(F.min("_row").alias("_row")).select("_row", F.lit(1).alias("_copy"))
    r = numbered.join(firsts, "_row", "left").withColumn("_copy", F.coalesce("_copy", F.lit(2))).drop("_row")
    for df, col, flag in ((races, "raceId", "has_race"), (drivers, "driverId", "has_driver"),
                          (constructors, "constructorId", "has_team")):
        k = keys(df, col, flag)
        src_col = {"has_race": "raceId", "has_driver": "driverId", "has_team": "constructorId"}[flag]
        r = r.join(k, (F.col(src_col) == F.col(f"_{flag}_id")) & (F.col("file_date") == F.col(f"_{flag}_fd")),
                   "left").drop(f"_{flag}_id", f"_{flag}_fd")
    reason = (F.when(F.col("raceId").isNull() & F.col("driverId").isNull() & F.col("constructorId").isNull(),
                     "unreadable")
              .when(F.col("has_race").isNull(), "no_race")
              .when(F.col("has_driver").isNull(), "no_driver")
              .when(F.col("has_team").isNull(), "no_team")
              .when(F.col("_copy") > 1, "repeat"))
    return r.withColumn("reason", reason).drop("has_race", "has_driver", "has_team", "_copy")


def quarantined(labelled: DataFrame) -> DataFrame:
    return (labelled.filter(F.col("reason").isNotNull())
            .select("raceId", "driverId", "constructorId", "positionOrder", "file_date", "reason"))


def orphan_results(results: DataFrame, raw_races: DataFrame, raw_circuits: DataFrame,
                   raw_drivers: DataFrame, raw_constructors: DataFrame) -> DataFrame:
    """Per race and missing dimension: processed result rows the reporting join
    drops, checked against the snapshots of each row's own delivery."""
    race = raw_races.select(F.col("raceId").alias("race_id"), "file_date", "circuitId").distinct() \
        .withColumn("_race", F.lit(True))
    circuit = raw_circuits.select("circuitId", "file_date").distinct().withColumn("_circuit", F.lit(True))
    driver = raw_drivers.select(F.col("driverId").alias("driver_id"), "file_date").distinct() \
        .withColumn("_driver", F.lit(True))
    team = raw_constructors.select(F.col("constructorId").alias("constructor_id"), "file_date").distinct() \
        .withColumn("_team", F.lit(True))
    rows = (results.select("race_id", "driver_id", "constructor_id", "file_date")
            .join(race, ["race_id", "file_date"], "left")
            .join(circuit, ["circuitId", "file_date"], "left")
            .join(driver, ["driver_id", "file_date"], "left")
            .join(team, ["constructor_id", "file_date"], "left"))
    missing = (F.when(F.col("_race").isNull(), "race").when(F.col("_circuit").isNull(), "circuit")
               .when(F.col("_driver").isNull(), "driver").when(F.col("_team").isNull(), "constructor"))
    return (rows.withColumn("missing", missing).filter(F.col("missing").isNotNull())
            .groupBy("race_id", "missing").agg(F.count(F.lit(1)).alias("dropped_rows")))


def duplicate_rows_report(source) -> DataFrame:
    """Groups of identical rows (NULLs equal) delivered two or more times, per fact feed."""
    frames = []
    for name in FACTS:
        rows = source.read_all(name)
        groups = rows.groupBy(*rows.columns).agg(F.count(F.lit(1)).alias("copies")).filter(F.col("copies") >= 2)
        frames.append(groups.select(
            F.lit(name).alias("feed"), "raceId", "driverId",
            F.col(SEQ_COLUMN[name]).cast("bigint").alias("seq"), "file_date", "copies"))
    return _union(frames)


def delivery_manifest(source) -> DataFrame:
    """Per delivery and feed: rows, and distinct races for races and fact feeds."""
    frames = []
    for feed in FEEDS.values():
        rows = source.read_all(feed)
        races = F.countDistinct("raceId") if "raceId" in rows.columns else F.lit(None).cast("bigint")
        frames.append(rows.groupBy("file_date").agg(F.count(F.lit(1)).alias("rows"), races.alias("races"))
                      .select("file_date", F.lit(feed.name).alias("feed"), "rows", "races"))
    return _union(frames)


def correction_diff(raw_results: DataFrame) -> DataFrame:
    """For races delivered more than once, per driver: what changed between the two
    latest deliveries, and the points difference."""
    rows = raw_results.filter(F.col("raceId").isNotNull()).distinct()
    deliveries = raw_results.filter(F.col("raceId").isNotNull()).select("raceId", "file_date").distinct().withColumn(
        "_k", F.row_number().over(Window.partitionBy("raceId").orderBy(F.col("file_date").desc())))
    pair = deliveries.filter(F.col("_k") <= 2)
    redelivered = pair.groupBy("raceId").agg(F.max("file_date").alias("new_fd"), F.min("file_date").alias("old_fd"),
                                             F.count(F.lit(1)).alias("_n")).filter(F.col("_n") == 2)
    # Few races are delivered again: only their rows are compared.
    rows = rows.join(redelivered.select("raceId"), "raceId", "left_semi")
    cols = [f.name for f in FEEDS["results"].raw_schema.fields]
    per_driver = rows.withColumn("_o", F.row_number().over(
        Window.partitionBy("raceId", "driverId", "file_date").orderBy(F.col("positionOrder").asc_nulls_last(),
                                                                      *[F.col(c).asc_nulls_last() for c in cols])))
    per_driver = per_driver.filter(F.col("_o") == 1).drop("_o")
    old_keys = redelivered.select("raceId", F.col("old_fd").alias("file_date"))
    new_keys = redelivered.select("raceId", F.col("new_fd").alias("file_date"))
    old = per_driver.join(old_keys, ["raceId", "file_date"], "left_semi")
    new = per_driver.join(new_keys, ["raceId", "file_date"], "left_semi")
    o, n = old.alias("o"), new.alias("n")
    joined = o.join(n, (F.col("o.raceId") == F.col("n.raceId")) & F.col("o.driverId").eqNullSafe(F.col("n.driverId")),
                    "full")
    same = reduce(lambda a, b: a & b, [F.col(f"o.{c}").eqNullSafe(F.col(f"n.{c}")) for c in cols])
    race_id = F.coalesce(F.col("n.raceId"), F.col("o.raceId"))
    out = joined.filter(~same).select(
        race_id.alias("race_id"),
        F.coalesce(F.col("n.driverId"), F.col("o.driverId")).alias("driver_id"),
        F.col("o.points").alias("old_points"), F.col("n.points").alias("new_points"),
        F.col("o.positionText").alias("old_position_text"), F.col("n.positionText").alias("new_position_text"),
        (F.coalesce(F.col("n.points").cast("double"), F.lit(0.0))
         - F.coalesce(F.col("o.points").cast("double"), F.lit(0.0))).alias("points_delta"),
    )
    dates = redelivered.select(F.col("raceId").alias("race_id"), F.col("old_fd").alias("old_file_date"),
                               F.col("new_fd").alias("new_file_date"))
    return out.join(dates, "race_id").select(
        "race_id", "driver_id", "old_file_date", "new_file_date", "old_points", "new_points",
        "old_position_text", "new_position_text", "points_delta")


def dimension_changes(source) -> DataFrame:
    """Per dimension feed, id and pair of consecutive deliveries: 'added',
    'removed' or 'changed' (the id's set of distinct rows differs)."""
    frames = []
    for name in DIMENSIONS:
        raw = source.read_all(name)
        id_col = DIMENSION_ID[name]
        cols = [c for c in raw.columns if c != "file_date"]
        sets = raw.groupBy(F.col(id_col).alias("id"), "file_date").agg(
            F.to_json(F.array_sort(F.collect_set(F.struct(*cols)))).alias("_set"))
        dates = raw.select("file_date").distinct()
        pairs = dates.select(F.col("file_date").alias("next_file_date"),
                             F.lag("file_date").over(Window.orderBy("file_date")).alias("prev_file_date")) \
            .filter(F.col("prev_file_date").isNotNull())
        nxt = sets.join(pairs, sets.file_date == pairs.next_file_date).select(
            "id", "prev_file_date", "next_file_date", F.col("_set").alias("_next"))
        prv = sets.join(pairs, sets.file_date == pairs.prev_file_date).select(
            "id", "prev_file_date", "next_file_date", F.col("_set").alias("_prev"))
        both = nxt.join(prv, ["id", "prev_file_date", "next_file_date"], "full")
        change = (F.when(F.col("_prev").isNull(), "added").when(F.col("_next").isNull(), "removed")
                  .when(F.col("_prev") != F.col("_next"), "changed"))
        frames.append(both.withColumn("change", change).filter(F.col("change").isNotNull())
                      .select(F.lit(name).alias("feed"), "id", "prev_file_date", "next_file_date", "change"))
    return _union(frames)


def unparsable_race_times(raw_races: DataFrame) -> DataFrame:
    """Raw race rows whose date and time do not form a timestamp, with the reason."""
    rows = raw_races.select("raceId", "year", "date", "time", "file_date").distinct()
    bad = rows.filter(race_start(F.col("date"), F.col("time")).isNull())
    reason = F.when(F.col("time").isNull() | (F.col("time") == "\\N"), "missing").otherwise("invalid")
    return bad.withColumn("reason", reason)


def namesake_drivers(raw_drivers_snapshot: DataFrame) -> DataFrame:
    """Display names held by two or more distinct driver ids in one snapshot."""
    named = raw_drivers_snapshot.select(
        full_name(F.col("name.forename"), F.col("name.surname")).alias("driver_name"), "driverId")
    return (named.filter(F.col("driver_name").isNotNull()).groupBy("driver_name")
            .agg(F.countDistinct("driverId").alias("ids")).filter(F.col("ids") >= 2))


def ingest_results_with_quarantine(lake, source, file_date: str, quarantine_path: str,
                                   data_source: str = " ") -> None:
    """Load one results delivery, keeping rows that cannot be placed out of the lake.

    Quarantined rows (with their reason) replace that delivery's folder of the
    quarantine table at ``quarantine_path``; the remaining rows replace their
    races in the processed results table.
    """
    from paddock.plans.ingest import conform_delivery

    check_file_date(file_date)
    labelled = quarantine_results(source.read("results", file_date), source.read("races", file_date),
                                  source.read("drivers", file_date), source.read("constructors", file_date))
    bad = quarantined(labelled)
    # Written to the delivery's own folder, so that a clean re-run empties it.
    bad.drop("file_date").write.mode("overwrite").parquet(f"{quarantine_path}/file_date={file_date}")
    passing = labelled.filter(F.col("reason").isNull()).drop("reason")
    lake.replace_partitions(conform_delivery(passing, FEEDS["results"], file_date, data_source), "results")
    lake.register("results")


QUARANTINE_SCHEMA = ("raceId bigint, driverId bigint, constructorId bigint, positionOrder int, reason string, "
                     "file_date string")


def read_quarantine(spark, quarantine_path: str) -> DataFrame:
    """The quarantine table of all deliveries."""
    return spark.read.schema(QUARANTINE_SCHEMA).parquet(quarantine_path).select(
        "raceId", "driverId", "constructorId", "positionOrder", "file_date", "reason")


def overdue_feeds(source) -> DataFrame:
    """After each delivery, the races already held whose results, qualifying, lap charts or
    pit stops are still missing, and the later delivery that brought them (NULL if none).

    A feed is expected only in seasons of which it has some race by then. Of each feed, one
    row per race matters: when its first rows came.
    """
    arrivals = None
    for feed in FACTS:
        first = (source.read_all(feed).where("raceId IS NOT NULL").groupBy(F.col("raceId").alias("race_id"))
                 .agg(F.min("file_date").alias("first")).select(F.lit(feed).alias("feed"), "race_id", "first"))
        arrivals = first if arrivals is None else arrivals.union(first)
    calendar = source.read_all("races").select("file_date", F.col("raceId").alias("race_id"), "year", "date").distinct()
    due = calendar.withColumn("feed", F.explode(F.array(*[F.lit(feed) for feed in FACTS]))).join(arrivals, ["feed", "race_id"], "left")
    there = F.coalesce(F.col("first") <= F.col("file_date"), F.lit(False))
    covered = due.where(there).select("file_date", "feed", "year").distinct()
    held = F.col("date").rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z") & (F.col("date") <= F.col("file_date"))
    return (due.where(held & ~there).join(covered, ["file_date", "feed", "year"], "left_semi")
            .select("file_date", "race_id", "feed", F.col("first").alias("arrived")).distinct())
