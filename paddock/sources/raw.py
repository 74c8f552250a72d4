"""Readers of raw deliveries.

Two layouts hold the same feeds:

- :class:`DeliveryFolders`: ``<root>/<file_date>/<feed path>``, the CSV and JSON
  files exactly as a delivery lands (one folder per delivery date).
- :class:`ArchiveTables`: ``<root>/raw_<feed>.parquet``, one Parquet table per
  feed holding every delivery, with the delivery date in a ``file_date`` column.

Both return the feed's raw columns in declared order, with ``file_date``
appended, and never infer a schema. Readers use PERMISSIVE parsing: a value of the
wrong type becomes NULL and the rest of its row survives.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.sources.feeds import FEEDS, Feed

FILE_DATE_RE = re.compile(r"^\d{4}-\d{2}-\d{2}$")


def check_file_date(file_date: str) -> str:
    """Reject anything that is not a 'yyyy-MM-dd' delivery name before it reaches a path."""
    if not isinstance(file_date, str) or not FILE_DATE_RE.match(file_date):
        raise ValueError(f"not a delivery date: {file_date!r}")
    return file_date


class DeliveryFolders:
    """Raw deliveries as dated folders of CSV and JSON files."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def read(self, feed: Feed | str, file_date: str) -> DataFrame:
        feed = FEEDS[feed] if isinstance(feed, str) else feed
        path = f"{self.root}/{check_file_date(file_date)}/{feed.path}"
        if feed.is_fact and not self._holds(path):
            return self.spark.createDataFrame([], feed.raw_schema).withColumn("file_date", F.lit(file_date))
        reader = self.spark.read.schema(feed.raw_schema).options(**feed.options)
        df = reader.csv(path) if feed.fmt == "csv" else reader.json(path)
        return df.withColumn("file_date", F.lit(file_date))

    def _holds(self, path: str) -> bool:
        """Whether any file matches; a delivery may come without some fact files."""
        pattern = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
        found = pattern.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).globStatus(pattern)
        return bool(found)

    def read_all(self, feed: Feed | str) -> DataFrame:
        """Every delivery of one feed, with its folder name as ``file_date``."""
        feed = FEEDS[feed] if isinstance(feed, str) else feed
        path = f"{self.root}/*/{feed.path}"
        reader = self.spark.read.schema(feed.raw_schema).options(**feed.options)
        df = reader.csv(path) if feed.fmt == "csv" else reader.json(path)
        folder = F.regexp_extract(F.col("_metadata.file_path"), r"/(\d{4}-\d{2}-\d{2})/", 1)
        return df.withColumn("file_date", folder)

    def deliveries(self) -> list[str]:
        """Delivery dates present under the root, ascending (a listing, no data read)."""
        jvm = self.spark.sparkContext._jvm
        hpath = jvm.org.apache.hadoop.fs.Path(self.root)
        fs = hpath.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        names = [s.getPath().getName() for s in fs.listStatus(hpath) if s.isDirectory()]
        return sorted(n for n in names if FILE_DATE_RE.match(n))


class ArchiveTables:
    """Raw deliveries kept as one Parquet table per feed, all deliveries together."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, feed: Feed | str) -> str:
        feed = FEEDS[feed] if isinstance(feed, str) else feed
        return f"{self.root}/{feed.raw_table}.parquet"

    def read_all(self, feed: Feed | str) -> DataFrame:
        feed = FEEDS[feed] if isinstance(feed, str) else feed
        df = self.spark.read.parquet(self.path(feed))
        cols = [F.col(f.name).cast(f.dataType).alias(f.name) for f in feed.raw_schema.fields]
        return df.select(*cols, F.col("file_date").cast("string"))

    def read(self, feed: Feed | str, file_date: str) -> DataFrame:
        # The equality reaches the Parquet scan as a pushed filter (row-group skipping).
        return self.read_all(feed).filter(F.col("file_date") == F.lit(check_file_date(file_date)))

    def deliveries(self) -> list[str]:
        """Distinct delivery dates of all feeds, ascending.

        A delivery may bring only some feeds, so every feed is asked; the scans
        read one column. The result has one row per delivery, so bringing it to
        the Spark driver is bounded whatever the data size.
        """
        dates = None
        for feed in FEEDS.values():
            d = self.spark.read.parquet(self.path(feed)).select("file_date").distinct()
            dates = d if dates is None else dates.union(d)
        rows = dates.distinct().collect()
        return sorted(r.file_date for r in rows if r.file_date is not None)


def latest_snapshot(raw: DataFrame) -> DataFrame:
    """Rows of a dimension feed that belong to its latest delivery."""
    latest = raw.select(F.max("file_date")).scalar()
    return raw.filter(F.col("file_date") == latest)
