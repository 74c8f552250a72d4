"""The lake: a processed layer and a presentation layer of Parquet tables.

Snapshot tables (circuits, races, constructors, drivers) are replaced whole.
Fact and reporting tables are partitioned (by ``race_id``, standings by
``race_year``) and replaced one partition at a time: a write overwrites exactly
the partition values present in its input and keeps every other partition.

The write is a path write with ``partitionOverwriteMode=dynamic`` set on the
writer, so it binds columns by name and changes no session setting. Tables are
also registered in two databases so that SQL can reach them by name.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from paddock.functions.columns import conform
from paddock.sources.feeds import (
    DIMENSIONS,
    FACTS,
    FEEDS,
    PRESENTATION_PARTITIONS,
    PRESENTATION_SCHEMAS,
)

PROCESSED = "processed"
PRESENTATION = "presentation"
PROCESSED_TABLES = DIMENSIONS + FACTS
PRESENTATION_TABLES = ("race_results", "driver_standings", "constructor_standings")
ALL_TABLES = PROCESSED_TABLES + PRESENTATION_TABLES
#: Presentation tables that a lake may have besides, kept by jobs of their own.
FURTHER_TABLES = ("race_analysis", "dimension_history")
#: Only lap charts can hold very many rows per partition value; the others have about one per car.
LARGE_PARTITIONS = ("lap_times",)


def _ddl(schema: StructType) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder is there, in whatever storage the path names."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return bool(hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath))


@dataclass
class Lake:
    """Two storage roots and the database names they are registered under."""

    spark: SparkSession
    processed_root: str
    presentation_root: str
    processed_db: str = "racing_processed"
    presentation_db: str = "racing_presentation"

    # ----- table metadata -------------------------------------------------

    def layer(self, table: str) -> str:
        if table in PROCESSED_TABLES:
            return PROCESSED
        if table in PRESENTATION_TABLES + FURTHER_TABLES:
            return PRESENTATION
        raise KeyError(table)

    def path(self, table: str) -> str:
        root = self.processed_root if self.layer(table) == PROCESSED else self.presentation_root
        return f"{root.rstrip('/')}/{table}"

    def database(self, table: str) -> str:
        return self.processed_db if self.layer(table) == PROCESSED else self.presentation_db

    def qualified(self, table: str) -> str:
        return f"{self.database(table)}.{table}"

    @staticmethod
    def schema(table: str) -> StructType:
        if table in FEEDS:
            return FEEDS[table].processed_schema
        return PRESENTATION_SCHEMAS[table]

    @staticmethod
    def partition(table: str) -> str | None:
        if table in FEEDS:
            return FEEDS[table].partition
        return PRESENTATION_PARTITIONS[table]

    # ----- reads ----------------------------------------------------------

    def exists(self, table: str) -> bool:
        return path_exists(self.spark, self.path(table))

    def read(self, table: str) -> DataFrame:
        """A stored table read by path with its declared schema.

        A fact or presentation table that was never written is empty. A missing
        dimension is an error: joins with an empty one would drop every row.
        Partition values come back from directory names; a NULL key reads back as NULL.
        """
        schema = self.schema(table)
        if not self.exists(table):
            if table in DIMENSIONS:
                raise FileNotFoundError(f"{table} has not been loaded at {self.path(table)}")
            return self.spark.createDataFrame([], schema)
        if self._registered(table):
            # The catalog keeps the partition list and caches file listings, so
            # repeated reads do not list every partition directory again.
            return self.spark.table(self.qualified(table)).select(*schema.fieldNames())
        return self.spark.read.schema(schema).parquet(self.path(table))

    def read_partitions(self, table: str, keys: list | None) -> DataFrame:
        """The rows of a partitioned table with these partition values (all if None); other
        partitions aren't read."""
        rows, part = self.read(table), F.col(self.partition(table))
        if keys is None:
            return rows
        wanted = part.isin([key for key in keys if key is not None])
        return rows.filter(wanted | part.isNull() if None in keys else wanted)

    def _registered(self, table: str) -> bool:
        return (self.spark.catalog.databaseExists(self.database(table))
                and self.spark.catalog.tableExists(self.qualified(table)))

    # ----- writes ---------------------------------------------------------

    def write_snapshot(self, df: DataFrame, table: str) -> None:
        """Replace a whole unpartitioned table."""
        out = conform(df, self.schema(table))
        out.write.mode("overwrite").parquet(self.path(table))
        self._after_write(table)

    def replace_partitions(self, df: DataFrame, table: str) -> list:
        """Replace exactly the partitions whose keys occur in ``df``; keep all others.
        Returns these keys.

        An empty input changes nothing. A NULL key has its own partition.
        """
        part = self.partition(table)
        out = self._cluster(conform(df, self.schema(table)), table)
        written = Observation()
        (out.observe(written, F.collect_set(part).alias("keys"), F.count_if(F.col(part).isNull()).alias("without_key"))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(part)
            .parquet(self.path(table)))
        keys = written.get["keys"] + [None] * bool(written.get["without_key"])
        if self._registered(table):
            self._add_partitions(table, part, keys)
        else:
            self.spark.catalog.refreshByPath(self.path(table))
        return keys

    def empty_partitions(self, table: str, keys: list, one_by_one: int = 100) -> None:
        """Leave no rows in these partitions: each is overwritten with an empty file, or the
        whole table with its other rows if there are more than ``one_by_one``."""
        part, schema = self.partition(table), self.schema(table)
        if len(keys) > one_by_one:
            known = F.col(part).isin([key for key in keys if key is not None])
            gone = F.coalesce(known, F.lit(None in keys))
            self.replace_table(self.read(table).filter(~gone).checkpoint(), table)
            return
        nothing = self.spark.createDataFrame([], StructType([f for f in schema.fields if f.name != part])).coalesce(1)
        for key in keys:
            folder = f"{part}={'__HIVE_DEFAULT_PARTITION__' if key is None else int(key)}"
            if path_exists(self.spark, f"{self.path(table)}/{folder}"):
                nothing.write.mode("overwrite").parquet(f"{self.path(table)}/{folder}")
        self._after_write(table)

    def _add_partitions(self, table: str, part: str, keys: list, at_once: int = 500) -> None:
        """Tell the catalog about the partitions just written, without listing the others."""
        for i in range(0, len(keys), at_once):
            specs = " ".join(f"PARTITION (`{part}` = {'NULL' if key is None else int(key)})" for key in keys[i:i + at_once])
            self.spark.sql(f"ALTER TABLE {self.qualified(table)} ADD IF NOT EXISTS {specs}")
        self.spark.catalog.refreshTable(self.qualified(table))

    def replace_table(self, df: DataFrame, table: str) -> None:
        """Replace a whole table, partitioned or not, with ``df``, whatever overwrite
        mode the session has."""
        part = self.partition(table)
        out = conform(df, self.schema(table))
        if part is None:
            out.write.mode("overwrite").parquet(self.path(table))
        else:
            (self._cluster(out, table).write.mode("overwrite").option("partitionOverwriteMode", "static")
             .partitionBy(part).parquet(self.path(table)))
            if self._registered(table):
                self.spark.sql(f"DROP TABLE {self.qualified(table)}")  # external: its partitions go, its files stay
                self.register(table)
        self._after_write(table)

    def _after_write(self, table: str) -> None:
        """Make the catalog (if the table is registered) and cached listings see the new files."""
        if self._registered(table):
            self._refresh(table)
        else:
            self.spark.catalog.refreshByPath(self.path(table))

    def _cluster(self, df: DataFrame, table: str) -> DataFrame:
        """Bring the rows of each partition value together before a partitioned write.

        Partitions then get one file per write instead of one per input split. Lap charts are
        left to adaptive execution, which splits a value with very many rows over several
        tasks. It would also gather a small table in a single task, though, which then writes
        hundreds of files one after another, so the others keep a fixed number of tasks.
        """
        part = F.col(self.partition(table))
        if table in LARGE_PARTITIONS:
            return df.hint("rebalance", part)
        tasks = max(self.spark.sparkContext.defaultParallelism, int(self.spark.conf.get("spark.sql.shuffle.partitions")))
        return df.repartition(tasks, part)

    def reset(self) -> None:
        """Empty every stored table of both layers (each becomes a table with no rows)."""
        for table in ALL_TABLES:
            if self.exists(table):
                self.replace_table(self.spark.createDataFrame([], self.schema(table)), table)

    # ----- catalog --------------------------------------------------------

    def create_layers(self) -> None:
        """Create both databases at their roots if missing and register stored tables."""
        for db, root in ((self.processed_db, self.processed_root), (self.presentation_db, self.presentation_root)):
            if not self.spark.catalog.databaseExists(db):
                self.spark.sql(f"CREATE DATABASE IF NOT EXISTS {db} LOCATION '{root}'")
        for table in ALL_TABLES:
            if self.exists(table) and not self.spark.catalog.tableExists(self.qualified(table)):
                self.register(table)

    def register_all(self) -> None:
        """Register every stored table and reload its partitions from storage."""
        self.create_layers()
        for table in ALL_TABLES:
            if self.exists(table):
                self.register(table)
                self._refresh(table)

    def register(self, table: str) -> None:
        """Register a stored table by name (external, at its path) and load its partitions.

        Later writes through this lake keep the registration current.
        """
        name = self.qualified(table)
        if not self.spark.catalog.databaseExists(self.database(table)):
            return
        if self.spark.catalog.tableExists(name):
            return
        part = self.partition(table)
        partitioned = f"PARTITIONED BY (`{part}`)" if part else ""
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {name} ({_ddl(self.schema(table))}) USING parquet "
            f"{partitioned} LOCATION '{self.path(table)}'"
        )
        self._refresh(table)

    def _refresh(self, table: str) -> None:
        name = self.qualified(table)
        if self.partition(table):
            self.spark.catalog.recoverPartitions(name)
        self.spark.catalog.refreshTable(name)

    def use_layer(self, layer: str) -> None:
        """Make ``layer``'s database the default for unqualified SQL table names."""
        self.spark.catalog.setCurrentDatabase(self.processed_db if layer == PROCESSED else self.presentation_db)

    def registered_counts(self) -> DataFrame:
        """One row per registered table: layer, table_name and the SQL row count."""
        parts = []
        for table in ALL_TABLES:
            name = self.qualified(table)
            if self.spark.catalog.databaseExists(self.database(table)) and self.spark.catalog.tableExists(name):
                parts.append(self.spark.table(name).agg(F.count(F.lit(1)).alias("row_count"))
                             .select(F.lit(self.layer(table)).alias("layer"),
                                     F.lit(table).alias("table_name"), "row_count"))
        if not parts:
            return self.spark.createDataFrame([], "layer string, table_name string, row_count bigint")
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out

    def table_summary(self) -> DataFrame:
        """One row per stored table: row_count and the greatest file_date it holds."""
        parts = []
        for table in ALL_TABLES:
            if not self.exists(table):
                continue
            df = self.read(table)
            last = F.max("file_date") if "file_date" in df.columns else F.lit(None).cast("string")
            parts.append(df.agg(F.count(F.lit(1)).alias("row_count"), last.alias("last_file_date"))
                         .select(F.lit(table).alias("table_name"), "row_count", "last_file_date"))
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out
