"""Ingestion: one delivery of one feed into its processed table.

Dimension feeds replace their snapshot table whole. Fact feeds replace only the
``race_id`` partitions present in the delivery, so a race delivered again (a
correction) replaces its earlier rows and every other race keeps its rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paddock.functions.columns import with_audit
from paddock.plans.lake import Lake
from paddock.sources.feeds import FEEDS, Feed

DEFAULT_DATA_SOURCE = " "


def conform_delivery(raw: DataFrame, feed: Feed, file_date: str, data_source: str = DEFAULT_DATA_SOURCE,
                     loaded_at: Column | None = None) -> DataFrame:
    """Raw rows of one delivery as processed rows: renamed, typed and audited."""
    return with_audit(raw.select(*feed.project()), data_source, file_date, loaded_at)


def processed_rows(rows: DataFrame, feed: Feed, data_source: str) -> DataFrame:
    """Raw rows (any mix of deliveries) as processed rows, each keeping its own delivery date."""
    return rows.select(*feed.project(), "file_date").withColumns({
        "data_source": F.lit(data_source),
        "ingestion_date": F.current_timestamp(),
    })


def ingest_feed(lake: Lake, source, feed_name: str, file_date: str, data_source: str = DEFAULT_DATA_SOURCE,
                loaded_at: Column | None = None) -> list | None:
    """Load delivery ``file_date`` of ``feed_name`` from ``source`` (a raw layout
    from :mod:`paddock.sources.raw`) into the lake and register the table. Returns the
    races that a fact feed brought."""
    feed = FEEDS[feed_name]
    rows = conform_delivery(source.read(feed, file_date), feed, file_date, data_source, loaded_at)
    races = None
    if feed.is_fact:
        races = lake.replace_partitions(rows, feed.name)
    else:
        lake.write_snapshot(rows, feed.name)
    lake.register(feed.name)
    return races
