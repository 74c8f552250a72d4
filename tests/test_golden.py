"""The incremental pipeline on a made-up archive whose standings are known."""

import uuid
from paddock.plans.lake import Lake
from paddock.sources.raw import ArchiveTables

from golden import (
                    write_archive)


def _lake(spark, root):
    tag = uuid.uuid4().hex[:8]
    return Lake(spark, f"{root}/processed", f"{root}/presentation", f"p_{tag}", f"q_{tag}")


def test_quarantine_keeps_unplaceable_rows_out(spark, scratch):
    from paddock.plans.quality import ingest_results_with_quarantine

    source = ArchiveTables(spark, write_archive(spark, f"{scratch}/raw"))
    lake = _lake(spark, f"{scratch}/lake")
    lake.create_layers()
    ingest_results_with_quarantine(lake, source, "2021-03-21", f"{scratch}/quarantine")
    bad = spark.read.parquet(f"{scratch}/quarantine").collect()
    assert {(r.raceId, r.driverId, r.reason) for r in bad} == {(2, 99, "no_driver")}
    assert lake.read("results").count() == 9
