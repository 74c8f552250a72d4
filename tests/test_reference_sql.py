"""Every query with reference SQL returns exactly what the SQL computes, on the
small archive and on the archive with NULLs, repeated rows and repeated keys."""

import pytest

from paddock import jobs
from paddock.plans.oracles import oracle_queries

from helpers import assert_same_rows, duck

ORACLES = oracle_queries()
# Jobs that build their own lakes several times are covered on one archive only.
HEAVY = {"run_batch", "rerun_after_failure", "load_all_deliveries"}


@pytest.mark.parametrize("archive", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(ORACLES))
def test_matches_reference_sql(spark, data_dir, archive, name):
    if name in HEAVY and archive != "sf0.001":
        pytest.skip("covered on sf0.001")
    path = f"{data_dir}/{archive}"
    df = getattr(jobs, name)(spark, path).drop("ingestion_date")
    cols, expected = duck(path, ORACLES[name])
    assert df.columns == cols
    assert_same_rows(df.collect(), expected)
