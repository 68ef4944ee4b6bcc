"""Jobs against the oracle SQL that states their result, run in DuckDB."""

import math
import os

import duckdb
import pytest

from walletscore.plans import jobs
from walletscore.plans.oracles import ORACLES

TABLES = ["dump_files", "tx_records", "weight_sets", "stored_knots"]


def same(a, b):
    if isinstance(a, list) and isinstance(b, list):
        return len(a) == len(b) and all(same(x, y) for x, y in zip(a, b))
    if isinstance(a, float) and isinstance(b, float):
        return (math.isnan(a) and math.isnan(b)) or a == pytest.approx(b, rel=1e-9, abs=1e-12)
    return a == b


@pytest.mark.parametrize("name", sorted(ORACLES))
@pytest.mark.parametrize("scale", ["odd"])
def test_job_matches_sql(spark, data_root, name, scale):
    folder = os.path.join(data_root, scale)
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(folder, t + '.parquet')}')")
    want_rel = con.sql(ORACLES[name])
    cols = want_rel.columns
    want = sorted(want_rel.fetchall(), key=repr)
    got = sorted((tuple(r[c] for c in cols) for r in getattr(jobs, name)(spark, folder).collect()), key=repr)
    assert len(got) == len(want)
    for g, w in zip(got, want):
        assert all(same(x, y) for x, y in zip(g, w)), (g, w)
