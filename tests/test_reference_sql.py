"""Every job that has reference SQL is compared with it on DuckDB.

The odd folder holds NULLs, repeated rows and repeated keys; sf0.001 is a
plain small scale.
"""

from __future__ import annotations

import pytest

from folders import data_folder
from compare import assert_same, duck
from marquee import jobs
from marquee.plans import sql


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sql.names())
def test_job_matches_reference_sql(spark, name, folder):
    path = data_folder(folder)
    df = getattr(jobs, name)(spark, path)
    assert_same(df, duck(path), sql.load(name))
