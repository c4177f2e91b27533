"""Each job with reference SQL gives the same rows as DuckDB running that SQL."""

import pytest

from plumbline.plans import sql
from plumbline.plans.catalog import JOBS
from tests.compare import assert_same_rows
from tests.conftest import data_dir


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sql.names())
def test_job_matches_reference_sql(spark, name, scale):
    root = data_dir(scale)
    assert_same_rows(JOBS[name](spark, root), root, sql.load(name))
