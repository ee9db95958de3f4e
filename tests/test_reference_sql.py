"""Each job against its reference SQL, row for row, on the small and the odd tables."""

from __future__ import annotations

import pytest

from barkeep import jobs
from barkeep.reference_sql import ALL
from tests.compare import assert_same
from tests.conftest import data_dir


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(ALL))
def test_job_matches_reference_sql(spark, name, folder):
    path = data_dir(folder)
    df = getattr(jobs, name)(spark, path)
    assert_same(df, ALL[name], path)
