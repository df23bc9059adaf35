"""Every query with reference SQL returns exactly the rows DuckDB computes over the same tables."""

from __future__ import annotations

import os

import pytest

from contrail.plans import jobs, reference_sql
from tests.compare import diff, duck, rows_of_duck, rows_of_spark

NAMES = sorted(reference_sql.all_statements())


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def source(request, root):
    return os.path.join(root, request.param)


@pytest.mark.parametrize("name", NAMES)
def test_matches_reference(spark, source, name):
    df = getattr(jobs, name)(spark, source)
    cols = df.columns
    got = rows_of_spark(df, cols)
    want = rows_of_duck(duck(source), reference_sql.statement(name), cols)
    only_spark, only_duck = diff(got, want)
    assert not only_spark and not only_duck, (only_spark, only_duck)
