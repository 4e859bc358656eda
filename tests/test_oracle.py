"""Every query that has reference SQL returns exactly the rows of that SQL."""

from __future__ import annotations

import os

import pytest

from eventide.plans.reference_sql import reference_sql, reference_sql_names
from oracle import assert_same
from queries import query_function


@pytest.mark.parametrize("name", reference_sql_names())
@pytest.mark.parametrize("dataset", ["sf0.001", "odd"])
def test_matches_reference_sql(spark, name, dataset):
    base = f"{os.environ['TEST_DATA_DIR']}/{dataset}"
    df = query_function(name)(spark, base)
    assert_same(df, base, reference_sql(name))
