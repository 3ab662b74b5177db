"""Every query with reference SQL returns the same rows as DuckDB on the same inputs.

Inputs are the ``sf0.01`` tables and the ``odd`` tables (nulls, repeated rows, repeated
keys, dirty lookup rows).
"""

from __future__ import annotations

import pytest

from tests.compare import assert_same_rows, duckdb_rows
from tripmart.plans import check_jobs, forecast_jobs, incremental_jobs, profile_jobs, report_jobs, stream_jobs
from tripmart.plans import warehouse_jobs
from tripmart.plans.sql import available, reference_sql

MODULES = [warehouse_jobs, incremental_jobs, profile_jobs, report_jobs, check_jobs, forecast_jobs, stream_jobs]

# Results whose columns drop trip ids, which are assigned in no defined order.
IGNORED_COLUMNS = {"fact_trip": ["trip_id"]}


def job(name: str):
    for module in MODULES:
        fn = getattr(module, name, None)
        if fn is not None:
            return fn
    raise LookupError(name)


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", available())
def test_matches_reference_sql(spark, name, dataset):
    import os

    from tests.conftest import data_root

    data_dir = os.path.join(data_root(), dataset)
    df = job(name)(spark, data_dir)
    ref_cols, ref_rows = duckdb_rows(reference_sql(name), data_dir)
    assert df.columns == ref_cols
    assert_same_rows([tuple(r) for r in df.collect()], ref_rows, ref_cols)
