"""Every job that has reference SQL returns the same rows as DuckDB running it."""

import pytest

import compare
from orderlens.plans import jobs, reference_sql

DATASETS = ("sf0.001", "odd")


@pytest.fixture(scope="module", params=DATASETS)
def dataset(request, data_dir):
    path = data_dir / request.param
    if not path.exists():
        pytest.skip(f"no {request.param} tables under TEST_DATA_DIR")
    return str(path)


@pytest.mark.parametrize("name", reference_sql.names())
def test_job_matches_reference_sql(spark, dataset, name):
    con = compare.duck(dataset)
    df = getattr(jobs, f"{name}_job")(spark, dataset)
    assert compare.differences(df, con, reference_sql.statement(name)) == []
