"""Every job with reference SQL returns exactly what the SQL states, on the small tables
and on the copy with NULLs, repeated rows and repeated keys."""

import pytest

from fleetflow.plans import find_job
from fleetflow.plans.reference_sql import jobs_with_reference_sql, reference_sql

from compare import assert_same_rows

DATASETS = ["odd", "sf0.001"]


@pytest.mark.parametrize("dataset", DATASETS)
@pytest.mark.parametrize("job", jobs_with_reference_sql())
def test_job_matches_reference_sql(spark, root, job, dataset):
    data_dir = f"{root}/{dataset}"
    result = find_job(job)(spark, data_dir)
    assert_same_rows(result, reference_sql(job), data_dir)
