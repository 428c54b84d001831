"""Run every job on typical, edge-case, minimal and empty inputs and compare with any reference SQL."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tallywright.catalog import JOBS
from tests.support import (
    LARGE_INPUT_CONF,
    assert_matches_sql,
    settings,
    get_reference_sql,
)

FEW_PARTITIONS_CONF = {"spark.sql.shuffle.partitions": "3"}
CASES = {
    "ordinary": ("small_dir", {}),
    "awkward": ("awkward_dir", {}),
    "awkward_as_if_large": ("awkward_dir", LARGE_INPUT_CONF | FEW_PARTITIONS_CONF),
    "bare": ("bare_dir", FEW_PARTITIONS_CONF),
    "empty": ("empty_dir", FEW_PARTITIONS_CONF),
}


@pytest.fixture(scope="module", params=CASES)
def checks(request, spark):
    """Run the selected jobs concurrently, since they spend most of their time waiting on small inputs."""
    data_dir_fixture, spark_conf = CASES[request.param]
    data_dir = request.getfixturevalue(data_dir_fixture)
    selected_jobs = [
        item.callspec.params["job"]
        for item in request.session.items
        if item.module is request.module
        and item.callspec.params["checks"] == request.param
    ]

    def check_job(job):
        result_df = JOBS[job](spark, data_dir)
        if get_reference_sql(job):
            assert_matches_sql(result_df, data_dir, get_reference_sql(job))
        else:
            result_df.collect()

    with settings(spark, spark_conf), ThreadPoolExecutor(6) as pool:
        yield {job: pool.submit(check_job, job) for job in selected_jobs}
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("job", JOBS)
def test_job(checks, job):
    checks[job].result()
