"""Check that every deterministic job returns the same rows as its reference SQL."""

from concurrent.futures import ThreadPoolExecutor
from contextlib import nullcontext

import pytest

from reelrank.sources.scratch import scratch_scope
from tests.helpers import assert_same_rows, run_sql, shrunken_limits
from tests.statements import STATEMENTS

CASES = {
    "sample": "sample_dir",
    "awkward": "awkward_dir",
    "empty": "empty_dir",
    "outgrown": "awkward_dir",
}


@pytest.fixture(scope="module", params=CASES)
def comparisons(request, session):
    """Run the selected comparisons for one case concurrently, since a small job leaves most cores idle."""
    data_dir = request.getfixturevalue(CASES[request.param])
    selected_params = (
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    )
    jobs = [
        params["job"]
        for params in selected_params
        if params["comparisons"] == request.param
    ]

    def assert_matches_sql(job) -> None:
        with scratch_scope(session):
            assert_same_rows(job(session, data_dir), run_sql(data_dir, STATEMENTS[job]))

    with (
        shrunken_limits(session) if request.param == "outgrown" else nullcontext()
    ), ThreadPoolExecutor(6) as pool:
        yield {job: pool.submit(assert_matches_sql, job) for job in jobs}
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("job", STATEMENTS, ids=lambda job: job.__name__)
def test_job_matches_sql(comparisons, job):
    comparisons[job].result()
