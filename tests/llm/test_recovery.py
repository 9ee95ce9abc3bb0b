"""Tests that corpus jobs return the same results when shuffle files are lost mid-run."""

import pytest

from reelrank.llm import jobs
from tests.helpers import assert_same_rows


@pytest.mark.parametrize(
    "job",
    [
        jobs.near_duplicates,
        jobs.deduplicated_lines,
        jobs.source_mix,
        jobs.packed_pieces,
    ],
    ids=lambda job: job.__name__,
)
def test_lost_shuffle_output_is_recomputed(spark, lose_executors, sample_root, job):
    data_dir = str(sample_root / "sf0.001")
    expected = job(spark, data_dir).toArrow()
    lose_executors()
    assert_same_rows(job(spark, data_dir), expected)
