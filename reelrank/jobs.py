"""Registry of all jobs, keyed by name."""

from reelrank.plans import (
    discovering,
    evaluating,
    loading,
    predicting,
    preparing,
    recommending,
    summaries,
    training,
)
from reelrank.streaming import ingestion, monitoring, retraining, serving

GROUPS = {
    "Loading": loading.JOBS,
    "Preparing": preparing.JOBS,
    "Summaries": summaries.JOBS,
    "Training": training.JOBS,
    "Predicting": predicting.JOBS,
    "Recommending": recommending.JOBS,
    "Evaluating": evaluating.JOBS,
    "Discovering": discovering.JOBS,
    "Streaming": ingestion.JOBS + monitoring.JOBS + serving.JOBS + retraining.JOBS,
}

JOBS = {job.__name__: job for jobs in GROUPS.values() for job in jobs}
