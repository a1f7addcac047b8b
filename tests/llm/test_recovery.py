"""Check that results are unchanged after shuffle file loss, such as from an executor failure."""

from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from threading import Event

import pytest

import corpus_pipeline
from gridtally.llm import queries
from tests.comparing import collect_sorted_rows


@contextmanager
def simulate_shuffle_file_loss(spark):
    """Report the only host as lost once per job, then assert that a stage was retried."""
    sc = spark.sparkContext
    stop_event = Event()
    affected_job_ids = set()
    tracker = sc.statusTracker()
    scheduler = sc._jsc.sc().dagScheduler()
    host = sc._jsc.sc().env().blockManager().blockManagerId().host()

    def inject_worker_loss():
        while not stop_event.wait(0.005):
            if new_job_ids := set(tracker.getActiveJobsIds()) - affected_job_ids:
                affected_job_ids.update(new_job_ids)
                scheduler.workerRemoved("worker", host, "lost for the test")

    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(inject_worker_loss)
        try:
            yield
        finally:
            stop_event.set()
        future.result()

    jobs = filter(None, map(tracker.getJobInfo, affected_job_ids))
    stages = (
        tracker.getStageInfo(stage_id) for job in jobs for stage_id in job.stageIds
    )
    assert any(stage and stage.currentAttemptId > 0 for stage in stages)


@pytest.mark.parametrize(
    "query",
    [
        corpus_pipeline.run,
        queries.find_exact_duplicate_groups,
        queries.report_repeated_line_removal,
    ],
)
def test_results_are_unchanged_after_shuffle_file_loss(spark, sample_tables, query):
    expected = collect_sorted_rows(query(spark, sample_tables))
    with simulate_shuffle_file_loss(spark):
        assert collect_sorted_rows(query(spark, sample_tables)) == expected
