"""Tests that job results are unchanged when simulated executor losses repeatedly discard shuffle output."""

import threading
from contextlib import contextmanager

import pytest

from classreel.jobs import JOBS
from tests.support import assert_same_rows

NUM_EXECUTOR_LOSSES = 20
SECONDS_BETWEEN_LOSSES = 0.2


@contextmanager
def losing_shuffle_output(spark):
    """Repeatedly unregister all completed map outputs, forcing the scheduler to recompute their stages."""
    tracker = spark._jsc.sc().env().mapOutputTracker()
    stop_event = threading.Event()
    executor_id = spark._jsc.sc().env().executorId()

    def remove_map_outputs():
        for _ in range(NUM_EXECUTOR_LOSSES):
            if not stop_event.wait(SECONDS_BETWEEN_LOSSES):
                tracker.removeOutputsOnExecutor(executor_id)

    fault_injector = threading.Thread(target=remove_map_outputs)
    fault_injector.start()
    try:
        yield
    finally:
        stop_event.set()
        fault_injector.join()


@pytest.mark.parametrize(
    "name",
    [
        "submit_ratings",
        "catalog_from_csv",
        "related_pagerank",
        "stream_assign_if_absent",
    ],
)
def test_job_recovers_from_lost_shuffle_output(
    spark, awkward_dir, large_table_plans, name
):
    expected = JOBS[name](spark, awkward_dir).toArrow()
    with losing_shuffle_output(spark):
        assert_same_rows(JOBS[name](spark, awkward_dir), expected)
