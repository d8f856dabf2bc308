"""The command-line job list and the shared work folder."""

from __future__ import annotations

from forkcast.__main__ import available
from forkcast.sources.workspace import fresh_dir, shared_dir


def test_every_job_is_runnable_by_name():
    jobs = available()
    for name in ("clean_rating_log", "rating_profile", "serve_requests", "stream_rating_profile", "tune_rating_model"):
        assert name in jobs
    assert "log_model" not in jobs and not any(n.startswith("_") for n in jobs)


def test_work_folders_are_fresh_and_under_the_shared_directory(spark):
    root = shared_dir(spark)
    first, second = fresh_dir(spark, "log"), fresh_dir(spark, "log")
    assert first != second
    assert first.startswith(root + "/") and second.startswith(root + "/")
