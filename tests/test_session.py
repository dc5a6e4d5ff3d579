"""The shared folder is read from the session settings."""

from __future__ import annotations

from panelcast.session import new_run_dir, shared_dir


def test_shared_dir_comes_from_the_session(spark):
    folder = shared_dir(spark)
    assert folder and spark.sparkContext.getCheckpointDir()
    run = new_run_dir(spark, "probe")
    assert run.startswith(folder) and run != new_run_dir(spark, "probe")
