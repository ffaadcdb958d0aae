"""Written tables go under the session's shared checkpoint folder."""

from __future__ import annotations

from railpulse.session import run_dir, shared_dir


def test_run_folders_live_under_the_configured_checkpoint_folder(spark):
    base = shared_dir(spark)
    assert base == spark.sparkContext.getCheckpointDir()
    first, second = run_dir(spark, "job"), run_dir(spark, "job")
    assert first.startswith(base.rstrip("/") + "/railpulse/job/") and first != second
