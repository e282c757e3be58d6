"""The shared work folder comes from the session's checkpoint setting."""

from __future__ import annotations

from marquee.session import fresh_folder, work_root


def test_work_root_is_the_configured_checkpoint_folder(spark):
    configured = spark.sparkContext.getConf().get("spark.checkpoint.dir")
    assert work_root(spark) == configured.rstrip("/")
    assert spark.sparkContext.getCheckpointDir() is not None


def test_each_run_gets_a_new_folder(spark):
    a, b = fresh_folder(spark, "job"), fresh_folder(spark, "job")
    assert a != b and a.startswith(work_root(spark) + "/job/")
