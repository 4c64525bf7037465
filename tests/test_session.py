"""Session helpers resolve storage from the session's settings, never from fixed paths."""

from __future__ import annotations

from cohortmine import session as S


def test_checkpoint_dir_comes_from_the_session(spark, scratch):
    # Spark adds a per-application folder below the configured one.
    assert f"{scratch}/checkpoints/" in S.checkpoint_dir(spark)


def test_output_folders(spark, scratch):
    assert S.output_root(spark) == f"{scratch}/output"
    assert S.job_dir(spark, "some_job") == f"{scratch}/output/some_job"
    assert S.job_dir(spark, "some_job", "/elsewhere/") == "/elsewhere"


def test_scratch_folders_are_fresh_and_below_the_checkpoint_folder(spark):
    a, b = S.scratch_dir(spark, "x"), S.scratch_dir(spark, "x")
    assert a != b and a.startswith(S.checkpoint_dir(spark).rstrip("/"))


def test_materialize_keeps_rows(spark):
    df = spark.range(10)
    assert sorted(r.id for r in S.materialize(df).collect()) == list(range(10))
