"""Session helpers: the shared work folder and size-checked broadcasts."""

from __future__ import annotations

from schoolgrid import session


def test_run_folders_live_under_the_checkpoint_folder(spark):
    root = session.checkpoint_root(spark)
    assert root == spark.sparkContext.getCheckpointDir().rstrip("/")
    a, b = session.run_folder(spark, "job"), session.run_folder(spark, "job")
    assert a != b and a.startswith(root) and b.startswith(root)


def test_broadcast_only_below_the_limit(spark):
    small = spark.range(5)
    big = spark.range(50)
    hinted = session.bounded_broadcast(small, max_rows=10)
    plain = session.bounded_broadcast(big, max_rows=10)
    assert "broadcast" in hinted._jdf.queryExecution().logical().toString().lower()
    assert "broadcast" not in plain._jdf.queryExecution().logical().toString().lower()
    joined = big.join(hinted, "id")
    assert "BroadcastHashJoin" in joined._jdf.queryExecution().executedPlan().toString()


def test_materialize_keeps_rows(spark):
    df = spark.range(100).withColumnRenamed("id", "n")
    m = session.materialize(df)
    assert sorted(r.n for r in m.collect()) == list(range(100))
