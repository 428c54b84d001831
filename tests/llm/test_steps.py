import time

from tallywright.llm.steps import (
    Throttle,
    release_finished_steps,
    checkpoint_to_parquet,
)


def test_throttle_limits_slow_task_to_time_share():
    now, start_times = 0, []

    def slow_task():
        nonlocal now
        start_times.append(now)
        now += 2

    throttle = Throttle(time_share=0.1, clock=lambda: now)
    while now < 70:
        throttle.run_if_due(slow_task)
        now += 1
    assert start_times == [0, 20, 40, 60]


def test_finished_step_is_garbage_collected_and_checkpoint_stays_readable(spark):
    step_df = spark.range(100).groupBy("id").count()
    jdf_ref = spark._jvm.java.lang.ref.WeakReference(step_df._jdf)
    checkpointed_df = checkpoint_to_parquet(step_df)
    del step_df
    # Py4J releases JVM references from a background thread, so poll until the object is collected.
    deadline = time.monotonic() + 30
    while not jdf_ref.refersTo(None) and time.monotonic() < deadline:
        release_finished_steps(spark)
    assert jdf_ref.refersTo(None)
    assert checkpointed_df.count() == 100
