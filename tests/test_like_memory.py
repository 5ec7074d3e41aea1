"""How much of a like log one task has to hold. All rows are made up."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from cadenza.operators import likes as L

FIRST = datetime(2024, 3, 1, tzinfo=timezone.utc)


def small_log(spark, splits):
    rows = [(k, k % 5, FIRST + timedelta(minutes=k), FIRST) for k in range(40)]
    events = spark.createDataFrame(rows, "event_id long, track_id long, created_at timestamp, received_at timestamp")
    return events.repartition(splits), spark.createDataFrame([(1,), (2,)], "id long")


def plan_of(df):
    return df._jdf.queryExecution().optimizedPlan().toString()


def test_only_rejected_likes_are_deduplicated(spark):
    plan = plan_of(L.like_rejects(*small_log(spark, 2)))
    assert plan.count("Aggregate [event_id") == 1 and plan.index("Aggregate [event_id") < plan.index("Union")


def test_a_replay_takes_more_tasks_for_a_larger_log(spark):
    for splits in (2, 5):
        events, track = small_log(spark, splits)
        replay = L.replay_counts(events, track, FIRST, FIRST + timedelta(hours=2), 15, 60)
        assert "RepartitionByExpression [_k" in plan_of(replay) and f", {splits * L.TASKS_PER_SPLIT}" in plan_of(replay)
