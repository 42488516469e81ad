"""Runtime settings and concurrent steps respect the caller's Spark session configuration."""

from __future__ import annotations

from functools import partial

import pytest

from stockturn.session import (
    BROADCAST_THRESHOLD_KEY,
    RUNTIME_SETTINGS,
    is_broadcastable,
    run_concurrently,
    small_broadcasts,
    apply_runtime_defaults,
)


def test_runtime_defaults_apply_only_to_unset_keys(spark):
    session = spark.newSession()
    overridden_key = "spark.sql.adaptive.skewJoin.skewedPartitionFactor"
    session.conf.set(overridden_key, "9")

    apply_runtime_defaults(session)

    actual_conf = {key: session.conf.get(key) for key in RUNTIME_SETTINGS}
    assert actual_conf == RUNTIME_SETTINGS | {overridden_key: "9"}


def test_concurrent_steps_inherit_scheduler_pool(spark):
    context = spark.sparkContext
    get_pool = partial(context.getLocalProperty, "spark.scheduler.pool")
    context.setLocalProperty("spark.scheduler.pool", "nightly")
    try:
        assert run_concurrently(spark, get_pool, get_pool) == ["nightly", "nightly"]
    finally:
        context.setLocalProperty("spark.scheduler.pool", None)


@pytest.mark.parametrize(
    "own, lowered", [(None, "1048576"), ("64m", "1048576"), ("-1", "-1")]
)
def test_broadcast_threshold_is_never_increased_and_is_restored_on_error(
    spark, own, lowered
):
    session = spark.newSession()
    if own:
        session.conf.set(BROADCAST_THRESHOLD_KEY, own)
    with pytest.raises(LookupError), small_broadcasts(session):
        with small_broadcasts(session):
            assert is_broadcastable(session.range(500_000)) == (own != "-1")
        assert session.conf.get(BROADCAST_THRESHOLD_KEY) == lowered
        raise LookupError
    assert session.conf.get(BROADCAST_THRESHOLD_KEY, None) == own
