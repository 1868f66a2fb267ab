import threading
from functools import partial

import pytest

from freightloom.session import run_concurrently, setting


def test_concurrent_actions_inherit_isolated_copies_of_local_properties(spark):
    sc = spark.sparkContext
    barrier = threading.Barrier(2, timeout=60)

    def action(name):
        sc.setLocalProperty("test.own", name)
        barrier.wait()
        return sc.getLocalProperty("test.inherited"), sc.getLocalProperty("test.own")

    sc.setLocalProperty("test.inherited", "yes")
    assert run_concurrently(spark, [partial(action, "a"), partial(action, "b")]) == [
        ("yes", "a"),
        ("yes", "b"),
    ]


def test_exception_propagates_after_other_actions_complete(spark):
    counts = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, [lambda: 1 / 0, lambda: counts.append(spark.range(5).count())]
        )
    assert counts == [5]


def test_setting_restores_spark_conf_on_exit(spark):
    original_conf = spark.conf.getAll
    with setting(spark, "spark.sql.shuffle.partitions", "3"), setting(
        spark, "spark.sql.cbo.enabled", "true"
    ):
        assert spark.conf.get("spark.sql.shuffle.partitions") == "3"
    assert spark.conf.getAll == original_conf
