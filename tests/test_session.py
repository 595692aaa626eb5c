"""Workspaces and spreading of small inputs."""

from __future__ import annotations

from buyerlens.session import INPUT_PARTITIONS, new_workspace, shared_dir, spread, stored
from buyerlens.sources import tables

from .conftest import bag


def test_workspaces_live_under_the_shared_folder(spark):
    a, b = new_workspace(spark, "test-a"), new_workspace(spark, "test-b")
    assert a.root.startswith(shared_dir(spark)) and b.root.startswith(shared_dir(spark))
    assert a.root != b.root and a.database != b.database
    assert spark.catalog.databaseExists(a.database)


def test_spread_deals_rows_to_the_partitions_asked_for(spark, small):
    r = tables.reviews(spark, small)
    assert spread(r) is r
    assert spread(r, 6).rdd.getNumPartitions() == 6
    assert bag(spread(r, 6).collect()) == bag(r.collect())
    spark.conf.set(INPUT_PARTITIONS, "5")
    try:
        assert spread(r).rdd.getNumPartitions() == 5
    finally:
        spark.conf.unset(INPUT_PARTITIONS)


def test_stored_tables_keep_their_rows(spark, odd):
    p = tables.purchases(spark, odd)
    assert bag(stored(p, "test-stored").collect()) == bag(p.collect())
