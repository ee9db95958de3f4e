"""Session settings."""

from __future__ import annotations

from barkeep.session import SMALL_TASKS, configure


def test_sizes_set_by_the_session_are_kept(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "5m")
    configure(session)
    assert [session.conf.get(name) for name in SMALL_TASKS] == ["5m", "2"]
