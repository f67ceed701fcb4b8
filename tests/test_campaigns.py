"""Stalled timing campaigns: late lines, a restart, and the whole log against SQL."""

import datetime
import os

import pytest
from oracle_compare import compare, duck, same_rows

from loomstat.plans.runtimes_sql import STALLED_CAMPAIGNS
from loomstat.session import fresh_folder
from loomstat.streaming.campaigns import follow_campaigns, stalled_campaigns


def test_each_stall_is_reported_once_across_restarts(spark):
    at = lambda minutes: datetime.datetime(2026, 1, 1) + datetime.timedelta(minutes=minutes)
    path, out, progress = (fresh_folder(spark, name) for name in ("log", "campaigns", "progress"))

    def land(*runs):
        lines = [(run, campaign, start, shard, seconds, 0) for run, campaign, start, shard, seconds in runs]
        frame = spark.createDataFrame(lines, "run_id long, campaign_id long, started_at timestamp, shard_index int, wall_seconds double, exit_code int")
        frame.coalesce(1).write.mode("append").parquet(path)
        found = follow_campaigns(spark, path, out, progress, files_at_once=1)
        return sorted((row.campaign_id, row.stalled_after, row.run_id) for row in found.collect())

    # exactly half an hour apart is no stall; a last prefix without a time is no success
    first = land((1, 1, at(0), 0, 5.0), (2, 1, at(30), 1, 5.0), (2, 1, at(30), 1, 5.0), (3, 1, at(61), 2, 5.0), (4, 1, at(61), 3, 5.0), (5, 2, at(0), 10, float("nan")), (6, 3, at(0), 10, 5.0))
    assert first == [(1, at(30), 2), (1, at(61), 4), (2, at(0), 5)]
    # a late line fills the gap, and a success after a stall leaves that stall
    assert land((7, 1, at(45), 2, 5.0), (8, 2, at(200), 10, 5.0), (9, 2, at(300), 4, 5.0)) == [(1, at(61), 4), (2, at(0), 5)]


@pytest.mark.parametrize("name", ("sf0.01", "odd"))
def test_stalls_of_the_whole_log(spark, data_root, name):
    folder = os.path.join(data_root, name)
    if not os.path.isdir(folder):
        pytest.skip(f"no {name} tables")
    got, want = compare(stalled_campaigns(spark, folder), duck(folder), STALLED_CAMPAIGNS)
    assert got and same_rows(got, want)
