"""What replays and landing cost as the topic grows: state partitions, rows written, rows per task."""

from __future__ import annotations

import datetime as dt
import glob
import os

import pytest

from ordertide.sources import topic as source

T0 = dt.datetime(2026, 3, 2)


def test_a_larger_file_is_read_by_more_tasks(spark, scratch, monkeypatch):
    path = f"{scratch}/order_messages.parquet"
    with open(path, "wb") as f:
        f.truncate(1000)
    monkeypatch.setattr(source, "TASK_BYTES", 30)
    assert source.TopicSource.table(path, single_file_tasks=8).min_tasks == 34
    monkeypatch.setattr(source, "TASK_BYTES", 1000)
    assert source.TopicSource.table(path, single_file_tasks=8).min_tasks == 8
