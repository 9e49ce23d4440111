"""Streaming jobs fed file by file, stopped and restarted midway; the final
tables must equal a batch computation over the whole feed."""

import datetime as dt
import os
import shutil
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shelfwise.functions import utc_date, utc_hour
from shelfwise.streaming.eventlog import EventLog

T0 = dt.datetime(2024, 3, 1, 10, 15)
SCHEMA = "event_id long, user_id string, isbn string, book_rating string, op string, event_time timestamp, received_at timestamp, source string"


def _events():
    h = dt.timedelta(hours=1)
    m = dt.timedelta(minutes=1)
    return [
        (1, "u1", "b1", "5", "rate", T0, T0 + m, "web"),
        (2, "u1", "b1", " 7 ", "rate", T0 + h, T0 + h + m, "app"),
        (2, "u1", "b1", " 7 ", "rate", T0 + h, T0 + h + m, "app"),  # redelivered copy
        (3, "u2", "b1", "N/A", "rate", T0 + h, T0 + h, "web"),
        (4, "u2", "b2", None, "unrate", T0 + 2 * h, T0 + 2 * h, "web"),
        (5, None, "b2", "3", "rate", T0 + 2 * h, T0 + 2 * h, "import"),
        (6, "u3", "b3", "8.0", "rate", T0 + 3 * h, T0 + 3 * h - m, "web"),
        (7, "u3", "b3", None, "unrate", T0 + 3 * h, T0 + 3 * h, "web"),  # same time, greater id governs
        (8, "u1", "b2", "10", "rate", T0 + 30 * h, T0 + 30 * h, "app"),
        (9, "u4", "b1", "2", "rate", T0 + 4 * h, T0 + 60 * h, "web"),  # too late for the hourly count
        (1, "u1", "b1", "5", "rate", T0, T0 + m, "web"),  # copy arriving long after
        (10, "u1", "b1", "9", "rate", T0 - 5 * h, T0 + 70 * h, "web"),  # late but older: does not govern
    ]


def _write_in_parts(spark, rows, folder, parts):
    size = -(-len(rows) // parts)
    for n in range(parts):
        chunk = rows[n * size : (n + 1) * size]
        spark.createDataFrame(chunk, SCHEMA).coalesce(1).write.parquet(f"{folder}/part-{n:02d}")
        for f in Path(f"{folder}/part-{n:02d}").glob("*.parquet"):
            shutil.copy(f, f"{folder}/feed-{n:02d}.parquet")


def _run_twice(spark, scratch, job):
    """Deliver the first half of the files, run, deliver the rest, run again."""
    rows = _events()
    staging, source = scratch + "/staging", scratch + "/source"
    _write_in_parts(spark, rows, staging, 4)

    os.makedirs(source)
    files = sorted(p for p in os.listdir(staging) if p.endswith(".parquet"))
    for f in files[:2]:
        shutil.copy(f"{staging}/{f}", f"{source}/{f}")
    job(source, scratch + "/out")
    for f in files[2:]:
        shutil.copy(f"{staging}/{f}", f"{source}/{f}")
    return job(source, scratch + "/out")


def test_utc_days_and_hours_in_any_time_zone(spark):
    times = spark.createDataFrame([(1709249400,), (1709337599,)], "s long").select(F.timestamp_seconds("s").alias("t"))  # 2024-02-29 23:30 and 2024-03-01 23:59:59
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    try:
        found = times.select(utc_date("t").cast("string"), F.unix_seconds(utc_hour("t"))).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert [tuple(r) for r in found] == [("2024-02-29", 1709247600), ("2024-03-01", 1709334000)]


def test_a_batch_cut_short_is_completed_when_it_comes_again(spark, scratch):
    log = EventLog(f"{scratch}/log", StructType.fromDDL(SCHEMA), by="source")
    rows = spark.createDataFrame(_events(), SCHEMA)
    log.add(rows.where("event_id < 6"))  # what a failed attempt left
    for _ in range(2):
        log.add(rows)
        assert sorted(r.event_id for r in log.read(spark).collect()) == list(range(1, 11))
    assert log.read(spark).where("source = 'app'").count() == 2
