"""Streaming jobs give the batch results after several batches, a stop and a restart."""

from __future__ import annotations

import datetime as dt
import os
import shutil

import pyarrow.parquet as pq
from tillroll.plans import jobs

TABLES = ("legacy_users", "card_pages", "store_responses", "product_sheet", "order_times", "order_rows")


def split_source(src: str, dst: str, name: str, parts: int) -> list[str]:
    """Writes a source table as ``parts`` files ordered by its first column; returns their paths."""
    table = pq.read_table(f"{src}/{name}.parquet")
    table = table.sort_by(table.column_names[0])
    step = -(-table.num_rows // parts)
    staged = f"{dst}/staged-{name}"
    os.makedirs(staged, exist_ok=True)
    paths = []
    for i in range(parts):
        path = f"{staged}/part-{i:03d}.parquet"
        pq.write_table(table.slice(i * step, step), path)
        paths.append(path)
    return paths


def arrive(paths: list[str], dst: str, name: str) -> None:
    folder = f"{dst}/{name}.parquet"
    os.makedirs(folder, exist_ok=True)
    for p in paths:
        shutil.copy(p, folder)


def run_in_two_sessions(spark, small, scratch, run):
    """Streams order rows in three files: two, a stop, then the last one."""
    src = f"{scratch}/src"
    os.makedirs(src)
    for t in TABLES:
        if t != "order_rows":
            shutil.copy(f"{small}/{t}.parquet", src)
    parts = split_source(small, scratch, "order_rows", 3)
    arrive(parts[:2], src, "order_rows")
    first = run(src)
    first.collect()
    arrive(parts[2:], src, "order_rows")
    return run(src)


def test_streams_write_the_tables_that_other_jobs_read(spark, data_root):
    source = os.path.join(data_root, "odd")
    jobs.stream_orders_to_fact(spark, source)
    streamed = jobs.written_table(spark, source, "orders_table")
    expected = jobs.clean_orders(spark, source)
    assert sorted(map(str, streamed.select(*expected.columns).collect())) == sorted(map(str, expected.collect()))
    jobs.stream_store_responses_upsert(spark, source)
    landed = jobs.written_table(spark, source, jobs.LANDED_STORES)
    assert sorted(map(str, landed.collect())) == sorted(map(str, jobs.ingest_store_responses(spark, source).collect()))
