"""Envelope decoding, poll replies, snapshots and tick-table upserts."""

from __future__ import annotations

import datetime as dt
import math
import os

import pytest
from pyspark.sql import functions as F

from quotecast.operators import snapshot
from quotecast.schemas import TICK, TOPIC_RECORD
from quotecast.sinks import tick_table

T0 = dt.datetime(2024, 1, 1)

# Message values as a quote producer or a faulty one might send them.
MESSAGES = [
    ('{"data":{"amount":"97123.455","base":"AAA","currency":"USD"}}', 97123.453125, "AAA", "USD", None),
    ('{"data":{"amount":12.5,"base":"AAA","currency":"USD"}}', 12.5, "AAA", "USD", None),
    ('{"data":{"amount":"0.00002417","base":"CCC","currency":"USD","z":1}}', 2.417e-5, "CCC", "USD", None),
    ('{"data":{"amount":"n/a","base":"AAA","currency":"USD"}}', None, "AAA", "USD", "bad_amount"),
    ('{"data":{"amount":"NaN","base":"AAA","currency":"USD"}}', "nan", "AAA", "USD", "bad_amount"),
    ('{"data":{"amount":"1e50","base":"AAA","currency":"USD"}}', "inf", "AAA", "USD", "bad_amount"),
    ('{"data":{"base":"AAA"}}', None, "AAA", None, "no_amount"),
    ('{"data":{"amount":"1","currency":"USD"}}', 1.0, None, "USD", "no_base"),
    ('{"data":{"amount":"1","base":" aaa "}}', 1.0, " aaa ", None, "no_currency"),
    ("{}", None, None, None, "no_amount"),
    ("not json", None, None, None, "not_json"),
    ('{"data": {"amount"', None, None, None, "not_json"),
    (None, None, None, None, "no_value"),
]


def records(spark, values, copies=()):
    rows = [
        (None, v.encode() if v is not None else None, "quotes", 0, i, T0 + dt.timedelta(seconds=i), 0)
        for i, v in enumerate(values)
    ]
    rows += [rows[i] for i in copies]
    return spark.createDataFrame(rows, TOPIC_RECORD)


def ticks_df(spark, rows):
    return spark.createDataFrame(rows, TICK)


def test_type_snapshot(spark):
    rows = [
        ("id", "amount", "base_currency", "target_currency", "timestamp"),
        ("1", "97123.45", "KRN", "USD", "2026-02-20T08:53:50.817Z"),
        ("2", "1.5", "KRN", "USD", "2026-02-20 08:53:50.817000+00:00"),
        ("3", "1.5", "krn", None, "2026-02-20 08:53:50"),
        ("4", "1.5", "KRN", "USD", "2026-02-20"),
        ("5", "NaN", "KRN", "USD", "2026-02-20 08:53:50"),
        ("6", "1.5", None, "USD", "0"),
        ("7", "2.8314007E-5", None, "USD", "2026-02-20 08:53:50"),
        ("8", None, "KRN", "USD", None),
    ]
    text = spark.createDataFrame(rows, "id string, amount string, base_currency string, target_currency string, timestamp string")
    out = {r.id: r for r in snapshot.type_snapshot(text).collect()}
    assert "id" not in out and len(out) == 8
    assert out["1"].timestamp == dt.datetime(2026, 2, 20, 8, 53, 50, 817000)
    assert out["2"].timestamp == out["1"].timestamp
    assert out["3"].timestamp == dt.datetime(2026, 2, 20, 8, 53, 50)
    reasons = {k: r.reject_reason for k, r in out.items()}
    assert reasons == {
        "1": None, "2": None, "3": None, "4": "bad_timestamp", "5": "no_amount",
        "6": "bad_timestamp", "7": "no_symbol", "8": "bad_timestamp",
    }


def test_upsert_rewrites_only_touched_dates_and_is_idempotent(spark, scratch):
    table = os.path.join(scratch, "ticks")
    day1 = dt.datetime(2026, 2, 1, 12)
    day2 = dt.datetime(2026, 2, 2, 12)
    day3 = dt.datetime(2026, 2, 3, 12)
    tick_table.write_ticks(
        ticks_df(spark, [("a", 1.0, "X", "USD", day1), ("b", 2.0, "X", "USD", day2), ("c", 3.0, "X", "USD", day3)]),
        table,
        mode="overwrite",
    )
    untouched = sorted(os.listdir(os.path.join(table, "date=2026-02-03")))
    incoming = ticks_df(spark, [("a", 10.0, "X", "USD", day2), ("d", 4.0, "Y", "USD", day2)])
    for _ in range(2):
        tick_table.upsert_ticks(spark, incoming, table, os.path.join(scratch, "staging"))
        got = sorted((r.id, r.amount, r.timestamp) for r in tick_table.read_ticks(spark, table).collect())
        assert got == [("a", 10.0, day2), ("b", 2.0, day2), ("c", 3.0, day3), ("d", 4.0, day2)]
    assert sorted(os.listdir(os.path.join(table, "date=2026-02-03"))) == untouched


def test_latest_usable_row_wins(spark):
    rows = [
        ("1", "1.0", "KRN", "USD", "2026-02-20 08:00:00"),
        ("1", "2.0", "KRN", "USD", "2026-02-20 09:00:00"),
        ("1", "3.0", "KRN", "USD", "bad"),
    ]
    text = spark.createDataFrame(rows, "id string, amount string, base_currency string, target_currency string, timestamp string")
    got = snapshot.latest_usable_per_id(snapshot.type_snapshot(text)).collect()
    assert len(got) == 1 and got[0].amount == 2.0


def test_upsert_clears_the_rows_without_time(spark, scratch):
    table, schema = os.path.join(scratch, "ticks"), "id string, amount float, base_currency string, target_currency string, timestamp timestamp"
    tick_table.write_ticks(spark.createDataFrame([("a", 1.0, "KRN", "USD", None), ("b", 2.0, "KRN", "USD", dt.datetime(2026, 2, 2))], schema), table)
    moved = spark.createDataFrame([("a", 3.0, "KRN", "USD", dt.datetime(2026, 2, 3))], schema)
    for _ in range(2):
        tick_table.upsert_ticks(spark, moved, table, os.path.join(scratch, "staging"))
        assert sorted((r.id, r.amount) for r in tick_table.read_ticks(spark, table).collect()) == [("a", 3.0), ("b", 2.0)]


def test_compaction_keeps_all_rows_and_orders_them(spark, scratch):
    """Odd rows stay as they are, a busy symbol takes many files, and compacting again moves nothing."""
    symbols = ["KRN", "KRN", "KRN", "VEX", " krn", None, "MIR"]
    rows = [
        (f"id-{i:04d}", [1.5, float("nan"), None, float("inf")][i % 4], symbols[i % 7], "USD", None if i % 50 == 3 else T0 + dt.timedelta(minutes=(i * 37) % 1000))
        for i in range(700)
    ]
    path = os.path.join(scratch, "ticks")
    tick_table.write_ticks(ticks_df(spark, rows), path)
    tables = []
    for _ in range(2):
        tables.append(tick_table.compact_ticks(spark, tick_table.read_ticks(spark, path), path, rows_per_bucket=200, rows_per_file=50))
        got = sorted(map(repr, tables[-1].collect()))
        assert sorted(map(repr, tables[-1].drop("bucket").collect())) == sorted(map(repr, ticks_df(spark, rows).collect()))
    assert got == sorted(map(repr, tables[-1].collect()))
    bucket_of = {}
    for r in tables[-1].select("base_currency", "bucket").distinct().collect():
        assert bucket_of.setdefault(r.base_currency, r.bucket) == r.bucket
    assert len(set(bucket_of.values())) > 1
    named = tables[-1].select("*", F.input_file_name().alias("file")).collect()
    for bucket in set(bucket_of.values()):
        own = sorted((r for r in named if r.bucket == bucket), key=lambda r: r.file)
        keys = [(r.base_currency or "", r.timestamp or dt.datetime.min, r.id) for r in own]
        assert keys == sorted(keys)


def test_upsert_brings_rows_together_by_date_once(spark, scratch, monkeypatch):
    start = dt.datetime(2024, 1, 1)
    rows = spark.createDataFrame([(f"t{i}", 1.0, "AAA", "usd", start + dt.timedelta(hours=i)) for i in range(60)], TICK)
    table, written = os.path.join(scratch, "ticks"), []
    tick_table.write_ticks(rows, table)
    write = tick_table._write_by_date
    monkeypatch.setattr(tick_table, "_write_by_date", lambda rows, path: (written.append(path), write(rows, path)))
    newer = rows.where("id in ('t3', 't50')").withColumn("amount", F.lit(2.0).cast("float"))
    tick_table.upsert_ticks(spark, newer, table, os.path.join(scratch, "staging"))
    assert written == [table]
    after = tick_table.read_ticks(spark, table)
    assert after.count() == 60 and sorted(r.id for r in after.where("amount = 2").collect()) == ["t3", "t50"]
