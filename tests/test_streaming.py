"""Header stream: re-deliveries dropped across batches and restarts; totals never double count."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

from pyspark.sql import functions as F

from beneflux.operators.invoices import total_by_day
from beneflux.sources.tables import schema_of
from beneflux.streaming.invoices import read_daily_totals, received_headers, start_daily_totals, start_header_ingest


def header(key, issued, received, total):
    # made-up invoice headers for the test
    return (key, 1, 1, issued, received, "11111111000111", "Emissor", "22222222000122", "Dest", "SP", "VENDA",
            None if total is None else Decimal(total))


def write_batch(spark, folder, name, rows):
    spark.createDataFrame(rows, schema_of("invoices")).coalesce(1).write.mode("overwrite").parquet(
        os.path.join(folder, name)
    )


def test_ingest_dedups_across_batches_and_restarts(spark, workdir):
    src = os.path.join(workdir, "landing")
    out = os.path.join(workdir, "headers")
    ckpt = os.path.join(workdir, "ckpt")
    d = dt.datetime
    write_batch(spark, src, "b1", [
        header("k1", d(2024, 1, 1, 9), d(2024, 1, 1, 10), "10.00"),
        header("k2", d(2024, 1, 1, 9), d(2024, 1, 1, 11), "20.00"),
        header("k1", d(2024, 1, 1, 9), d(2024, 1, 1, 12), "99.00"),   # re-delivery in the same batch
    ])
    q = start_header_ingest(spark, src + "/*", out, ckpt)
    q.awaitTermination()
    write_batch(spark, src, "b2", [
        header("k2", d(2024, 1, 1, 9), d(2024, 1, 2, 10), "77.00"),   # re-delivery after a restart
        header("k3", None, d(2024, 1, 2, 11), "5.00"),                # no issue date: kept
        header("k4", d(2023, 12, 30, 8), d(2024, 1, 3, 8), None),     # late arrival
    ])
    q = start_header_ingest(spark, src + "/*", out, ckpt)
    q.awaitTermination()
    got = {r.access_key: r.invoice_total for r in received_headers(spark, out).collect()}
    assert got == {"k1": Decimal("10.00"), "k2": Decimal("20.00"), "k3": Decimal("5.00"), "k4": None}

    totals_out = os.path.join(workdir, "totals")
    q = start_daily_totals(spark, out, totals_out, os.path.join(workdir, "totals-ckpt"))
    q.awaitTermination()
    q = start_daily_totals(spark, out, totals_out, os.path.join(workdir, "totals-ckpt"))
    q.awaitTermination()
    totals = sorted(tuple(r) for r in read_daily_totals(spark, totals_out).collect())
    assert totals == [(dt.date(2023, 12, 30), 1, Decimal("0.00")), (dt.date(2024, 1, 1), 2, Decimal("30.00"))]


def test_first_arrival_wins_whatever_the_order_of_files(spark, workdir):
    src, out, ckpt = (os.path.join(workdir, n) for n in ("landing", "headers", "ckpt"))
    d = dt.datetime
    for name, day, total in (("b1", 5, "9.00"), ("b2", 1, "7.00"), ("b3", 8, "8.00")):
        write_batch(spark, src, name, [header("k1", d(2024, 1, 1), d(2024, 1, day), total)])
        start_header_ingest(spark, src + "/*", out, ckpt).awaitTermination()
    assert [(r.received_at.day, r.invoice_total) for r in received_headers(spark, out).collect()] == [(1, Decimal("7.00"))]


def test_totals_take_the_first_arrival_and_survive_cut_off_writes(spark, workdir):
    src, out, ckpt, totals = (os.path.join(workdir, n) for n in ("landing", "headers", "ckpt", "totals"))
    d = dt.datetime
    for name, day, total in (("b1", 5, "9.10"), ("b2", 1, "7.05"), ("b3", 8, "8.00")):
        write_batch(spark, src, name, [header("k1", d(2024, 1, day), d(2024, 1, day), total)])
        start_header_ingest(spark, src + "/*", out, ckpt).awaitTermination()
        start_daily_totals(spark, out, totals, os.path.join(workdir, "totals-ckpt")).awaitTermination()
        # made up: what a write that was cut off leaves behind
        open(os.path.join(totals, f"part-cut-off-{name}.parquet"), "wb").close()
    assert [tuple(r) for r in read_daily_totals(spark, totals).collect()] == [(dt.date(2024, 1, 1), 1, Decimal("7.05"))]


def test_stream_equals_batch(spark, data_dir):
    from beneflux.plans import streams

    folder = os.path.join(data_dir, "odd")
    streamed = sorted(tuple(r) for r in streams.daily_totals_stream(spark, folder).collect())
    batch = sorted(tuple(r) for r in total_by_day(spark.read.schema(schema_of("invoices")).parquet(
        os.path.join(folder, "invoices.parquet"))).collect())
    assert streamed == batch
    dedup = streams.deduplicated_header_stream(spark, folder)
    assert spark.read.parquet(*dedup.inputFiles()).count() == dedup.count()  # the table left behind has no repeats
    n_keys = spark.read.parquet(os.path.join(folder, "invoices.parquet")).select("access_key").distinct().count()
    assert dedup.count() == n_keys
    assert dedup.groupBy("access_key").count().where(F.col("count") > 1).count() == 0


def test_totals_remember_keys_in_groups(spark, workdir, monkeypatch):
    from beneflux.streaming import invoices

    monkeypatch.setattr(invoices, "KEY_GROUPS", 3)
    src, totals, ckpt = (os.path.join(workdir, n) for n in ("headers", "totals", "ckpt"))
    d = dt.datetime
    for name, day in (("b1", 5), ("b2", 2), ("b3", 9)):
        # made up: every key comes three times, first in the second batch
        write_batch(spark, src, name, [header(f"k{i}", d(2024, 1, day), d(2024, 1, day, i), f"{day}.0{i % 10}") for i in range(20)])
        query = start_daily_totals(spark, src + "/*", totals, ckpt)
        query.awaitTermination()
        states = [p["stateOperators"][0]["numRowsTotal"] for p in query.recentProgress if p["stateOperators"]]
        assert 0 < max(states) <= 3
    assert [tuple(r) for r in read_daily_totals(spark, totals).collect()] == [(dt.date(2024, 1, 2), 20, Decimal("40.90"))]
