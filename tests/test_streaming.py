"""The change feed: exactly-once ingest, restarts, and keyed merges equal to a full recomputation."""

from __future__ import annotations

import datetime as dt
import glob
import os
import random
import shutil
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from schoolgrid.operators import dedupe, geocode, reports
from schoolgrid.queries import Inputs
from schoolgrid.sources.tables import read_register
from schoolgrid.streaming import changes as CH
from schoolgrid.streaming.audit import RegisterAudit, stream_audit

AS_OF = dt.date(2025, 1, 21)


def split_feed(spark, data_dir, folder, parts=3):
    """Write the feed as several files, in delivery order, one folder per part."""
    feed = Inputs(spark, data_dir).changes()
    bounds = feed.approxQuantile("change_id", [i / parts for i in range(1, parts)], 0.0)
    edges = [None, *bounds, None]
    paths = []
    for i in range(parts):
        part = feed
        if edges[i] is not None:
            part = part.where(F.col("change_id") > edges[i])
        if edges[i + 1] is not None:
            part = part.where(F.col("change_id") <= edges[i + 1])
        path = os.path.join(folder, f"part{i}")
        part.coalesce(1).write.parquet(path)
        paths.append(path)
    return paths


def deliver(paths, feed_dir, upto):
    os.makedirs(feed_dir, exist_ok=True)
    for i, p in enumerate(paths[:upto]):
        for name in os.listdir(p):
            if name.endswith(".parquet") and not os.path.exists(os.path.join(feed_dir, f"{i}-{name}")):
                shutil.copy(os.path.join(p, name), os.path.join(feed_dir, f"{i}-{name}"))


def expected_tables(spark, data_dir):
    """Sector tables recomputed from scratch over register rows plus accepted changes."""
    t = Inputs(spark, data_dir)
    accepted = CH.distinct_changes(t.changes()).where(CH.rejection_reason().isNull())
    reg = dedupe.split_by_sector(t.clean(), t.book()).withColumn("change_id", F.lit(None).cast("long"))
    both = reg.select(*CH.STORE_COLUMNS).unionByName(CH.change_locations(accepted, t.book(), AS_OF))
    return dedupe.keep_latest(both)


def rows(df):
    return Counter(tuple(r) for r in df.select(*CH.STORE_COLUMNS).collect())


def test_ingest_is_exactly_once_across_a_restart(spark, small_dir, scratch):
    paths = split_feed(spark, small_dir, os.path.join(scratch, "parts"))
    feed = os.path.join(scratch, "feed")
    deliver(paths, feed, 1)
    root, ck = os.path.join(scratch, "out"), os.path.join(scratch, "ck")
    CH.ingest_changes(spark, feed, root, ck)
    deliver(paths, feed, 3)
    folders = CH.ingest_changes(spark, feed, root, ck)
    changes = Inputs(spark, small_dir).changes()
    distinct = CH.distinct_changes(changes)
    accepted = folders.accepted(spark)
    assert accepted.count() == accepted.select("change_id").distinct().count()
    assert accepted.count() == distinct.where(CH.rejection_reason().isNull()).count()
    register = read_register(spark, folders.register_path)
    assert register.count() == accepted.count() and register.where("line_no is not null").count() == 0
    quarantine = folders.quarantine(spark)
    assert quarantine.count() + accepted.count() == distinct.count()
    assert quarantine.where(F.col("reject_reason").isNull()).count() == 0


def test_streamed_tables_equal_recomputation(spark, small_dir, scratch):
    t = Inputs(spark, small_dir)
    paths = split_feed(spark, small_dir, os.path.join(scratch, "parts"))
    feed = os.path.join(scratch, "feed")
    store = CH.SectorStore(spark, os.path.join(scratch, "store"))
    store.initialize(t.locations())
    geocoder = CH.NewAddressGeocoder(spark, geocode.RecordedService(t.replies()), os.path.join(scratch, "answered"))
    deliver(paths, feed, 1)
    args = (spark, feed, store, t.book(), AS_OF, os.path.join(scratch, "feed_out"), os.path.join(scratch, "ck"))
    CH.stream_sector_updates(*args, geocoder=geocoder)
    deliver(paths, feed, 3)
    CH.stream_sector_updates(*args, geocoder=geocoder, max_files_per_trigger=1)
    assert rows(store.table()) == rows(expected_tables(spark, small_dir))
    new = geocoder.results(store)
    base = t.locations().select(*dedupe.ADDRESS_KEY)
    want = (store.table().where(F.col("education_sector") != "primary").select(*dedupe.ADDRESS_KEY)
            .subtract(base))
    assert Counter(new.select(*dedupe.ADDRESS_KEY).collect()) == Counter(want.collect())


def test_batch_upsert_is_idempotent(spark, small_dir, scratch):
    t = Inputs(spark, small_dir)
    store = CH.SectorStore(spark, os.path.join(scratch, "store"))
    store.initialize(t.locations())
    CH.upsert_changes(store, t.changes(), t.book(), AS_OF)
    first = rows(store.table())
    CH.upsert_changes(store, t.changes(), t.book(), AS_OF)
    assert rows(store.table()) == first == rows(expected_tables(spark, small_dir))


def test_a_merge_that_stops_halfway_leaves_no_trace(spark, small_dir, scratch, monkeypatch):
    t = Inputs(spark, small_dir)
    store = CH.SectorStore(spark, scratch)
    store.initialize(t.locations())
    before = rows(store.table())

    def stop(*args):
        raise RuntimeError("stopped")

    monkeypatch.setattr(store, "_publish", stop)
    with pytest.raises(RuntimeError, match="stopped"):
        CH.upsert_changes(store, t.changes(), t.book(), AS_OF)
    again = CH.SectorStore(spark, scratch)
    assert rows(again.table()) == before
    CH.upsert_changes(again, t.changes(), t.book(), AS_OF)
    assert rows(again.table()) == rows(expected_tables(spark, small_dir))
    assert rows(again.read(0)) == before  # readers of the older version keep what they had


def test_a_merge_writes_as_much_as_its_batch(spark, mid_dir, scratch):
    t = Inputs(spark, mid_dir)
    store = CH.SectorStore(spark, scratch)
    store.initialize(t.locations())
    changes = CH.change_locations(t.changes().where(CH.rejection_reason().isNull()), t.book(), AS_OF)
    size = lambda: sum(os.path.getsize(p) for p in glob.glob(f"{scratch}/**/*.parquet", recursive=True))
    stored, written = size(), []
    for k in range(6):
        before = size()
        _, touched = store.merge(changes.where(F.col("change_id") % 40 == k))
        written.append((size() - before) / stored)
        assert touched.count() == changes.where(F.col("change_id") % 40 == k).select(*dedupe.ADDRESS_KEY).distinct().count()
    assert max(written) < 0.3 and len(store._content(store.versions()[-1])["runs"]) < 6
    store.merge(changes)
    assert rows(store.table()) == rows(expected_tables(spark, mid_dir))
    assert store.merge(changes.limit(0))[1].count() == 0


def test_ranges_hold_the_ids_seen():
    draw, seen = random.Random(1), set()
    starts = ends = np.array([], np.int64)
    for _ in range(50):
        new = np.array(sorted({draw.randrange(300) for _ in range(draw.randrange(12))} - seen), np.int64)
        seen |= set(new.tolist())
        starts, ends = CH.add_ids(starts, ends, new)
        assert [i for a, b in zip(starts, ends) for i in range(a, b + 1)] == sorted(seen)
        assert (starts[1:] > ends[:-1] + 1).all()


def test_repeated_deliveries_are_dropped_over_many_batches_with_a_small_state(spark, scratch):
    feed = os.path.join(scratch, "feed")
    make = lambda ids: spark.createDataFrame([(i, dt.datetime(2020, 10, 25, 0, 30) + dt.timedelta(minutes=i), *["x"] * 16) for i in ids], CH.CHANGES_SCHEMA)
    for ids in (range(0, 400), range(200, 600), [*range(600, 900), 3, 700], range(0, 900)):
        make(ids).coalesce(1).write.mode("append").parquet(feed)
    found = []
    stream = CH.first_deliveries(CH.read_feed(spark, feed, 1))
    CH.run_stream(stream, lambda batch, _: found.extend(batch.collect()), os.path.join(scratch, "ck"))
    assert Counter(map(tuple, found)) == Counter(map(tuple, make(range(900)).collect()))
    state = spark.read.format("statestore").load(os.path.join(scratch, "ck")).collect()
    assert len(state) == CH.LANES and all(str(r).count("starts=") <= 1 for r in state)
    assert all(len(r.value.groupState.starts) == 1 for r in state)


def test_the_streamed_audit_equals_a_recount_after_every_batch(spark, small_dir, scratch):
    t = Inputs(spark, small_dir)
    paths, feed = split_feed(spark, small_dir, os.path.join(scratch, "parts")), os.path.join(scratch, "feed")
    store = CH.SectorStore(spark, os.path.join(scratch, "store"))
    store.initialize(t.locations())
    kept = RegisterAudit(spark, os.path.join(scratch, "audit"), store, t.book(), AS_OF)
    kept.initialize(t.register())

    def check(accepted):
        register = t.register().unionByName(accepted.withColumn("line_no", F.lit(None).cast("long")).select(*t.register().columns))
        want = reports.audit_register(register, t.book()).unionByName(reports.sector_summary(store.table()))
        assert Counter(map(tuple, kept.report().collect())) == Counter(map(tuple, want.collect()))

    for n in (1, 2, 3):
        deliver(paths, feed, n)
        folders = stream_audit(spark, feed, kept, os.path.join(scratch, "out"), os.path.join(scratch, "ck"))
        check(folders.accepted(spark))
    assert rows(store.table()) == rows(expected_tables(spark, small_dir))
    # The last batch again, as after a stop before it was committed.
    last = spark.read.parquet(os.path.join(scratch, "out", "register", "batch_id=2"))
    kept.add(last.drop("line_no"), 2)
    check(folders.accepted(spark))


def test_late_flags_against_a_running_maximum(spark, odd_dir):
    changes = Inputs(spark, odd_dir).changes()
    got = {r.change_id: (r.is_late, r.lateness_seconds) for r in CH.flag_late_changes(changes, max_blocks=7).collect()}
    seen = sorted({(r.change_id, r.extract_ts) for r in changes.select("change_id", "extract_ts").collect()})
    best, want = None, {}
    for cid, ts in seen:
        late = best is not None and ts < best
        want[cid] = (late, (best - ts).total_seconds() if late else 0.0)
        best = ts if best is None or ts > best else best
    assert got.keys() == want.keys()
    for cid in want:
        assert got[cid][0] == want[cid][0]
        assert abs(got[cid][1] - want[cid][1]) < 1e-6
