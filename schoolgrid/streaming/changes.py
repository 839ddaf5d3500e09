"""The register change feed: ingest, late changes, keyed updates of the sector tables.

Later register records arrive as a feed of change files (one row per change,
``change_id`` in delivery order, ``extract_ts`` the extract that carried it).
A change can be delivered twice (identical rows) and can arrive late (its
extract time is earlier than that of changes delivered before it).

Ingest.  The feed is read with Structured Streaming and a declared schema.
Repeated deliveries are dropped with streaming state that holds ranges of the
ids seen (``change_id``) and lives in the query's checkpoint.  Each micro-batch is split in
``foreachBatch`` into accepted changes, appended to the register table, and
quarantined ones (with a reason).  Both go to one folder per batch id with
overwrite, so a replayed batch replaces its own output and every change lands
exactly once.  Late changes
are not dropped: no watermark is used, since lateness must not lose data.

Sector tables.  The latest-record-per-address tables are stored as runs: the
initial tables, and for each batch of changes its best row per key.  A merge
writes only the rows of its batch, cleaned like the register, and readers pick
one row per key over all runs in the recency order.  A small file lists the
runs that make up a version of the tables, so readers see whole merges only and
a merge that stops halfway leaves no trace.  Small runs are joined into larger
ones as they add up, so every row is written again a few times at most.  The
order is a total order with changes after register rows and then by
change_id, so merging is associative and idempotent: batch boundaries,
arrival order and replays do not change the final tables.
"""

from __future__ import annotations

import datetime as _dt
import functools
import json
import uuid
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from schoolgrid.functions import dates as D
from schoolgrid.functions import text as TX
from schoolgrid.operators import cleaning, dedupe, geocode
from schoolgrid.session import Folder, bounded_broadcast, materialize
from schoolgrid.sources.tables import CHANGES_SCHEMA

REASON_MISSING_ID = "missing institution id"
REASON_BAD_OPENING_DATE = "invalid opening date"

# Most id blocks used when computing "largest extract time before this change".
MAX_PREFIX_BLOCKS = 1 << 16

# Lanes that the ids of the feed are dealt to; each remembers its own ids.
LANES = 16


def rejection_reason() -> Column:
    """Why a change is quarantined, or null when it is accepted."""
    return (F.when(TX.is_blank("nr_administratie"), F.lit(REASON_MISSING_ID))
             .when(D.is_invalid_date_text("dt_in_bedrijf"), F.lit(REASON_BAD_OPENING_DATE)))


def read_feed(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The change feed as a stream, with its declared schema.

    ``source`` is a folder of feed files or a glob of them.
    """
    r = spark.readStream.schema(CHANGES_SCHEMA)
    if max_files_per_trigger:
        r = r.option("maxFilesPerTrigger", max_files_per_trigger)
    return r.parquet(source)


def distinct_changes(changes: DataFrame) -> DataFrame:
    """Drop repeated deliveries (identical rows share a change_id); works on batches and streams."""
    return changes.dropDuplicates(["change_id"])


def add_ids(starts: np.ndarray, ends: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Ranges of whole numbers (both ends included, in order) with further ids; ranges that touch become one."""
    starts, ends = np.r_[starts, ids], np.r_[ends, ids]
    order = np.argsort(starts, kind="stable")
    starts, reach = starts[order], np.maximum.accumulate(ends[order])
    first = np.r_[True, starts[1:] > reach[:-1] + 1][:len(starts)]
    return starts[first], reach[np.r_[np.flatnonzero(first)[1:] - 1, len(starts) - 1]] if len(starts) else reach


def _first_deliveries(key: tuple, frames: Iterator[pd.DataFrame], state) -> Iterator[pd.DataFrame]:
    """Changes of one lane that were not delivered before; the state holds the ranges of ids seen."""
    starts, ends = (np.array(x, np.int64) for x in (state.get if state.exists else ([], [])))
    for frame in frames:
        frame = frame.drop_duplicates("change_id")
        ids = frame["change_id"].to_numpy() // LANES
        place = np.searchsorted(starts, ids, "right") - 1
        new = (place < 0) | (ids > ends[place]) if len(starts) else np.ones(len(ids), bool)
        yield frame[new].drop(columns="lane")
        starts, ends = add_ids(starts, ends, ids[new])
    state.update((starts.tolist(), ends.tolist()))


def first_deliveries(feed: DataFrame) -> DataFrame:
    """Drop repeated deliveries from an endless feed, however late they come.

    Ids are handed out in order, so those seen make up a few ranges, and the
    state grows with the gaps between them and not with the feed.
    """
    # Times travel as numbers, which no time zone can change on the way.
    sent = feed.withColumn("extract_ts", F.unix_micros("extract_ts"))
    new = sent.withColumn("lane", F.pmod("change_id", F.lit(LANES))).groupBy("lane").applyInPandasWithState(
        _first_deliveries, sent.schema, "starts array<long>, ends array<long>", "append", "NoTimeout")
    return new.withColumn("extract_ts", F.timestamp_micros("extract_ts"))


@dataclass
class FeedFolders:
    """Where an ingest run writes: accepted changes and quarantined ones, one folder per batch.

    Accepted changes are appended to a register table, which read_register
    reads like any other; their line_no is null.  ``register`` names an
    existing table to append to, with its earlier rows in batch_id folders too.
    """

    root: str
    register: str | None = None

    @property
    def register_path(self) -> str:
        return self.register or f"{self.root}/register"

    @property
    def quarantine_path(self) -> str:
        return f"{self.root}/quarantine"

    def write_batch(self, batch: DataFrame, batch_id: int) -> tuple[DataFrame, DataFrame]:
        """Split one batch of distinct changes and write both parts for this batch id."""
        marked = batch.withColumn("reject_reason", rejection_reason()).cache()
        accepted = marked.where(F.col("reject_reason").isNull()).drop("reject_reason")
        rejected = marked.where(F.col("reject_reason").isNotNull())
        (accepted.withColumn("line_no", F.lit(None).cast("long"))
         .write.mode("overwrite").parquet(f"{self.register_path}/batch_id={batch_id}"))
        rejected.write.mode("overwrite").parquet(f"{self.quarantine_path}/batch_id={batch_id}")
        return accepted, marked

    def accepted(self, spark: SparkSession) -> DataFrame:
        schema = T.StructType(CHANGES_SCHEMA.fields + [T.StructField("batch_id", T.LongType())])
        added = spark.read.schema(schema).parquet(self.register_path).drop("batch_id")
        return added.where(F.col("change_id").isNotNull())

    def quarantine(self, spark: SparkSession) -> DataFrame:
        schema = T.StructType(CHANGES_SCHEMA.fields + [T.StructField("reject_reason", T.StringType()),
                                                       T.StructField("batch_id", T.LongType())])
        return spark.read.schema(schema).parquet(self.quarantine_path).drop("batch_id")


def run_stream(stream: DataFrame, handle_batch, checkpoint: str) -> None:
    """Process everything available in the stream now, in micro-batches, then stop.

    Progress is kept in ``checkpoint``; a later run with the same folder
    continues after the last committed batch.
    """
    q = (stream.writeStream.foreachBatch(handle_batch)
         .option("checkpointLocation", checkpoint)
         .trigger(availableNow=True).start())
    q.awaitTermination()


def ingest_changes(spark: SparkSession, source: str, root: str, checkpoint: str,
                   max_files_per_trigger: int | None = None, register: str | None = None) -> FeedFolders:
    """Stream the feed into accepted and quarantined change tables; accepted changes join an existing register, if given."""
    folders = FeedFolders(root, register)

    def handle(batch: DataFrame, batch_id: int) -> None:
        _, marked = folders.write_batch(batch, batch_id)
        marked.unpersist()

    run_stream(first_deliveries(read_feed(spark, source, max_files_per_trigger)), handle, checkpoint)
    return folders


def flag_late_changes(changes: DataFrame, max_blocks: int = MAX_PREFIX_BLOCKS) -> DataFrame:
    """Flag changes whose extract time is earlier than that of any change with a smaller id.

    The running maximum over change_id is computed in blocks of consecutive
    ids: one maximum per block, a running maximum over the block table, and
    a running maximum inside each block.  Blocks are sized from the id range
    so there are at most ``max_blocks`` of them (the block table stays small)
    and no block spans more ids than range / max_blocks (each block's window
    stays bounded), however sparse the ids are.
    """
    d = distinct_changes(changes).select("change_id", "extract_ts")
    bounds = d.agg(F.min("change_id").alias("lo"), F.max("change_id").alias("hi")).collect()[0]
    lo = bounds["lo"] if bounds["lo"] is not None else 0
    hi = bounds["hi"] if bounds["hi"] is not None else lo
    width = max(1, -(-(hi - lo + 1) // max_blocks))
    d = d.withColumn("_blk", F.floor((F.col("change_id") - F.lit(lo)) / F.lit(width)))
    blocks = d.groupBy("_blk").agg(F.max("extract_ts").alias("_bmax"))
    before = Window.orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    blocks = bounded_broadcast(blocks.withColumn("_prev", F.max("_bmax").over(before)).select("_blk", "_prev"))
    within = Window.partitionBy("_blk").orderBy("change_id").rowsBetween(Window.unboundedPreceding, -1)
    d = d.withColumn("_in", F.max("extract_ts").over(within)).join(blocks, "_blk")
    m = F.greatest(F.col("_prev"), F.col("_in"))
    late = F.coalesce(F.col("extract_ts") < m, F.lit(False))
    seconds = (F.unix_micros(m) - F.unix_micros("extract_ts")) / F.lit(1_000_000.0)
    return d.select("change_id", "extract_ts", late.alias("is_late"),
                    F.when(late, seconds).otherwise(F.lit(0.0)).alias("lateness_seconds"))


def daily_change_counts(changes: DataFrame, accepted: DataFrame) -> DataFrame:
    """Changes per UTC extract day: distinct changes, accepted ones and late ones.

    Late changes count on their own extract day, however late they arrive.
    """
    flags = flag_late_changes(changes)
    acc = accepted.select("change_id").distinct().withColumn("_acc", F.lit(True))
    d = flags.join(acc, "change_id", "left")
    return (d.groupBy(D.utc_day("extract_ts").alias("extract_day"))
            .agg(F.count(F.lit(1)).alias("changes"),
                 F.count_if(F.coalesce("_acc", F.lit(False))).alias("accepted"),
                 F.count_if("is_late").alias("late")))


STORE_COLUMNS = dedupe.SECTOR_LOCATION_COLUMNS + ["change_id"]
_KINDS = {"line_no": T.LongType(), "change_id": T.LongType(), "dt_in_bedrijf": T.DateType(), "dt_uit_bedrijf": T.DateType(),
          "is_active": T.BooleanType(), "is_new_key": T.BooleanType()}
STORE_SCHEMA = T.StructType([T.StructField(c, _KINDS.get(c, T.StringType())) for c in [*STORE_COLUMNS, "is_new_key"]])


def change_locations(accepted: DataFrame, book: DataFrame, as_of: _dt.date) -> DataFrame:
    """Accepted changes cleaned like register rows and filed under their sector, with the duplicate key."""
    rows = accepted.withColumn("line_no", F.lit(None).cast("long"))
    clean = cleaning.clean_organizations(rows, book, as_of, keep=["change_id"])
    return dedupe.split_by_sector(clean, book).select(*STORE_COLUMNS)


class SectorStore:
    """Latest-record-per-address tables kept up to date by keyed merges, for one writer and any number of readers.

    ``path`` holds the runs, partitioned by education_sector, and under
    ``versions`` one file per version with the runs it is made of.
    ``is_new_key`` marks keys that the changes added (not present in the
    initial tables).  Runs that no version in use lists can be deleted by the
    tables' owner.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self._versions = Folder(spark, f"{path}/versions")

    def versions(self) -> list[int]:
        """All versions, oldest first; none before the tables are initialized."""
        names = [p.rsplit("/", 1)[-1] for p in self._versions.children()]
        return sorted(int(n.removesuffix(".json")) for n in names if n.endswith(".json") and not n.startswith(("_", ".")))

    def _content(self, version: int) -> dict:
        return json.loads(self._versions.read(f"{version:09}.json"))

    def _publish(self, version: int, runs: list[dict], batch_id: int | None = None, batch: str | None = None) -> None:
        content = {"runs": runs, "batch_id": batch_id, "batch": batch}
        self._versions.write(f"{version:09}.json", json.dumps(content))

    def _write(self, rows: DataFrame) -> dict:
        """Write a run; it belongs to no version yet."""
        name = uuid.uuid4().hex
        rows.write.partitionBy("education_sector").parquet(f"{self.path}/{name}")
        return {"name": name, "rows": self._run(name).count()}

    def _run(self, name: str) -> DataFrame:
        return self.spark.read.schema(STORE_SCHEMA).parquet(f"{self.path}/{name}").select(*STORE_SCHEMA.names)

    def _rows(self, runs: list[dict]) -> DataFrame:
        return functools.reduce(DataFrame.unionByName, (self._run(r["name"]) for r in runs))

    def initialize(self, locations: DataFrame) -> None:
        """Store initial sector tables (register rows, no change id)."""
        rows = locations.withColumns({"change_id": F.lit(None).cast("long"), "is_new_key": F.lit(False)})
        self._publish(0, [self._write(rows.select(*STORE_SCHEMA.names))])

    def read(self, version: int | None = None, keys: DataFrame | None = None) -> DataFrame:
        """The current row of every key, or of the given keys, with is_new_key; an older version shows the tables as they were."""
        runs = self._content(self.versions()[-1] if version is None else version)["runs"]
        rows = self._rows(runs)
        if keys is not None:
            rows = rows.join(keys, dedupe.ADDRESS_KEY, "left_semi")
        return _latest_of_runs(rows) if len(runs) > 1 else rows

    def table(self) -> DataFrame:
        """The current sector tables, without storage columns."""
        return self.read().select(*STORE_COLUMNS)

    def merge(self, candidates: DataFrame, batch_id: int | None = None) -> tuple[DataFrame, DataFrame]:
        """Merge rows of changes into the tables; returns the rows of the keys they touch, before and after.

        A key not stored before is inserted; a stored row is replaced only
        when a change ranks before it.  Merging the same rows again changes
        nothing, and a batch_id that the last merge had is known to be the same batch.
        """
        before = self.versions()[-1]
        last = self._content(before)
        if batch_id is not None and last["batch_id"] == batch_id:
            touched, before = self._run(last["batch"]), before - 1
        else:
            rows = dedupe.keep_latest(candidates.select(*STORE_COLUMNS)).withColumn("is_new_key", F.lit(None).cast("boolean"))
            new = self._write(rows)
            touched = self._run(new["name"])
            self._publish(before + 1, self._joined([*last["runs"], new]), batch_id, new["name"])
        keys = touched.select(*dedupe.ADDRESS_KEY)
        return self.read(before, keys), self.read(before + 1, keys)

    def _joined(self, runs: list[dict]) -> list[dict]:
        """Join the newest runs with those before them that are not much larger."""
        *older, new = runs
        together = [new]
        while older and older[-1]["rows"] <= 2 * sum(r["rows"] for r in together):
            together.insert(0, older.pop())
        if len(together) == 1:
            return runs
        rows = _latest_of_runs(self._rows(together))
        if older:  # only the oldest run tells which keys are new
            rows = rows.withColumn("is_new_key", F.lit(None).cast("boolean"))
        return [*older, self._write(rows)]


def _latest_of_runs(rows: DataFrame) -> DataFrame:
    """One row per key; a key is new unless some run knows that it isn't."""
    of_key = Window.partitionBy(*dedupe.ADDRESS_KEY)
    known = rows.withColumn("is_new_key", F.min(F.coalesce("is_new_key", F.lit(True))).over(of_key))
    return dedupe.keep_latest(known)


def upsert_changes(store: SectorStore, changes: DataFrame, book: DataFrame, as_of: _dt.date,
                   folders: FeedFolders | None = None, batch_id: int | None = None) -> DataFrame:
    """Merge one batch of raw changes into the store; returns the rows of the keys it touches.

    Rejected changes go to quarantine.

    With folders the batch needs an id of its own: writing an id again replaces
    what that batch left there.
    """
    if folders is not None and batch_id is None:
        raise ValueError("a batch that is logged in folders needs a batch_id")
    distinct = distinct_changes(changes)
    if folders is not None:
        accepted, marked = folders.write_batch(distinct, batch_id)
    else:
        accepted, marked = distinct.where(rejection_reason().isNull()), None
    _, merged = store.merge(change_locations(accepted, book, as_of))
    if marked is not None:
        marked.unpersist()
    return merged


def stream_sector_updates(spark: SparkSession, source: str, store: SectorStore, book: DataFrame,
                          as_of: _dt.date, root: str, checkpoint: str, geocoder=None,
                          max_files_per_trigger: int | None = None) -> FeedFolders:
    """Keep the stored sector tables current as the feed streams in.

    ``geocoder``, when given, is a :class:`NewAddressGeocoder` called with
    the rows of the keys that each batch touched.
    """
    folders = FeedFolders(root)
    book = bounded_broadcast(book)

    def handle(batch: DataFrame, batch_id: int) -> None:
        merged = upsert_changes(store, batch, book, as_of, folders, batch_id)
        if geocoder is not None:
            geocoder.geocode(merged)

    run_stream(first_deliveries(read_feed(spark, source, max_files_per_trigger)), handle, checkpoint)
    return folders


class NewAddressGeocoder:
    """Geocodes the non-primary addresses that changes add, each new distinct query once.

    Answers are kept in ``answered_path``; queries found there are never sent
    again, also after a restart.
    """

    def __init__(self, spark: SparkSession, service, answered_path: str):
        self.spark = spark
        self.service = service
        self.answered_path = answered_path

    def answered(self) -> DataFrame | None:
        """Answers kept so far, those of an interrupted run of the same batch included."""
        return geocode.read_results(self.spark, self.answered_path)

    def geocode(self, merged: DataFrame) -> None:
        new = merged.where(F.col("is_new_key"))
        queries = geocode.location_queries(new).select(F.col("geocode_query").alias("query"))
        # Earlier answers stay, also those of an interrupted run of this batch: none is asked for twice.
        geocode.answer_queries(queries, self.service, self.answered_path)

    def results(self, store: SectorStore) -> DataFrame:
        """Geocoded new keys of the final tables."""
        new = store.read().where(F.col("is_new_key"))
        located = geocode.location_queries(new)
        answered = self.answered()
        if answered is None:
            answered = self.spark.createDataFrame([], "query string, latitude double, longitude double")
        # A query answered in two batches (replay) has identical answers; keep one.
        answered = answered.dropDuplicates(["query"])
        out = geocode.attach_results(located, answered)
        return out.select("education_sector", "full_address", "postcode_cleaned", "geocode_query",
                          "latitude", "longitude")
