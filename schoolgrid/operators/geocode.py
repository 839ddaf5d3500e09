"""Geocoding: coordinates for location addresses, from a gazetteer or a fallible service.

A geocoding service is called once per distinct query text, with at most
three attempts.  Every call's reply is kept in a *call log* (query, call
order, outcome, coordinates), and :func:`resolve_replies` turns a call log
into one result per query.  The same resolver reads two kinds of log:

* recorded replies of an earlier run (:class:`RecordedService`), which lets a
  job be re-run or audited without calling anyone;
* replies of a live service (:class:`LiveService`), gathered by Spark tasks
  through ``mapInPandas``.  Each call is written to a call journal before it
  is used, so a retried task reads the reply instead of calling again, and a
  restarted job skips queries it already answered.

Reply rules per query, in call order: ``ok`` ends it with coordinates;
``empty``, ``timeout`` and ``quota`` use up an attempt; ``error`` ends it at
once.  A live caller pauses 1 s before the call that follows a timeout and
60 s before the one that follows a quota reply; none after ``empty``.
"""

from __future__ import annotations

import hashlib
import json
import time
import uuid
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from typing import ClassVar

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from schoolgrid.functions import text as TX
from schoolgrid.session import Folder, materialize

MAX_ATTEMPTS = 3
TERMINAL = ("ok", "error")
# Pause, in seconds, before the call that follows a reply with this outcome.
PAUSE_AFTER = {"timeout": 1.0, "quota": 60.0}
POLL_SECONDS = 0.5
# Queries whose results are kept at a time: about so many at most are put to a live service again after a stop.
QUERIES_AT_ONCE = 20_000

CALL_LOG_SCHEMA = T.StructType([
    T.StructField("query", T.StringType()), T.StructField("reply_id", T.LongType()),
    T.StructField("outcome", T.StringType()), T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()),
])


RESULT_SCHEMA = T.StructType([
    T.StructField("query", T.StringType()), T.StructField("calls_used", T.IntegerType()),
    T.StructField("outcome", T.StringType()), T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()),
])


def read_results(spark: SparkSession, path: str) -> DataFrame | None:
    """Results kept by earlier runs, or None before the first; a folder left by an interrupted run may be empty."""
    if not Folder(spark, path).children():
        return None
    return spark.read.schema(RESULT_SCHEMA).parquet(path).select(*RESULT_SCHEMA.names)


def resolve_replies(log: DataFrame, max_attempts: int = MAX_ATTEMPTS) -> DataFrame:
    """One result per query from its replies in call order.

    Only the first ``max_attempts`` calls of a query can have been requested;
    the row_number filter is planned with a partial per-task limit, so a query
    with a long reply history ships at most that many rows per task.
    Replies after a terminal one are ignored.  outcome is ok, error,
    exhausted (all attempts failed) or incomplete (the log ran out first).
    """
    w = Window.partitionBy("query").orderBy("reply_id")
    calls = (log.select("query", "reply_id", "outcome", "latitude", "longitude")
             .withColumn("call_no", F.row_number().over(w))
             .where(F.col("call_no") <= max_attempts))
    end = F.when(F.col("outcome").isin(*TERMINAL),
                 F.struct("call_no", "outcome", "latitude", "longitude"))
    agg = calls.groupBy("query").agg(F.count(F.lit(1)).alias("_calls"), F.min(end).alias("_end"))
    done = F.col("_end").isNotNull()
    ok = done & (F.col("_end.outcome") == "ok")
    return agg.select(
        "query",
        F.when(done, F.col("_end.call_no")).otherwise(F.col("_calls")).cast("int").alias("calls_used"),
        F.when(done, F.col("_end.outcome"))
         .when(F.col("_calls") >= max_attempts, F.lit("exhausted"))
         .otherwise(F.lit("incomplete")).alias("outcome"),
        F.when(ok, F.col("_end.latitude")).alias("latitude"),
        F.when(ok, F.col("_end.longitude")).alias("longitude"),
    )


class RecordedService:
    """A service replayed from its recorded replies: call n of a query gets reply n.

    Every slice of queries reads the whole record, so there are few slices however many queries.
    """

    most_slices = 4

    def __init__(self, replies: DataFrame):
        self.replies = replies.select("query", "reply_id", "outcome", "latitude", "longitude")

    def call_log(self, queries: DataFrame) -> DataFrame:
        return self.replies.join(queries.select("query"), "query", "left_semi")


@dataclass
class CallJournal:
    """Replies already received, one small JSON file per (query, attempt).

    ``uri`` is any folder pyarrow can open (local, object store, HDFS); it
    must be shared by all executors and must rename folders in one step, as
    local disks and HDFS do.  A retried task finds its earlier replies here and
    does not call the service again.  Each call is claimed before it is made,
    and one claim wins, so two copies of a task never make the same call.
    """

    uri: str

    def _path(self, query: str, attempt: int) -> tuple[object, str]:
        from pyarrow import fs as pafs
        filesystem, root = pafs.FileSystem.from_uri(self.uri)
        return filesystem, f"{root}/{self._name(query, attempt)}"

    @staticmethod
    def _name(query: str, attempt: int) -> str:
        digest = hashlib.sha256(query.encode("utf-8")).hexdigest()
        return f"{digest[:2]}/{digest}-{attempt}.json"

    def _read(self, name: str) -> dict | None:
        from pyarrow import fs as pafs
        filesystem, root = pafs.FileSystem.from_uri(self.uri)
        if filesystem.get_file_info(f"{root}/{name}").type == pafs.FileType.NotFound:
            return None
        with filesystem.open_input_stream(f"{root}/{name}") as f:
            return json.loads(f.read().decode("utf-8"))

    def _write(self, name: str, content: dict) -> None:
        """Write a file that appears under its name only when it is whole."""
        from pyarrow import fs as pafs
        filesystem, root = pafs.FileSystem.from_uri(self.uri)
        filesystem.create_dir(f"{root}/{name}".rsplit("/", 1)[0], recursive=True)
        partial = f"{root}/{name}.{uuid.uuid4().hex}"
        with filesystem.open_output_stream(partial) as f:
            f.write(json.dumps(content).encode("utf-8"))
        filesystem.move(partial, f"{root}/{name}")

    def get(self, query: str, attempt: int) -> dict | None:
        """The reply of a call, or None when it was not received."""
        return self._read(self._name(query, attempt))

    def claim(self, query: str, attempt: int) -> bool:
        """Claim a call before it is made; False if another task has claimed it.

        A folder can be renamed to a taken name by nobody, or it ends up inside
        the one that is there.  So only the winner's own mark lies in the claim.
        """
        from pyarrow import fs as pafs
        filesystem, path = self._path(query, attempt)
        mark = uuid.uuid4().hex
        own, claim = f"{path}.{mark}", f"{path}.claim"
        filesystem.create_dir(own, recursive=True)
        filesystem.open_output_stream(f"{own}/{mark}").close()
        try:
            filesystem.move(own, claim)
        except OSError:
            filesystem.delete_dir(own)
        return filesystem.get_file_info(f"{claim}/{mark}").type != pafs.FileType.NotFound

    def hold(self, until: float) -> None:
        """Let all tasks wait with their next call until this time (seconds since 1970)."""
        if until > self.held_until():
            self._write("hold.json", {"until": until})

    def held_until(self) -> float:
        """The time before which no task may call; 0 if calls are free."""
        return (self._read("hold.json") or {"until": 0.0})["until"]

    def put(self, query: str, attempt: int, reply: dict) -> None:
        """Keep a reply."""
        self._write(self._name(query, attempt), reply)


def _reply(outcome: str, latitude: float | None = None, longitude: float | None = None) -> dict:
    return {"outcome": outcome, "latitude": latitude, "longitude": longitude}


@dataclass
class LiveService:
    """Calls a geocoding function from Spark tasks, one query after another per task.

    ``call(query) -> (outcome, latitude, longitude)`` must be importable on
    executors; an exception counts as ``error``.  The number of partitions
    caps how many calls run at once.  With a journal no call is ever made
    twice, and a quota reply makes all tasks wait, not only the one that got
    it.  A call that another task has claimed counts as a timeout if its reply
    does not come within ``patience`` seconds.  ``sleep`` and ``clock`` are
    injectable for tests.
    """

    most_slices: ClassVar[int | None] = None  # the calls of a slice outweigh all else

    call: Callable[[str], tuple[str, float | None, float | None]]
    journal: CallJournal | None = None
    partitions: int = 8
    max_attempts: int = MAX_ATTEMPTS
    patience: float = 120.0
    sleep: Callable[[float], None] = time.sleep
    clock: Callable[[], float] = time.time
    pauses: dict = field(default_factory=lambda: dict(PAUSE_AFTER))

    def _send(self, query: str, pause: float) -> dict:
        held = self.journal.held_until() - self.clock() if self.journal else 0.0
        if (wait := max(pause, held)) > 0:
            self.sleep(wait)
        try:
            reply = _reply(*self.call(query))
        except Exception:
            reply = _reply("error")
        if self.journal and reply["outcome"] == "quota":
            self.journal.hold(self.clock() + self.pauses.get("quota", 0.0))
        return reply

    def _of_other_task(self, query: str, attempt: int) -> dict:
        """The reply to a call that another task makes, or made before it was lost."""
        waited = 0.0
        while waited < self.patience:
            if reply := self.journal.get(query, attempt):
                return reply
            self.sleep(POLL_SECONDS)
            waited += POLL_SECONDS
        return _reply("timeout")

    def _calls(self, query: str) -> Iterator[dict]:
        previous = None
        for attempt in range(1, self.max_attempts + 1):
            reply = self.journal.get(query, attempt) if self.journal else None
            if reply is None:
                if self.journal and not self.journal.claim(query, attempt):
                    reply = self._of_other_task(query, attempt)
                else:
                    reply = self._send(query, self.pauses.get(previous["outcome"], 0.0) if previous else 0.0)
                if self.journal:
                    self.journal.put(query, attempt, reply)
            yield {"query": query, "reply_id": attempt, **reply}
            if reply["outcome"] in TERMINAL:
                return
            previous = reply

    def _run(self, batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = [r for q in batch["query"] for r in self._calls(q)]
            yield pd.DataFrame(rows, columns=[f.name for f in CALL_LOG_SCHEMA.fields])

    def call_log(self, queries: DataFrame) -> DataFrame:
        q = queries.select("query").distinct().repartition(self.partitions, "query")
        return q.mapInPandas(self._run, CALL_LOG_SCHEMA)


def geocode_queries(queries: DataFrame, service, answered: DataFrame | None = None,
                    max_attempts: int = MAX_ATTEMPTS) -> DataFrame:
    """Resolve each distinct query once; queries already in ``answered`` are not sent again.

    Every query sent gets a result row, also when the service returned
    nothing for it (outcome incomplete, no calls), so a later run does not
    send it again.
    """
    todo = queries.select("query").where(F.col("query").isNotNull()).distinct()
    if answered is not None:
        todo = todo.join(answered.select("query"), "query", "left_anti")
    resolved = resolve_replies(service.call_log(todo), max_attempts)
    return todo.join(resolved, "query", "left").select(
        "query", F.coalesce("calls_used", F.lit(0)).alias("calls_used"),
        F.coalesce("outcome", F.lit("incomplete")).alias("outcome"), "latitude", "longitude")


def answer_queries(queries: DataFrame, service, answered_path: str, at_once: int = QUERIES_AT_ONCE) -> DataFrame:
    """Ask the service for the queries that answered_path has no result for; returns all results kept there.

    Queries are sent in slices of about ``at_once``, or in as many as the
    service allows, and the results of each are kept before the next, so a
    later run goes on from there.  The queries still to be sent are found once
    for all slices.
    """
    spark = queries.sparkSession
    answered = read_results(spark, answered_path)
    todo = queries.select("query").where(F.col("query").isNotNull()).distinct()
    if answered is not None:
        todo = todo.join(answered.select("query"), "query", "left_anti")
    todo = materialize(todo)
    slices = max(1, -(-todo.count() // at_once))
    if service.most_slices:
        slices = min(slices, service.most_slices)
    for i in range(slices):
        part = todo.where(F.pmod(F.xxhash64("query"), F.lit(slices)) == i)
        geocode_queries(part, service).write.mode("append").parquet(answered_path)
    return read_results(spark, answered_path)


def location_queries(locations: DataFrame) -> DataFrame:
    """Non-primary locations with the query text sent to the service."""
    return (locations.where(F.col("education_sector") != "primary")
            .withColumn("geocode_query", TX.geocode_query("full_address", "postcode_vest",
                                                          "naam_plaats_vest", "provincie_vest")))


def attach_results(located: DataFrame, results: DataFrame) -> DataFrame:
    """Join per-query results back to locations by exact query text; no result gives nulls."""
    r = results.select(F.col("query").alias("geocode_query"), "latitude", "longitude")
    return located.join(r, "geocode_query", "left")


def geocode_gazetteer(locations: DataFrame, gazetteer: DataFrame) -> DataFrame:
    """Coordinates from a gazetteer of earlier answers, by standardised query text.

    Among gazetteer rows with the same non-empty standardised query the one
    with the highest id wins, even with null coordinates; a miss gives nulls.
    The gazetteer is reduced to one row per key first (partial aggregation),
    so the join never multiplies location rows.
    """
    loc = location_queries(locations).withColumn("_key", TX.standardize_address("geocode_query"))
    gz = (gazetteer.withColumn("_key", TX.standardize_address("geocode_query"))
          .where(F.col("_key") != "")
          .groupBy("_key")
          .agg(F.max(F.struct("geo_id", "latitude", "longitude")).alias("_g")))
    out = loc.join(gz, "_key", "left")
    return out.select("line_no", F.col("_g.latitude").alias("latitude"),
                      F.col("_g.longitude").alias("longitude"),
                      F.col("_g.geo_id").alias("matched_geo_id"))
