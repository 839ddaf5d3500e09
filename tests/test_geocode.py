"""Geocoding: reply rules, a scripted live service with pauses and retries, resuming."""

from __future__ import annotations

import os
import threading
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import functions as F

from schoolgrid.operators import geocode
from schoolgrid.plans import jobs
from schoolgrid.queries import Inputs

LOG = "query string, reply_id long, outcome string, latitude double, longitude double"


def resolve(spark, rows):
    return {r.query: (r.calls_used, r.outcome, r.latitude) for r in
            geocode.resolve_replies(spark.createDataFrame(rows, LOG)).collect()}


def test_reply_rules(spark):
    rows = [
        ("a", 1, "timeout", None, None), ("a", 2, "timeout", None, None), ("a", 3, "ok", 52.0, 4.0),
        ("b", 4, "error", None, None), ("b", 5, "ok", 1.0, 1.0),
        ("c", 6, "empty", None, None), ("c", 7, "quota", None, None), ("c", 8, "empty", None, None),
        ("c", 9, "ok", 2.0, 2.0),
        ("d", 10, "timeout", None, None),
        ("e", 12, "ok", 3.0, 3.0), ("e", 11, "empty", None, None),
    ]
    assert resolve(spark, rows) == {
        "a": (3, "ok", 52.0), "b": (1, "error", None), "c": (3, "exhausted", None),
        "d": (1, "incomplete", None), "e": (2, "ok", 3.0)}


class ScriptedService:
    """A made-up service answering from a per-query script; counts calls in a file per query."""

    def __init__(self, folder, scripts):
        self.folder = folder
        self.scripts = scripts

    def __call__(self, query):
        path = os.path.join(self.folder, query)
        n = int(open(path).read()) if os.path.exists(path) else 0
        with open(path, "w") as f:
            f.write(str(n + 1))
        outcome = self.scripts[query][n]
        if outcome == "raise":
            raise RuntimeError("service failure")
        return (outcome, 52.0, 4.0) if outcome == "ok" else (outcome, None, None)


class PauseLog:
    def __init__(self, folder):
        self.path = os.path.join(folder, "pauses")

    def __call__(self, seconds):
        with open(self.path, "a") as f:
            f.write(f"{seconds}\n")


def test_live_service_with_journal(spark, scratch):
    calls = os.path.join(scratch, "calls")
    os.makedirs(calls)
    scripts = {"q1": ["timeout", "timeout", "ok"], "q2": ["raise"], "q3": ["quota", "empty", "empty"]}
    service = geocode.LiveService(ScriptedService(calls, scripts), journal=geocode.CallJournal(f"{scratch}/journal"),
                                  partitions=2, sleep=PauseLog(scratch))
    queries = spark.createDataFrame([("q1",), ("q2",), ("q3",), ("q1",)], "query string")
    got = {r.query: (r.calls_used, r.outcome, r.latitude)
           for r in geocode.geocode_queries(queries, service).collect()}
    assert got == {"q1": (3, "ok", 52.0), "q2": (1, "error", None), "q3": (3, "exhausted", None)}
    counts = {q: int(open(os.path.join(calls, q)).read()) for q in scripts}
    assert counts == {"q1": 3, "q2": 1, "q3": 3}
    pauses = open(os.path.join(scratch, "pauses")).read()
    assert {1.0, 60.0} <= set(map(float, pauses.split())) or pauses.split().count("60.0") == 1
    # Running again (as a retried task would) reads the journal instead of calling.
    again = {r.query: r.outcome for r in geocode.geocode_queries(queries, service).collect()}
    assert again == {"q1": "ok", "q2": "error", "q3": "exhausted"}
    assert {q: int(open(os.path.join(calls, q)).read()) for q in scripts} == counts
    # Replies read back from the journal need no pause either.
    assert open(os.path.join(scratch, "pauses")).read() == pauses


def test_a_call_whose_reply_was_lost_is_not_made_again(spark, scratch):
    calls = os.path.join(scratch, "calls")
    os.makedirs(calls)
    journal = geocode.CallJournal(f"{scratch}/journal")
    assert journal.claim("q1", 1)  # as a task does that is then lost
    service = geocode.LiveService(ScriptedService(calls, {"q1": ["ok"]}), journal=journal, patience=1, sleep=PauseLog(scratch))
    got = geocode.geocode_queries(spark.createDataFrame([("q1",)], "query string"), service).collect()
    assert [(r.calls_used, r.outcome) for r in got] == [(2, "ok")]
    assert open(os.path.join(calls, "q1")).read() == "1"


class CountedReplies(geocode.RecordedService):
    """Recorded replies that stop the job after some slices and remember which queries were sent."""

    def __init__(self, replies, slices):
        super().__init__(replies)
        self.left, self.sent = slices, []

    def call_log(self, queries):
        if not self.left:
            raise RuntimeError("stopped")
        self.left -= 1
        self.sent += [r.query for r in queries.collect()]
        return super().call_log(queries)


def test_a_stopped_geocoding_job_goes_on_from_its_answers(spark, small_dir, scratch):
    t = Inputs(spark, small_dir)
    locations, replies = t.shared_locations(), t.replies()
    first, second = CountedReplies(replies, 2), CountedReplies(replies, 1_000)
    with pytest.raises(RuntimeError, match="stopped"):
        jobs.geocode_locations(locations, first, f"{scratch}/out", at_once=8)
    done = jobs.geocode_locations(locations, second, f"{scratch}/out", at_once=8)
    sent = first.sent + second.sent
    assert first.sent and second.sent and len(sent) == len(set(sent))
    assert done.locations.count() == locations.where("education_sector != 'primary'").count()


def test_a_record_of_replies_is_read_a_few_times_however_many_queries(spark, scratch):
    # Made-up queries and replies.
    replies = spark.createDataFrame([(f"q{i}", i, "ok", 52.0, 4.0) for i in range(60)], LOG)
    service = CountedReplies(replies, 1_000)
    queries = replies.select("query")
    found = geocode.answer_queries(queries, service, f"{scratch}/answers", at_once=2)
    assert sorted(service.sent) == sorted(r.query for r in found.collect()) == sorted(f"q{i}" for i in range(60))
    assert 1 < 1_000 - service.left <= 4


class Clock:
    """A made-up clock that only sleeping moves."""

    def __init__(self):
        self.now, self.slept = 1000.0, []

    def __call__(self):
        return self.now

    def sleep(self, seconds):
        self.slept.append(seconds)
        self.now += seconds


def test_a_quota_reply_makes_every_task_wait(scratch):
    scripts = {"q1": ["quota", "ok"], "q2": ["timeout", "ok"]}
    clock = Clock()
    os.makedirs(f"{scratch}/calls")
    tasks = [geocode.LiveService(ScriptedService(f"{scratch}/calls", scripts), geocode.CallJournal(f"{scratch}/journal"),
                                 sleep=clock.sleep, clock=clock) for _ in range(2)]
    first, second = tasks[0]._calls("q1"), tasks[1]._calls("q2")
    assert next(first)["outcome"] == "quota" and not clock.slept
    assert next(second)["outcome"] == "timeout" and clock.slept == [60.0]
    assert next(first)["outcome"] == "ok" and next(second)["outcome"] == "ok"
    assert clock.slept == [60.0, 60.0, 1.0]


def test_two_copies_of_a_task_make_each_call_once(scratch):
    os.makedirs(f"{scratch}/calls")
    queries = [f"q{i}" for i in range(40)]
    service = ScriptedService(f"{scratch}/calls", {q: ["empty", "ok"] for q in queries})
    together = threading.Barrier(4)

    def copy(_):
        live = geocode.LiveService(service, geocode.CallJournal(f"{scratch}/journal"))
        together.wait()
        return [(r["query"], r["reply_id"], r["outcome"]) for q in queries for r in live._calls(q)]

    with ThreadPoolExecutor(4) as pool:
        results = list(pool.map(copy, range(4)))
    assert results == [[(q, k, o) for q in queries for k, o in ((1, "empty"), (2, "ok"))]] * 4
    assert {open(f"{scratch}/calls/{q}").read() for q in queries} == {"2"}


def test_answered_queries_are_not_sent_again(spark, small_dir):
    t = Inputs(spark, small_dir)
    replies = t.replies()
    service = geocode.RecordedService(replies)
    queries = replies.select("query").distinct()
    first = geocode.geocode_queries(queries, service)
    answered = first.orderBy("query").limit(10)
    rest = geocode.geocode_queries(queries, service, answered)
    assert rest.count() == queries.count() - 10
    assert rest.join(answered, "query").count() == 0


def test_gazetteer_join_keeps_every_location(spark, small_dir):
    t = Inputs(spark, small_dir)
    locs = t.locations()
    out = geocode.geocode_gazetteer(locs, t.geocoded())
    n = locs.where(F.col("education_sector") != "primary").count()
    assert out.count() == n == out.select("line_no").distinct().count()
