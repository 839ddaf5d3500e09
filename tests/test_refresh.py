"""The refreshed map: a run that fails in one sector, goes on by its folder, and ends with the right points."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from schoolgrid.functions import text as TX
from schoolgrid.operators import dedupe, geocode, matching
from schoolgrid.plans.refresh import refresh_map_points
from schoolgrid.queries import AS_OF, Inputs
from schoolgrid.streaming import changes as CH


class FailsAtFirst(geocode.RecordedService):
    """Recorded replies that note every query sent; the first call fails."""

    def __init__(self, replies):
        super().__init__(replies)
        self.sent, self.calls = [], 0

    def call_log(self, queries):
        self.calls += 1
        if self.calls == 1:
            raise ConnectionError("service is down")
        self.sent += [r["query"] for r in queries.collect()]
        return super().call_log(queries)


def test_refresh_goes_on_after_a_failed_sector(spark, mid_dir, scratch):
    t = Inputs(spark, mid_dir)
    lookup, service = t.shared_lookup(), FailsAtFirst(t.replies())
    run = lambda: refresh_map_points(t.locations(), t.changes(), t.book(), lookup, service, scratch, AS_OF)
    with pytest.raises(ExceptionGroup):
        run()
    assert len([n for n in os.listdir(os.path.join(scratch, "map_points")) if "=" in n]) == 3
    points = run().collect()
    assert len(service.sent) == len(set(service.sent)) > 0

    # The sector tables recomputed from all records, with an id for every row.
    accepted = CH.distinct_changes(t.changes()).where(CH.rejection_reason().isNull())
    register = dedupe.split_by_sector(t.clean(), t.book()).withColumn("change_id", F.lit(None).cast("long"))
    rows = dedupe.keep_latest(register.select(*CH.STORE_COLUMNS).unionByName(CH.change_locations(accepted, t.book(), AS_OF)))
    rows = rows.withColumn("was_change", F.col("line_no").isNull()).withColumn("line_no", F.coalesce("line_no", -1 - F.col("change_id")))
    query = TX.geocode_query("full_address", "postcode_vest", "naam_plaats_vest", "provincie_vest")
    matches = {r.line_no: r for r in matching.match_cascade(rows, lookup).collect()}
    answers = {r["query"]: (r.latitude, r.longitude) for r in geocode.resolve_replies(t.replies()).collect()}
    before = {tuple(r) for r in t.locations().select(*dedupe.ADDRESS_KEY).collect()}
    want, unmatched = {}, set()
    for r in rows.withColumn("q", query).collect():
        key, match = (r.education_sector, r.full_address, r.postcode_cleaned), matches.get(r.line_no)
        if match is None:
            place = (None, None)
        elif match.match_method:
            place = (match.latitude, match.longitude)
        else:
            place = answers.get(r.q, (None, None))
            unmatched.add(r.q)
        kind = "new" if key not in before else "replaced" if r.was_change else "unchanged"
        want[key] = (None if r.was_change else r.line_no, r.change_id, kind, r.nr_administratie, *place)
    found = {(r.education_sector, r.full_address, r.postcode_cleaned): (
        r.line_no, r.change_id, r.change_kind, r.nr_administratie, r.latitude, r.longitude) for r in points}
    assert found == want and len(points) == len(want)
    assert set(service.sent) == unmatched
    assert {kind for _, _, kind, *_ in want.values()} == {"new", "replaced", "unchanged"}
    changed = spark.read.parquet(os.path.join(scratch, "change_list"))
    assert changed.count() == sum(w[2] != "unchanged" for w in want.values())

    # A third run sends nothing and changes nothing.
    sent = len(service.sent)
    assert sorted(map(str, run().collect())) == sorted(map(str, points)) and len(service.sent) == sent
