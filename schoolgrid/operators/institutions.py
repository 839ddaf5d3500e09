"""One history per institution, from its overlapping register records, and the moves it tells of.

On every day the newest of the records valid then speaks for the institution.
Records are read in the order of their begin dates with a stack of those that
can still speak: a newer record silences all that end no later than it does.
So a task needs little memory, also for an institution with very many records.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from schoolgrid.functions import dates as D
from schoolgrid.functions import text as TX
from schoolgrid.functions.geo import distance_km, in_country
from schoolgrid.operators import classify as C
from schoolgrid.session import materialize

INSTITUTION = ["nr_administratie", "code_soort"]
# Day number that stands for no end.
NO_END = (_dt.date(9999, 12, 31) - _dt.date(1970, 1, 1)).days
HISTORY_COLUMNS = ["line_no", "valid_from", "valid_to", *INSTITUTION, "naam_volledig", "full_address", "postcode_vest",
                   "naam_plaats_vest", "provincie_vest"]


class _Speakers:
    """The records of one institution that can still speak, the one that does on top."""

    def __init__(self):
        self.stack: list[tuple[int, int]] = []  # last day and line number
        self.new: list[tuple[int, int]] = []  # records that begin on self.day
        self.day = 0

    def until(self, day: int) -> Iterator[tuple[int, int, int]]:
        """Line number, first and last day of each run of days before this one; then go on from this day."""
        if self.new:
            last = self.new[-1][0]
            self.stack = [s for s in self.stack if s[0] > last] + self.new[::-1]
            self.new = []
        while self.stack and self.day < day:
            end, line_no = self.stack[-1]
            last = min(end, day - 1)
            yield line_no, self.day, last
            self.day = last + 1
            while self.stack and self.stack[-1][0] < self.day:
                self.stack.pop()
        self.day = day
        while self.stack and self.stack[-1][0] < day:
            self.stack.pop()

    def add(self, end: int, line_no: int) -> None:
        """A record that begins today; those of one day come in the order of their line numbers."""
        if not self.new or end > self.new[-1][0]:
            self.new.append((end, line_no))


def _runs(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Runs of days with the same record; rows are sorted by institution, begin and line number."""
    institution, speakers = None, _Speakers()
    for frame in frames:
        found = []
        for *name, begin, end, line_no in frame.itertuples(index=False, name=None):
            if name != institution:
                found += speakers.until(NO_END + 1)
                institution, speakers = name, _Speakers()
            if begin != speakers.day:
                found += speakers.until(begin)
            speakers.add(end, line_no)
        yield pd.DataFrame(found, columns=["line_no", "first", "last"])
    yield pd.DataFrame(list(speakers.until(NO_END + 1)), columns=["line_no", "first", "last"])


def institution_histories(register: DataFrame, book: DataFrame) -> DataFrame:
    """One row per institution and longest run of days with the same governing record.

    An institution is an id with an institution code.  On each day the record
    with the latest begin date governs, the first in file order among equals;
    days without a valid record have no row.  valid_to is null without an end.
    Records without a begin date, or that end before they begin, are left out.
    """
    codes = C.checked_book(book.where(~F.col("is_location")).select(F.col("code").alias("code_soort")))
    end = D.open_end(D.parse_dmy("dt_einde_record"))
    records = (register.where("nr_administratie IS NOT NULL").join(codes, "code_soort", "left_semi")
               .withColumns({"begin": F.unix_date(D.parse_dmy("dt_begin_record")), "end": F.coalesce(F.unix_date(end), F.lit(NO_END))})
               .where("begin IS NOT NULL AND end >= begin"))
    # Of records with the same days only the first can ever govern.
    first = records.groupBy(*INSTITUTION, "begin", "end").agg(F.min("line_no").alias("line_no"))
    in_order = first.repartition(*INSTITUTION).sortWithinPartitions(*INSTITUTION, "begin", "line_no")
    runs = in_order.mapInPandas(_runs, "line_no long, first int, last int")
    day = lambda c: F.date_from_unix_date(c)
    fields = records.select("line_no", *INSTITUTION, "naam_volledig",
                            TX.build_address("naam_straat_vest", "nr_huis_vest", "nr_huis_toev_vest").alias("full_address"),
                            TX.clean_postcode("postcode_vest").alias("postcode_vest"), "naam_plaats_vest", "provincie_vest")
    return (runs.join(fields, "line_no").withColumns({
        "valid_from": day("first"), "valid_to": F.when(F.col("last") < NO_END, day("last"))}).select(*HISTORY_COLUMNS))


def institution_moves(histories: DataFrame, book: DataFrame, lookup: DataFrame) -> DataFrame:
    """When each institution moved to another address, and how far; one row per move.

    Periods without an address or postcode are skipped.  A return to an earlier
    address is a move.  The distance is null where the lookup has no place
    within the country for either address.  The periods of an institution
    don't overlap, so there are never more of them than days.
    """
    at = F.struct(F.col("address_key").alias("address_key"), F.col("postcode_vest").alias("postcode"))
    in_time = Window.partitionBy(*INSTITUTION).orderBy("valid_from")
    stays = (histories.withColumn("address_key", TX.standardize_address("full_address"))
             .where("address_key != '' AND postcode_vest != ''").withColumn("to", at).withColumn("from", F.lag("to").over(in_time)))
    sectors = C.checked_book(book.select(F.col("code").alias("code_soort"), F.col("sector_split").alias("education_sector")))
    moves = stays.where(F.col("from") != F.col("to")).join(sectors, "code_soort")
    places = materialize(lookup.where(in_country("latitude", "longitude")).select(
        "education_sector", F.struct("address_key", "postcode").alias("key"), F.struct("latitude", "longitude").alias("place")))
    for side in ("from", "to"):
        moves = moves.join(places.select("education_sector", F.col("key").alias(side), F.col("place").alias(f"{side}_place")),
                           ["education_sector", side], "left")
    return moves.select(*INSTITUTION, F.col("valid_from").alias("moved_on"),
                        *[F.col(f"{side}.{c}").alias(f"{side}_{c}") for side in ("from", "to") for c in ("address_key", "postcode")],
                        distance_km(F.col("from_place"), F.col("to_place")).alias("distance_km"))
