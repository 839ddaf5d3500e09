"""The register audit and the counts of the sector tables, kept current from the change feed.

A report is a table of counts.  A batch of changes adds the counts of its own
records to the audit.  In the sector tables a change can replace a record, whose
counts are then taken back.  How many institutions have no location can go
either way, so it is found anew for the institutions of the batch, from the
codes that each institution was seen with.  No step reads the register again.

Every batch leaves its own version of the counts, made from the one before.  A
batch that is repeated after a stop replaces its version and so counts once.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from schoolgrid.operators import reports
from schoolgrid.operators.profile import institutions_without_locations
from schoolgrid.session import Folder, bounded_broadcast
from schoolgrid.streaming import changes as CH

WITHOUT_LOCATIONS = "without_locations"
SECTOR_SECTIONS = ["location_type", "function_type", "temporal_status"]
# Number of the version made from the register alone, before the first batch.
BEGINNING = -1


def _times(cells: DataFrame, factor: int) -> DataFrame:
    return cells.select(*reports.LONG_COLUMNS[:-1], (F.col("value") * factor).alias("value"))


class RegisterAudit:
    """The counts under ``root``, and the store of the sector tables that they describe."""

    def __init__(self, spark: SparkSession, root: str, store: CH.SectorStore, book: DataFrame, as_of: _dt.date):
        self.spark, self.root, self.store, self.as_of = spark, root, store, as_of
        self.book = bounded_broadcast(book)

    def _write(self, cells: list[DataFrame], seen: DataFrame, batch_id: int) -> None:
        every = cells[0]
        for more in cells[1:]:
            every = every.unionByName(more)
        seen.write.mode("overwrite").parquet(f"{self.root}/institutions/batch_id={batch_id}")
        total = every.groupBy(*reports.LONG_COLUMNS[:-1]).agg(F.sum("value").alias("value")).where("value != 0")
        total.write.mode("overwrite").parquet(f"{self.root}/counts/{batch_id}")

    def _lonely(self, seen: DataFrame) -> DataFrame:
        found = institutions_without_locations(seen, self.book)
        null = F.lit(None).cast("string")
        return found.select(F.lit(WITHOUT_LOCATIONS).alias("section"), "sector", null.alias("key1"), null.alias("key2"),
                            F.col("institutions").alias("value"))

    def initialize(self, register: DataFrame) -> None:
        """Count the register and the stored sector tables once."""
        seen = register.select("nr_administratie", "code_soort").distinct()
        cells = [reports.audit_cells(register, self.book), self._lonely(seen), reports.sector_summary(self.store.read())]
        self._write(cells, seen, BEGINNING)

    def add(self, accepted: DataFrame, batch_id: int) -> None:
        """Merge a batch of accepted changes into the sector tables and bring the counts up to date."""
        before, after = self.store.merge(CH.change_locations(accepted, self.book, self.as_of), batch_id)
        new = accepted.select("nr_administratie", "code_soort").distinct()
        known = (self.spark.read.parquet(f"{self.root}/institutions").where(F.col("batch_id") < batch_id)
                 .join(new.select("nr_administratie"), "nr_administratie", "left_semi").select(*new.columns))
        cells = [self.spark.read.parquet(f"{self.root}/counts/{batch_id - 1}"), reports.audit_cells(accepted, self.book),
                 _times(self._lonely(known), -1), self._lonely(known.unionByName(new)),
                 _times(reports.sector_summary(before), -1), reports.sector_summary(after)]
        self._write(cells, new, batch_id)

    def report(self) -> DataFrame:
        """The audit and the sector counts after the last finished batch, in long form."""
        done = [int(p.rsplit("/", 1)[-1]) for p in Folder(self.spark, f"{self.root}/counts").children()
                if Folder(self.spark, p).has("_SUCCESS")]
        counts = self.spark.read.parquet(f"{self.root}/counts/{max(done)}")
        of_sectors, lonely = F.col("section").isin(SECTOR_SECTIONS), F.col("section") == WITHOUT_LOCATIONS
        audit = reports.complete_audit(counts.where(~of_sectors & ~lonely),
                                       counts.where(lonely).select("sector", F.col("value").alias("institutions")), self.book)
        return audit.unionByName(counts.where(of_sectors))


def stream_audit(spark: SparkSession, source: str, audit: RegisterAudit, root: str, checkpoint: str,
                 max_files_per_trigger: int | None = None) -> CH.FeedFolders:
    """Keep an initialized audit current as the feed streams in; rejected changes go to quarantine."""
    folders = CH.FeedFolders(root)

    def handle(batch: DataFrame, batch_id: int) -> None:
        accepted, marked = folders.write_batch(batch, batch_id)
        audit.add(accepted, batch_id)
        marked.unpersist()

    CH.run_stream(CH.first_deliveries(CH.read_feed(spark, source, max_files_per_trigger)), handle, checkpoint)
    return folders
