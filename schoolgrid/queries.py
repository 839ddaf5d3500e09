"""Named queries over a folder of input tables, each a function of (spark, data_dir).

``data_dir`` holds one Parquet table per input: ``org_register``,
``register_changes``, ``geocoded_addresses``, ``provider_replies``,
``programme_register`` and ``soort_codes`` (the code book).  Every query
reads whole tables and returns a DataFrame; the multi-step jobs also write
their stage tables and reports into a fresh folder under the session's
checkpoint folder.

Status and years are computed as of :data:`AS_OF`, the day of the register
extract.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from schoolgrid.functions import dates as D
from schoolgrid.functions import status as ST
from schoolgrid.functions import text as TX
from schoolgrid.functions.geo import in_country
from schoolgrid.operators import classify as C
from schoolgrid.operators import (
    cleaning, closures, coordinate_audit, dedupe, estimates, fuzzy, geocode, histories, institutions, lifetime, matching, places,
    profile, programmes, reports,
)
from schoolgrid.operators.nearest import nearest
from schoolgrid.plans import jobs, refresh, snapshots
from schoolgrid.session import materialize, run_folder
from schoolgrid.sources import tables as S
from schoolgrid.streaming import audit, changes

AS_OF = _dt.date(2025, 1, 21)


class Inputs:
    """The input tables of one data folder, read with their declared schemas."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.dir = data_dir.rstrip("/")
        self._shared_locations: DataFrame | None = None
        self._shared_lookup: DataFrame | None = None

    def path(self, name: str) -> str:
        return f"{self.dir}/{name}.parquet"

    def register(self) -> DataFrame:
        return S.read_register(self.spark, self.path("org_register"))

    def book(self) -> DataFrame:
        return S.read_codebook(self.spark, self.path("soort_codes"))

    def changes(self) -> DataFrame:
        return S.read_changes(self.spark, self.path("register_changes"))

    def geocoded(self) -> DataFrame:
        return S.read_geocoded(self.spark, self.path("geocoded_addresses"))

    def replies(self) -> DataFrame:
        return S.read_replies(self.spark, self.path("provider_replies"))

    def programmes(self) -> DataFrame:
        return S.read_programmes(self.spark, self.path("programme_register"))

    def clean(self) -> DataFrame:
        return cleaning.clean_organizations(self.register(), self.book(), AS_OF)

    def locations(self) -> DataFrame:
        return dedupe.sector_locations(self.clean(), self.book())

    def lifetimes(self) -> DataFrame:
        return lifetime.lifetime_fields(self.locations(), self.book(), AS_OF)

    def lookup(self) -> DataFrame:
        return matching.coordinate_lookup(self.geocoded())

    def shared_locations(self) -> DataFrame:
        """The sector tables computed once and kept, for queries that use them in several branches."""
        if self._shared_locations is None:
            self._shared_locations = materialize(self.locations())
        return self._shared_locations

    def shared_lookup(self) -> DataFrame:
        """The coordinate lookup computed once and kept."""
        if self._shared_lookup is None:
            self._shared_lookup = materialize(self.lookup())
        return self._shared_lookup

    def clean_programmes(self) -> DataFrame:
        return cleaning.clean_programmes(self.programmes(), AS_OF)


# Register profile -----------------------------------------------------------

def count_records(spark, data_dir):
    """Register rows in total, with a recognised code, a location code, or an unknown code."""
    t = Inputs(spark, data_dir)
    return profile.count_records(t.register(), t.book())


def value_counts(spark, data_dir):
    """How often each raw type code occurs (null codes left out)."""
    return profile.value_counts(Inputs(spark, data_dir).register(), "code_soort")


def group_sizes(spark, data_dir):
    """Clean register rows by sector and activity."""
    return profile.group_sizes(Inputs(spark, data_dir).clean(), ["education_sector", "is_active"])


def code_distribution(spark, data_dir):
    """Clean rows by code and function within each recognised sector."""
    return profile.code_distribution(Inputs(spark, data_dir).clean())


def crosstab(spark, data_dir):
    """Raw programme sector codes against mapped sectors, zero-filled, in long form."""
    return profile.crosstab(Inputs(spark, data_dir).clean_programmes(), "onderwijssector", "education_sector")


def null_profile(spark, data_dir):
    """Missing (null or blank) institution ids, type codes and postcodes."""
    return profile.null_profile(Inputs(spark, data_dir).register(),
                                ["nr_administratie", "code_soort", "postcode_vest"])


def distinct_values(spark, data_dir):
    """Distinct raw type codes, a missing code included."""
    return profile.distinct_values(Inputs(spark, data_dir).register(), "code_soort")


def unknown_codes(spark, data_dir):
    """Raw codes outside the code book, with their row counts."""
    t = Inputs(spark, data_dir)
    return profile.unknown_codes(t.register(), t.book())


def duplicates_removed(spark, data_dir):
    """Rows in, kept and removed by the latest-per-address selection, per sector."""
    t = Inputs(spark, data_dir)
    return dedupe.duplicates_removed(t.clean(), t.book())


def duplicate_addresses(spark, data_dir):
    """Address groups with more than one record per sector and the records they involve."""
    t = Inputs(spark, data_dir)
    return dedupe.duplicate_addresses(t.clean(), t.book())


# Column functions over the register ------------------------------------------

def _register_select(spark, data_dir, *cols):
    return Inputs(spark, data_dir).register().select("line_no", *cols)


def build_address(spark, data_dir):
    """Short address text of every register row, padding kept."""
    return _register_select(spark, data_dir, TX.build_address(
        "naam_straat_vest", "nr_huis_vest", "nr_huis_toev_vest").alias("full_address"))


def build_address_fallback(spark, data_dir):
    """Address text for stage tables without one: parts joined, the whole stripped."""
    return _register_select(spark, data_dir, TX.build_address_fallback(
        "naam_straat_vest", "nr_huis_vest", "nr_huis_toev_vest").alias("full_address"))


def clean_postcode(spark, data_dir):
    """Normalised postcode of every register row."""
    return _register_select(spark, data_dir, TX.clean_postcode("postcode_vest").alias("postcode_vest"))


def postcode_key(spark, data_dir):
    """Lower-case, space-free postcode key used to find duplicate addresses."""
    return _register_select(spark, data_dir, TX.postcode_key("postcode_vest").alias("postcode_cleaned"))


def geocode_query(spark, data_dir):
    """Query text for the geocoding service, for every clean register row."""
    c = Inputs(spark, data_dir).clean()
    return c.select("line_no", TX.geocode_query("full_address", "postcode_vest", "naam_plaats_vest",
                                                "provincie_vest").alias("geocode_query"))


def standardize_address(spark, data_dir):
    """Matching key of every register row's short address."""
    addr = TX.build_address("naam_straat_vest", "nr_huis_vest", "nr_huis_toev_vest")
    return _register_select(spark, data_dir, TX.standardize_address(addr).alias("address_key"))


def parse_dates_dmy(spark, data_dir):
    """The four register dates parsed strictly as day-month-year."""
    cols = ["dt_in_bedrijf", "dt_uit_bedrijf", "dt_begin_record", "dt_einde_record"]
    return _register_select(spark, data_dir, *[D.parse_dmy(c).alias(c) for c in cols])


def parse_dates_inferred(spark, data_dir):
    """The four register dates parsed day-first, then year-first."""
    cols = ["dt_in_bedrijf", "dt_uit_bedrijf", "dt_begin_record", "dt_einde_record"]
    return _register_select(spark, data_dir, *[D.parse_inferred(c).alias(c) for c in cols])


def decade_bucket(spark, data_dir):
    """Numeric opening and closing decade of every raw row (-1 when missing)."""
    return _register_select(
        spark, data_dir,
        D.decade_bucket(D.parse_dmy("dt_in_bedrijf")).alias("decade_opened"),
        D.decade_bucket(D.parse_dmy("dt_uit_bedrijf")).alias("decade_closed"))


def is_active(spark, data_dir):
    """Whether each register row is active on the extract day, from its closing date."""
    end = D.open_end(D.parse_dmy("dt_uit_bedrijf"))
    return _register_select(spark, data_dir, ST.is_active(end, AS_OF).alias("is_active"))


def temporal_status(spark, data_dir):
    """Active or Historical on the extract day, from the closing date."""
    end = D.open_end(D.parse_dmy("dt_uit_bedrijf"))
    return _register_select(spark, data_dir, ST.temporal_status(end, AS_OF).alias("temporal_status"))


def location_status(spark, data_dir):
    """Active, Closed or Unknown from the raw opening and closing texts."""
    return _register_select(spark, data_dir, ST.location_status_from_text(
        "dt_in_bedrijf", "dt_uit_bedrijf", AS_OF).alias("location_status"))


def audit_status(spark, data_dir):
    """Historical when any closing text is present, else Active."""
    return _register_select(spark, data_dir, ST.audit_status("dt_uit_bedrijf").alias("audit_status"))


# Classification --------------------------------------------------------------

def classify_organizations(spark, data_dir):
    """Cleaning-book sector and institution type of every register row."""
    t = Inputs(spark, data_dir)
    return C.classify_organizations(t.register(), t.book()).select(
        "line_no", "code_soort", "education_sector", "institution_type")


def filter_by_codes(spark, data_dir):
    """Register rows carrying one of the codes the splitting book files under vocational."""
    t = Inputs(spark, data_dir)
    return C.filter_by_sector_codes(t.register(), t.book(), "vocational").select("line_no", "code_soort")


def tag_sector_locations(spark, data_dir):
    """Splitting-book sector, location type and function type of recognised register rows."""
    t = Inputs(spark, data_dir)
    return C.tag_sector_locations(t.register(), t.book()).select(
        "line_no", "education_sector", "location_type", "function_type")


def facility_type(spark, data_dir):
    """Facility label of every clean register row, 'Other' when none applies."""
    t = Inputs(spark, data_dir)
    return C.facility_type(t.clean(), t.book()).select("line_no", "education_sector", "facility_type")


def audit_membership(spark, data_dir):
    """Register rows placed in every audit sector whose code list holds their code."""
    t = Inputs(spark, data_dir)
    return C.audit_membership(t.register(), t.book()).select("line_no", "audit_sector", "code_soort")


def map_programme_sector(spark, data_dir):
    """Each raw programme sector code, the sector it maps to, and its row count."""
    p = Inputs(spark, data_dir).programmes()
    return (p.groupBy("onderwijssector").agg(F.count(F.lit(1)).alias("rows"))
            .select("onderwijssector", C.map_programme_sector("onderwijssector").alias("education_sector"),
                    "rows"))


def programme_type(spark, data_dir):
    """Education type of every programme row."""
    p = Inputs(spark, data_dir).programmes()
    sector = C.map_programme_sector("onderwijssector")
    return p.select("opleidingscode", "onderwijssector", "soort_opleiding_mbo", "onderwijstype",
                    C.programme_type(sector, "soort_opleiding_mbo", "onderwijstype").alias("education_type"))


# Sector tables and lifetimes --------------------------------------------------

def sort_by_recency(spark, data_dir):
    """Recency rank of every recognised record within its address group."""
    t = Inputs(spark, data_dir)
    return dedupe.sort_by_recency(t.clean(), t.book())


def latest_per_address(spark, data_dir):
    """Kept record and size of every address group."""
    t = Inputs(spark, data_dir)
    return dedupe.latest_per_address(t.clean(), t.book())


def years_of_operation(spark, data_dir):
    """Years each sector location has operated, to one decimal."""
    loc = Inputs(spark, data_dir).locations()
    return loc.select("line_no", D.years_of_operation("dt_in_bedrijf", "dt_uit_bedrijf", AS_OF)
                      .alias("years_of_operation"))


def decade_label(spark, data_dir):
    """Opening and closing decade labels of sector locations."""
    loc = Inputs(spark, data_dir).locations()
    return loc.select("line_no", D.decade_label("dt_in_bedrijf").alias("decade_opened"),
                      D.decade_label("dt_uit_bedrijf").alias("decade_closed"))


def operation_period(spark, data_dir):
    """Period of operation text of sector locations."""
    loc = Inputs(spark, data_dir).locations()
    return loc.select("line_no", D.operation_period("dt_in_bedrijf", "dt_uit_bedrijf").alias("operation_period"))


def lifetime_fields(spark, data_dir):
    """Lifetime columns of every sector location."""
    life = Inputs(spark, data_dir).lifetimes()
    return life.select("line_no", "education_sector", "years_of_operation", "decade_opened", "decade_closed",
                       "facility_type", "location_status", "operation_period")


def address_quality(spark, data_dir):
    """Complete and incomplete addresses per sector."""
    return profile.address_quality(Inputs(spark, data_dir).locations())


def approx_distinct_institutions(spark, data_dir):
    """Sketch estimate of distinct institutions with a location record, per sector."""
    return profile.approx_distinct(Inputs(spark, data_dir).locations(), "education_sector",
                                   "nr_administratie", "institutions_estimate")


def approx_operation_years_quantiles(spark, data_dir):
    """Approximate quartiles of years of operation per sector."""
    return profile.approx_quartiles(Inputs(spark, data_dir).lifetimes(), "education_sector", "years_of_operation")


def mean_operation_years(spark, data_dir):
    """Mean of the rounded years of operation per sector."""
    return profile.mean_rounded(Inputs(spark, data_dir).lifetimes(), ["education_sector"],
                                "years_of_operation", "mean_years")


def ordered_distribution(spark, data_dir):
    """Facility types per sector by frequency, with rank."""
    return profile.ordered_distribution(Inputs(spark, data_dir).lifetimes(), "education_sector", "facility_type")


def sector_status_lifetimes(spark, data_dir):
    """Locations per sector and status, with mean years of operation."""
    return profile.sector_status_lifetimes(Inputs(spark, data_dir).lifetimes())


# Matching and geocoding --------------------------------------------------------

def coordinate_lookup(spark, data_dir):
    """The geocoded table reduced to one coordinate pair per sector, postcode and address key."""
    return Inputs(spark, data_dir).lookup()


def match_exact(spark, data_dir):
    """Exact standardised-address matches of non-primary locations."""
    t = Inputs(spark, data_dir)
    return matching.match_exact(t.locations(), t.lookup())


def match_fuzzy(spark, data_dir):
    """Edit-similarity matches (at least 85) for locations without an exact hit."""
    t = Inputs(spark, data_dir)
    return matching.match_fuzzy(t.shared_locations(), t.shared_lookup())


def best_candidate(spark, data_dir):
    """Most similar geocoded address of every non-primary location, no threshold."""
    t = Inputs(spark, data_dir)
    return matching.best_candidate(t.shared_locations(), t.shared_lookup())


def match_cascade(spark, data_dir):
    """Exact then fuzzy coordinates of non-primary locations, with method and score."""
    t = Inputs(spark, data_dir)
    return matching.match_cascade(t.shared_locations(), t.shared_lookup())


def attach_coordinates(spark, data_dir):
    """Coordinates for every sector location: matched outside primary, null in primary."""
    t = Inputs(spark, data_dir)
    return matching.attach_coordinates(t.shared_locations(), t.shared_lookup())


def match_quality_audit(spark, data_dir):
    """Locations per sector and match method, with coordinates and mean score."""
    t = Inputs(spark, data_dir)
    locs = t.shared_locations()
    m = matching.match_cascade(locs, t.shared_lookup())
    m = m.join(locs.select("line_no", "education_sector"), "line_no")
    return profile.match_quality_audit(m)


def geocode_gazetteer(spark, data_dir):
    """Coordinates of non-primary locations from a gazetteer, by standardised query text."""
    t = Inputs(spark, data_dir)
    return geocode.geocode_gazetteer(t.locations(), t.geocoded())


def geocode_with_provider(spark, data_dir):
    """Result of every query in the recorded replies of the geocoding service."""
    return geocode.resolve_replies(Inputs(spark, data_dir).replies())


def geocode_locations(spark, data_dir, job_dir=None):
    """Geocode non-primary locations through the (recorded) service and write the geocoded tables.

    Run again with the same job_dir, the job goes on from the answers it has.
    """
    t = Inputs(spark, data_dir)
    out = job_dir or run_folder(spark, "geocode_locations")
    sectors = jobs.sector_locations(t.clean(), t.book(), f"{out}/sectors")
    geo = jobs.geocode_locations(sectors.locations, geocode.RecordedService(t.replies()), f"{out}/geocoded",
                                 answered_path=f"{out}/answered_queries")
    return geo.locations


def match_fuzzy_weighted(spark, data_dir):
    """Weighted token-score match of non-primary locations against the geocoded query texts."""
    t = Inputs(spark, data_dir)
    return fuzzy.match_weighted(t.locations(), t.geocoded())


def score_candidate_pairs(spark, data_dir):
    """Weighted token score of each geocoded row's short address against its query text."""
    g = Inputs(spark, data_dir).geocoded()
    return fuzzy.score_pairs(g.select("geo_id", F.col("full_address").alias("left"),
                                      F.col("geocode_query").alias("right")))


# Jobs ----------------------------------------------------------------------------

def clean_organizations(spark, data_dir):
    """Clean the register and write the clean table, unknown-code warning and summary."""
    t = Inputs(spark, data_dir)
    out = run_folder(spark, "clean_organizations")
    return jobs.clean_organizations(spark, t.path("org_register"), t.book(), out, AS_OF).clean


def organization_summary(spark, data_dir):
    """Summary of the clean register in long form."""
    return reports.organization_summary(Inputs(spark, data_dir).clean())


def clean_programmes(spark, data_dir):
    """Clean the programme file and write the clean table and its summary."""
    t = Inputs(spark, data_dir)
    out = run_folder(spark, "clean_programmes")
    return jobs.clean_programmes(spark, t.path("programme_register"), out, AS_OF)[0]


def programme_summary(spark, data_dir):
    """Summary of the clean programme file in long form."""
    return reports.programme_summary(Inputs(spark, data_dir).clean_programmes())


def sector_locations(spark, data_dir):
    """Write the per-sector location tables with their reports; return the tables."""
    t = Inputs(spark, data_dir)
    out = run_folder(spark, "sector_locations")
    return jobs.sector_locations(t.clean(), t.book(), out).locations


def sectors_from_register_files(spark, path, book_path):
    """Load register files as delivered and split them into sector tables; return the tables."""
    out = run_folder(spark, "sectors_from_register_files")
    return jobs.sectors_from_files(spark, path, S.read_codebook(spark, book_path), out, AS_OF)


def sector_summary(spark, data_dir):
    """Summary of the sector tables in long form."""
    return reports.sector_summary(Inputs(spark, data_dir).locations())


def refine_locations(spark, data_dir):
    """Build, write and export the map points of all four sectors."""
    t = Inputs(spark, data_dir)
    out = run_folder(spark, "refine_locations")
    return jobs.refine_locations(t.shared_locations(), t.book(), t.shared_lookup(), out, AS_OF).points


def refined_summary(spark, data_dir):
    """Summary of the map points in long form."""
    t = Inputs(spark, data_dir)
    return reports.refined_summary(jobs.refine(t.shared_locations(), t.book(), t.shared_lookup(), AS_OF))


def geocode_coverage(spark, data_dir):
    """Map points with and without coordinates per non-primary sector."""
    t = Inputs(spark, data_dir)
    return profile.geocode_coverage(jobs.refine(t.shared_locations(), t.book(), t.shared_lookup(), AS_OF))


def export_gis_points(spark, data_dir):
    """Primary map points exported as CSV in the 16-column layout, read back from the CSV."""
    t = Inputs(spark, data_dir)
    out = run_folder(spark, "export_gis_points")
    points = jobs.refine(t.locations(), t.book(), None, AS_OF).where(F.col("education_sector") == "primary")
    path = f"{out}/primary"
    S.write_csv(points.select(*jobs.EXPORT_COLUMNS), path)
    return jobs.read_export(spark, path, with_coordinates=False)


def audit_codes(spark, data_dir):
    """Code, status and province counts per audit sector."""
    t = Inputs(spark, data_dir)
    return reports.audit_codes(t.register(), t.book())


def audit_relationships(spark, data_dir):
    """Institution-location relationships of the raw register."""
    t = Inputs(spark, data_dir)
    return reports.audit_relationships(t.register(), t.book())


def audit_decades(spark, data_dir):
    """Raw rows by opening and closing decade and code."""
    return reports.audit_decades(Inputs(spark, data_dir).register())


def audit_register(spark, data_dir):
    """The three register audits in one report, written to the run folder."""
    t = Inputs(spark, data_dir)
    out = run_folder(spark, "audit_register")
    return jobs.audit_register(spark, t.path("org_register"), t.book(), out)


def institutions_without_locations(spark, data_dir):
    """Institution ids per sector that appear on no location record."""
    t = Inputs(spark, data_dir)
    return profile.institutions_without_locations(t.register(), t.book())


def register_to_map_points(spark, data_dir, job_dir=None):
    """The whole chain from raw register to map points, geocoding through the recorded service.

    Run again with the same job_dir, the job repeats no finished stage.
    """
    t = Inputs(spark, data_dir)
    result = jobs.register_to_map_points(spark, t.path("org_register"), t.path("soort_codes"), geocode.RecordedService(t.replies()),
                                         job_dir or run_folder(spark, "register_to_map_points"), AS_OF)
    return result.all_points()


def yearly_map_points(spark, data_dir, job_dir=None):
    """The map as the register described it at the end of each year from 2012 to 2022.

    Run again with the same job_dir, the job repeats no finished stage.
    """
    t = Inputs(spark, data_dir)
    days = [_dt.date(year, 12, 31) for year in range(2012, 2023)]
    return snapshots.snapshot_map_points(spark, t.path("org_register"), t.path("soort_codes"), geocode.RecordedService(t.replies()),
                                         job_dir or run_folder(spark, "yearly_map_points"), days)


# Change feed ---------------------------------------------------------------------

def _feed(t: Inputs) -> str:
    """The change feed as a stream source: every register_changes file of the folder."""
    return f"{t.dir}/register_changes*.parquet"


def ingest_register_changes(spark, data_dir):
    """Stream the change feed, drop repeated deliveries, quarantine invalid changes; accepted changes."""
    t = Inputs(spark, data_dir)
    out = run_folder(spark, "ingest_register_changes")
    folders = changes.ingest_changes(spark, _feed(t), f"{out}/feed", f"{out}/checkpoint")
    return folders.accepted(spark)


def incremental_register_audit(spark, data_dir):
    """The register audit and the sector counts, kept current while the change feed streams in."""
    t = Inputs(spark, data_dir)
    out = run_folder(spark, "incremental_register_audit")
    kept = audit.RegisterAudit(spark, f"{out}/audit", _store(spark, t, out), t.book(), AS_OF)
    kept.initialize(t.register())
    audit.stream_audit(spark, _feed(t), kept, f"{out}/feed", f"{out}/checkpoint")
    return kept.report()


def late_changes(spark, data_dir):
    """Changes whose extract time is earlier than that of a change delivered before them."""
    return changes.flag_late_changes(Inputs(spark, data_dir).changes())


def daily_change_counts(spark, data_dir):
    """Changes per extract day from the streamed feed: all, accepted and late."""
    t = Inputs(spark, data_dir)
    out = run_folder(spark, "daily_change_counts")
    folders = changes.ingest_changes(spark, _feed(t), f"{out}/feed", f"{out}/checkpoint")
    accepted = folders.accepted(spark)
    every = accepted.unionByName(folders.quarantine(spark).drop("reject_reason"))
    return changes.daily_change_counts(every, accepted)


def _store(spark, t: Inputs, out: str) -> changes.SectorStore:
    store = changes.SectorStore(spark, f"{out}/sector_tables")
    store.initialize(t.locations())
    return store


def incremental_sector_locations(spark, data_dir):
    """Sector tables kept current while the change feed streams in; the final tables."""
    t = Inputs(spark, data_dir)
    out = run_folder(spark, "incremental_sector_locations")
    store = _store(spark, t, out)
    changes.stream_sector_updates(spark, _feed(t), store, t.book(), AS_OF, f"{out}/feed", f"{out}/checkpoint")
    return store.table()


def upsert_sector_locations(spark, data_dir):
    """All changes merged into the stored sector tables as one batch."""
    t = Inputs(spark, data_dir)
    out = run_folder(spark, "upsert_sector_locations")
    store = _store(spark, t, out)
    changes.upsert_changes(store, t.changes(), t.book(), AS_OF, changes.FeedFolders(f"{out}/feed"), batch_id=0)
    return store.table()


def stream_geocode_new_addresses(spark, data_dir):
    """Non-primary addresses the streamed changes add, geocoded through the (recorded) service."""
    t = Inputs(spark, data_dir)
    out = run_folder(spark, "stream_geocode_new_addresses")
    store = _store(spark, t, out)
    geocoder = changes.NewAddressGeocoder(spark, geocode.RecordedService(t.replies()), f"{out}/answered")
    changes.stream_sector_updates(spark, _feed(t), store, t.book(), AS_OF, f"{out}/feed", f"{out}/checkpoint",
                                  geocoder=geocoder)
    return geocoder.results(store)


def refresh_map_points(spark, data_dir, job_dir=None):
    """Map points brought up to date with all register changes, and what changed.

    Run again with the same job_dir, the job goes on from what it has.
    """
    t = Inputs(spark, data_dir)
    return refresh.refresh_map_points(t.locations(), t.changes(), t.book(), t.shared_lookup(),
                                      geocode.RecordedService(t.replies()),
                                      job_dir or run_folder(spark, "refresh_map_points"), AS_OF)


# Histories -----------------------------------------------------------------------

def location_histories(spark, data_dir):
    """Periods in which each school location was in use, from all its historical records."""
    t = Inputs(spark, data_dir)
    return jobs.location_histories(t.clean(), t.book(), run_folder(spark, "location_histories"))


def yearly_location_changes(spark, data_dir):
    """Locations opened, closed and in use per sector and year, 2012 to 2022."""
    return histories.yearly_changes(location_histories(spark, data_dir), 2012, 2022)


def closure_impact(spark, data_dir):
    """Nearest location still in use for every school location that closed from 2012 to 2022."""
    placed = closures.placed_histories(location_histories(spark, data_dir), Inputs(spark, data_dir).lookup())
    return closures.closure_impact(placed, _dt.date(2012, 1, 1), _dt.date(2022, 12, 31))


def institution_histories(spark, data_dir):
    """Every institution's history, in which each day has a single register record."""
    t = Inputs(spark, data_dir)
    return institutions.institution_histories(t.register(), t.book())


def institution_moves(spark, data_dir):
    """When each institution moved to another address, and how far."""
    t = Inputs(spark, data_dir)
    return institutions.institution_moves(institution_histories(spark, data_dir), t.book(), t.lookup())


def programme_catalogue(spark, data_dir):
    """One row per programme code: its current version, first begin date and number of versions."""
    return programmes.programme_catalogue(Inputs(spark, data_dir).programmes(), AS_OF)


# Places and distances --------------------------------------------------------------

def link_duplicate_locations(spark, data_dir):
    """Sector locations that are one place under different spellings, so that a map shows it once."""
    return places.link_duplicates(Inputs(spark, data_dir).shared_locations())


def audit_geocoded_coordinates(spark, data_dir):
    """Geocoding answers that are abroad, far from their town, or contradict another answer."""
    return coordinate_audit.audit_coordinates(Inputs(spark, data_dir).geocoded())


def complete_map_coordinates(spark, data_dir):
    """Every sector location with coordinates, its own or estimated, written one table per sector."""
    t = Inputs(spark, data_dir)
    points = jobs.refine(t.shared_locations(), t.book(), t.shared_lookup(), AS_OF)
    completed = estimates.complete_coordinates(points, t.geocoded())
    written = S.write_parquet(completed, f"{run_folder(spark, 'complete_map_coordinates')}/map_points", ["education_sector"])
    return written.select(*completed.columns)


def nearest_onward_locations(spark, data_dir):
    """Nearest active vocational and higher location of every active secondary one on the map."""
    t = Inputs(spark, data_dir)
    points = jobs.refine(t.shared_locations(), t.book(), t.shared_lookup(), AS_OF)
    points = materialize(points.where((F.col("location_status") == "Active") & in_country("latitude", "longitude"))
                         .select("line_no", "education_sector", "latitude", "longitude"))
    onward = ["vocational", "higher"]
    asking = (points.where(F.col("education_sector") == "secondary")
              .withColumn("kind", F.explode(F.array(*map(F.lit, onward)))))
    targets = points.where(F.col("education_sector").isin(onward)).withColumnRenamed("education_sector", "kind")
    return nearest(asking, targets).withColumnRenamed("kind", "target_sector")


# Further checks -----------------------------------------------------------------

def geocode_outcomes(spark, data_dir):
    """How the geocoding service answered: queries and calls used per final outcome."""
    results = geocode.resolve_replies(Inputs(spark, data_dir).replies())
    return results.groupBy("outcome").agg(F.count(F.lit(1)).alias("queries"),
                                          F.sum("calls_used").cast("long").alias("calls"))


def programme_duplicates(spark, data_dir):
    """Programme rows that occur more than once, identically, with how often they occur."""
    p = Inputs(spark, data_dir).programmes()
    return (p.groupBy(*p.columns).agg(F.count(F.lit(1)).alias("occurrences"))
            .where(F.col("occurrences") > 1))


def quarantine_reasons(spark, data_dir):
    """Distinct register changes the ingest would quarantine, per reason."""
    d = changes.distinct_changes(Inputs(spark, data_dir).changes())
    return (d.withColumn("reject_reason", changes.rejection_reason())
            .where(F.col("reject_reason").isNotNull())
            .groupBy("reject_reason").agg(F.count(F.lit(1)).alias("changes")))


# Sources, sinks and projections --------------------------------------------------

def project_organizations(spark, data_dir):
    """The clean register in the fourteen-column layout of the clean organisation table."""
    return Inputs(spark, data_dir).clean().select(*cleaning.CLEAN_ORGANIZATION_COLUMNS[1:])


def project_programmes(spark, data_dir):
    """The clean programmes in the twelve-column layout of the clean programme table."""
    return Inputs(spark, data_dir).clean_programmes().select(*cleaning.CLEAN_PROGRAMME_COLUMNS)


def sink_csv(spark, data_dir):
    """Write the clean register as CSV with a header and read it back with its types.

    Padding, quotes, line breaks and the difference between '' and null survive.
    """
    t = Inputs(spark, data_dir)
    clean = t.clean()
    path = f"{run_folder(spark, 'sink_csv')}/clean_organizations"
    S.write_csv(clean, path)
    return S.read_csv_as(spark, path, clean.schema)


def sink_by_sector(spark, data_dir):
    """Write the sector tables one folder per sector and read them back from the folders."""
    t = Inputs(spark, data_dir)
    path = f"{run_folder(spark, 'sink_by_sector')}/sector_locations"
    back = S.write_parquet(t.locations(), path, partition_by=["education_sector"])
    return back.select(*dedupe.SECTOR_LOCATION_COLUMNS)


def scan_stage_table(spark, data_dir):
    """Read one sector (vocational) back from written sector tables, reading only its folder."""
    t = Inputs(spark, data_dir)
    path = f"{run_folder(spark, 'scan_stage_table')}/sector_locations"
    S.write_parquet(t.locations(), path, partition_by=["education_sector"])
    return S.read_stage_table(spark, path, "vocational").select(*dedupe.SECTOR_LOCATION_COLUMNS)
