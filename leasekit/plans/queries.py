"""Named queries over a folder of engine tables.

Each function takes a session and a folder holding the tables
(``captures.parquet``, ``leases.parquet`` ...) and returns a lazy DataFrame;
nothing is collected.  They are the entry points a scheduler or notebook
calls; the work itself lives in ``leasekit.operators``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leasekit.operators import (approx, as_known, attempts, breaks, coverage, datum, enrich, graph,
                                model, nearest, neighbours, operator_names, outlook, pages, reports)
from leasekit.sources import legacy
from leasekit.sources.csv_io import read_api_list as _read_api_list
from leasekit.sources.tables import Tables

# Years of history a coverage run looks at, ending with the current year.
HISTORY_YEARS = 15


def report_year_range(t: Tables) -> tuple[int, int]:
    """Coverage range ending with the year of the newest capture.

    The newest fetch stands in for "today", so results depend on the data,
    never on the clock of the machine that runs them.
    """
    end = t.captures.agg(F.year(F.max("fetched_at")).alias("y")).first()["y"]
    end = int(end) if end is not None else 0
    return end - HISTORY_YEARS, end


# --------------------------------------------------------------------------- page extraction
def classify_captures(spark: SparkSession, folder: str) -> DataFrame:
    """Outcome of every fetch attempt (retry, empty, failed or data) from its error, alert and page markers."""
    return pages.classify_captures(Tables(spark, folder).captures)


def production_rows(spark: SparkSession, folder: str) -> DataFrame:
    """One volume row per month row of every report page; blank or text volumes become 0.0."""
    return pages.production_rows(Tables(spark, folder).captures)


def carry_operator(spark: SparkSession, folder: str) -> DataFrame:
    """Operator and field of every month row, set by the first row of its page with six or more cells."""
    return pages.carry_operator(Tables(spark, folder).captures)


def report_headers(spark: SparkSession, folder: str) -> DataFrame:
    """Lease name, lease number, well number and district of every report page header."""
    return pages.report_headers(Tables(spark, folder).captures)


def search_hits(spark: SparkSession, folder: str) -> DataFrame:
    """Lease hits of search result pages, from option values or, on pages without any, display texts."""
    return pages.search_hits(Tables(spark, folder).captures)


def roster_leases(spark: SparkSession, folder: str) -> DataFrame:
    """Lease rows of district roster text with field and county values; numbers keep their zeros."""
    return pages.roster_leases(Tables(spark, folder).captures)


def roster_lease_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """A lease list from district roster captures, one row per roster line, repeats kept."""
    return pages.roster_leases(Tables(spark, folder).captures)


def latest_district_links(spark: SparkSession, folder: str) -> DataFrame:
    """Newest roster PDF link per district on each landing page, cut at the first repeated district."""
    return pages.latest_district_links(Tables(spark, folder).captures)


def wellbore_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Well id of the first lease-detail link on each usable wellbore search page."""
    return pages.wellbore_ids(Tables(spark, folder).captures)


def current_operators(spark: SparkSession, folder: str) -> DataFrame:
    """Current operator name and number from lease detail pages; pages lacking either give nothing."""
    return pages.current_operators(Tables(spark, folder).captures)


def gis_coordinates(spark: SparkSession, folder: str) -> DataFrame:
    """Map-page coordinates: the complete NAD83 pair, else the complete NAD27 pair, with its datum."""
    return pages.gis_coordinates(Tables(spark, folder).captures)


def land_coordinates(spark: SparkSession, folder: str) -> DataFrame:
    """Land office coordinates after the Lat/Lon label; NAD27 when the page says so."""
    return pages.land_coordinates(Tables(spark, folder).captures)


def lease_counties(spark: SparkSession, folder: str) -> DataFrame:
    """County of each lease from its latest county page that names one."""
    t = Tables(spark, folder)
    return enrich.lease_counties(t.captures, t.counties)


def resolve_attempts(spark: SparkSession, folder: str) -> DataFrame:
    """Result of every request: its first non-retry attempt within the kind's limit, else skip or retry."""
    return attempts.resolve_attempts(Tables(spark, folder).captures)


def import_search_state(spark: SparkSession, folder: str) -> DataFrame:
    """Done searches of legacy discovery checkpoints (JSON maps of district to pattern list)."""
    return legacy.import_search_state(Tables(spark, folder).state_docs)


def district_form_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Form code, padded lease number and form well type of every catalog row."""
    t = Tables(spark, folder)
    return coverage.district_form_codes(t.leases, t.districts)


# --------------------------------------------------------------------------- coverage
def capture_month_masks(spark: SparkSession, folder: str) -> DataFrame:
    """Month coverage rebuilt from captured reports alone: a 12-bit month set per lease and year."""
    return coverage.capture_month_masks(Tables(spark, folder).captures)


def merge_masks(spark: SparkSession, folder: str) -> DataFrame:
    """Month coverage merged from saved masks and legacy month lists by bitwise OR."""
    t = Tables(spark, folder)
    return coverage.merge_masks(t.month_masks, t.state_docs)


def held_months(spark: SparkSession, folder: str) -> DataFrame:
    """One row per lease, year and month held in the saved masks."""
    return coverage.held_months(Tables(spark, folder).month_masks)


def year_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Months held per catalog lease and year of the report range; under twelve is incomplete."""
    t = Tables(spark, folder)
    start, end = report_year_range(t)
    return coverage.year_coverage(t.leases, t.month_masks, start, end)


def missing_ranges(spark: SparkSession, folder: str) -> DataFrame:
    """Maximal runs of consecutive incomplete years per catalog lease."""
    t = Tables(spark, folder)
    start, end = report_year_range(t)
    return coverage.missing_ranges(coverage.year_coverage(t.leases, t.month_masks, start, end))


def download_spans(spark: SparkSession, folder: str) -> DataFrame:
    """The cheapest requests that cover every incomplete year of each lease."""
    return coverage.download_spans(missing_ranges(spark, folder))


def production_requests(spark: SparkSession, folder: str) -> DataFrame:
    """One download request per lease with an incomplete year, from its first to its last one."""
    t = Tables(spark, folder)
    start, end = report_year_range(t)
    return coverage.production_requests(t.leases, t.month_masks, t.districts, start, end)


def select_production(spark: SparkSession, folder: str) -> DataFrame:
    """The latest monthly figures that each planned download request asks for."""
    latest = reports.latest_per_month(pages.month_rows(Tables(spark, folder).captures), coverage.VOLUMES)
    chosen = coverage.select_production(latest, production_requests(spark, folder))
    return chosen.select("lease_key", "period", *coverage.VOLUMES)


def repair_month_state(spark: SparkSession, folder: str) -> DataFrame:
    """Months saved as held that no captured report has, to be downloaded again."""
    t = Tables(spark, folder)
    return coverage.repair_month_state(t.month_masks, t.captures)


def new_months(spark: SparkSession, folder: str) -> DataFrame:
    """Captured month rows not yet held; revisions of held months are ignored."""
    t = Tables(spark, folder)
    return coverage.new_months(t.captures, t.month_masks)


def state_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Saved state summary: leases across both state tables and months held."""
    t = Tables(spark, folder)
    return coverage.state_stats(t.lease_metadata, t.month_masks)


def run_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Summary of one production run: requests, leases with new rows, empty results, errors, new records."""
    t = Tables(spark, folder)
    return coverage.run_summary(t.captures, t.month_masks)


def coverage_holes(spark: SparkSession, folder: str) -> DataFrame:
    """Runs of months missing inside each lease's held span, the first backfill targets."""
    return coverage.coverage_holes(Tables(spark, folder).month_masks)


# --------------------------------------------------------------------------- legacy state
def import_legacy_metadata(spark: SparkSession, folder: str) -> DataFrame:
    """Lease metadata of legacy JSON state, unless saved metadata already exists."""
    t = Tables(spark, folder)
    return legacy.import_legacy_metadata(t.state_docs, t.lease_metadata)


def import_legacy_months(spark: SparkSession, folder: str) -> DataFrame:
    """Saved month masks plus legacy month lists for lease years not saved yet."""
    t = Tables(spark, folder)
    return legacy.import_legacy_months(t.state_docs, t.month_masks)


def migrate_legacy_state(spark: SparkSession, folder: str) -> DataFrame:
    """Month state after taking over legacy documents, skipped when metadata already exists."""
    t = Tables(spark, folder)
    return legacy.migrate_legacy_state(t.state_docs, t.lease_metadata, t.month_masks)


# --------------------------------------------------------------------------- enrichment
def with_api_number(spark: SparkSession, folder: str) -> DataFrame:
    """Well identifier of every report page: 42, county code, padded lease and well numbers."""
    t = Tables(spark, folder)
    return enrich.with_api_number(t.captures, t.counties, t.lease_metadata)


def upsert_metadata(spark: SparkSession, folder: str) -> DataFrame:
    """Lease metadata after every lookup page; last write wins per column group."""
    t = Tables(spark, folder)
    return enrich.upsert_metadata(t.lease_metadata, t.captures, t.counties)


def pending_lookups(spark: SparkSession, folder: str) -> DataFrame:
    """The metadata lookups each reported lease still needs, each decided on its own."""
    t = Tables(spark, folder)
    return enrich.pending_lookups(t.captures, t.lease_metadata)


def with_lease_metadata(spark: SparkSession, folder: str) -> DataFrame:
    """Every month row with county, coordinates, request type and operator (page first, else saved)."""
    t = Tables(spark, folder)
    return enrich.with_lease_metadata(t.captures, t.lease_metadata)


def ingest_production(spark: SparkSession, folder: str) -> DataFrame:
    """New enriched monthly rows of one incremental run over the captured reports."""
    t = Tables(spark, folder)
    return enrich.production_table(t.captures, t.lease_metadata, t.counties, t.month_masks)


def rebuild_production(spark: SparkSession, folder: str) -> DataFrame:
    """The whole enriched monthly production table from every chosen report, ignoring saved months."""
    t = Tables(spark, folder)
    return enrich.production_table(t.captures, t.lease_metadata, t.counties)


def import_coordinate_index(spark: SparkSession, folder: str) -> DataFrame:
    """Older JSON coordinate indexes as one index table; the lowest document wins a well."""
    return legacy.import_coordinate_index(Tables(spark, folder).index_docs)


def read_api_list(spark: SparkSession, folder: str) -> DataFrame:
    """Well numbers to look up: trimmed, blanks dropped, digits only, duplicates kept, in order."""
    return _read_api_list(Tables(spark, folder).api_list)


# --------------------------------------------------------------------------- analytics
def county_monthly_volumes(spark: SparkSession, folder: str) -> DataFrame:
    """Gas and oil totals per county and month over the latest figures of every lease month."""
    t = Tables(spark, folder)
    return reports.county_monthly_volumes(t.captures, t.lease_metadata)


def top_operators_by_year(spark: SparkSession, folder: str) -> DataFrame:
    """The ten operators with the most gas per year, over the latest figures."""
    return reports.top_operators_by_year(Tables(spark, folder).captures)


def volume_revisions(spark: SparkSession, folder: str) -> DataFrame:
    """Lease months captured more than once with differing volumes."""
    return reports.volume_revisions(Tables(spark, folder).captures)


def district_yearly_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Gas and oil totals per district and year with the change from the year before."""
    return reports.district_yearly_trend(Tables(spark, folder).captures)


def stale_leases(spark: SparkSession, folder: str) -> DataFrame:
    """Catalog leases whose newest reported month lags the newest capture by more than three months."""
    t = Tables(spark, folder)
    return reports.stale_leases(t.leases, t.captures)


def duplicate_report_months(spark: SparkSession, folder: str) -> DataFrame:
    """Report pages that list a month more than once."""
    return reports.duplicate_report_months(Tables(spark, folder).captures)


def lease_activity_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per lease: first and last month, months reported, idle months and lifetime volumes."""
    return reports.lease_activity_summary(Tables(spark, folder).captures)


def operator_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Operator changes per lease across its successive report pages."""
    return reports.operator_changes(Tables(spark, folder).captures)


def location_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Leases whose map pages disagree on coordinates beyond 0.001 degree or mix datums."""
    return reports.location_conflicts(Tables(spark, folder).captures)


def quarantine_bad_captures(spark: SparkSession, folder: str) -> DataFrame:
    """Captures no extractor can use, with the first check each fails."""
    return reports.quarantine_bad_captures(Tables(spark, folder).captures)


def late_captures(spark: SparkSession, folder: str) -> DataFrame:
    """Captures fetched before a capture that arrived ahead of them, with the lag."""
    return reports.late_captures(Tables(spark, folder).captures)


def operator_portfolio(spark: SparkSession, folder: str) -> DataFrame:
    """Per operator: its leases, districts and numbers and its latest month's volumes, by each lease's latest operator."""
    t = Tables(spark, folder)
    return reports.operator_portfolio(t.captures, t.lease_metadata)


def operator_directory(spark: SparkSession, folder: str) -> DataFrame:
    """Operators by number with their latest name, every spelling and how many leases they were named for."""
    t = Tables(spark, folder)
    return reports.operator_directory(t.captures, t.lease_metadata)


def link_operator_names(spark: SparkSession, folder: str) -> DataFrame:
    """Operator numbers for operators that reports give by name only, found by similar names."""
    t = Tables(spark, folder)
    return operator_names.operators_by_name(t.captures, t.lease_metadata)


def production_breaks(spark: SparkSession, folder: str) -> DataFrame:
    """Months in which a lease's gas or oil production changes its level lastingly."""
    return breaks.production_breaks(reports.latest_figures(Tables(spark, folder).captures))


def production_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Every lease's gas and oil for its next twelve months, with a test on the last twelve known ones."""
    return outlook.production_forecast(reports.latest_figures(Tables(spark, folder).captures))


def type_curves(spark: SparkSession, folder: str) -> DataFrame:
    """Typical production by month since first production, per county and well type."""
    t = Tables(spark, folder)
    metadata = enrich.upsert_metadata(t.lease_metadata, t.captures, t.counties)
    return outlook.type_curves(reports.latest_figures(t.captures), t.leases, metadata)


def compare_neighbour_leases(spark: SparkSession, folder: str) -> DataFrame:
    """Each lease's mean production beside the medians of the leases at most 20 km away."""
    t = Tables(spark, folder)
    metadata = enrich.upsert_metadata(t.lease_metadata, t.captures, t.counties)
    return neighbours.compare_neighbour_leases(reports.latest_figures(t.captures), metadata)


def production_as_known(spark: SparkSession, folder: str) -> DataFrame:
    """The monthly production table, figures and lease data together, as it read at any time."""
    t = Tables(spark, folder)
    return as_known.production_as_known(t.captures, t.lease_metadata, t.counties)


def production_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every reported version of a lease month with the time it was current."""
    return reports.production_history(Tables(spark, folder).captures)


def lease_decline_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Fitted monthly decline of gas and oil production per lease."""
    return reports.lease_decline_rates(Tables(spark, folder).captures)


def approx_distinct_wells_by_county(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct wells and exact filings per county code of the disclosures."""
    return approx.approx_distinct_wells_by_county(Tables(spark, folder).disclosures)


def approx_gas_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median and 90th percentile of monthly gas production per district."""
    return approx.approx_gas_quantiles(Tables(spark, folder).captures)


def capture_heavy_leases(spark: SparkSession, folder: str) -> DataFrame:
    """Leases holding at least one percent of all captures."""
    return approx.capture_heavy_leases(Tables(spark, folder).captures)


def lease_identity_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Lease keys grouped by shared well ids into connected components."""
    t = Tables(spark, folder)
    return graph.lease_identity_groups(t.lease_metadata, t.captures)


def infer_well_type(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted Oil or Gas type for leases listed only as Unknown, from their reported volumes."""
    t = Tables(spark, folder)
    return model.infer_well_type(t.leases, t.captures)


# --------------------------------------------------------------------------- streams
def _capture_source(folder: str) -> str:
    """A glob naming the captures table, file or folder alike, for the file stream source."""
    return f"{folder.rstrip('/')}/[c]aptures.parquet"
