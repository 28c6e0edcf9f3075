"""Incremental coverage: which months each lease holds, and what is missing.

Months held are kept as 12-bit masks per lease and year (bit 0 is January,
4095 a full year).  Masks combine with a bitwise OR, which is idempotent,
commutative and associative, so state merges in any order and partial
aggregation collapses repeated months before any shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from leasekit.functions.text import has_month, held_count, lease_key, month_bit, month_index, pad_left
from leasekit.operators.attempts import resolve, resolve_attempts
from leasekit.operators.pages import DATA, EMPTY, VOLUMES, explode_rows, report_arrays, request_lease_key
from leasekit.schemas import MONTH_MASKS
from leasekit.session import bounded_broadcast
from leasekit.sources.legacy import legacy_month_masks


# --------------------------------------------------------------------------- chosen reports
def chosen_reports(captures: DataFrame) -> DataFrame:
    """Each production request's deciding report, with its extracted rows.

    Pages are classified and parsed per capture before the shuffle; the
    grouping by request moves only the parsed arrays of the candidates and
    keeps the lowest non-retry attempt within two.
    """
    return deciding_reports(report_arrays(captures, with_failed=True))


def deciding_reports(arrays: DataFrame) -> DataFrame:
    """Each request's deciding report among parsed ones."""
    return resolve(arrays, payload=["district", "lease_number", "well_type", "rows", "carry", "header"])


def chosen_month_rows(captures: DataFrame, *keep: str) -> DataFrame:
    """Month rows of deciding production reports with a ``data`` outcome."""
    reports = chosen_reports(captures).filter(F.col("outcome") == DATA)
    return explode_rows(reports, *keep)


def masks_from_months(rows: DataFrame, key: str = "lease_key", period: str = "period") -> DataFrame:
    """The 12-bit month set per lease and year of rows holding a month date."""
    return (rows
            .groupBy(F.col(key).alias("lease_key"), F.year(period).alias("year"))
            .agg(F.bit_or(month_bit(F.month(period))).cast("int").alias("month_mask")))


def capture_month_masks(captures: DataFrame) -> DataFrame:
    """Month coverage rebuilt from captured reports alone; of a report, only its lease and months are shuffled."""
    reports = report_arrays(captures, with_failed=True).select(
        "request_key", "kind", "attempt", "capture_id", "outcome", request_lease_key().alias("lease_key"),
        F.col("rows.period").alias("months"))
    decided = resolve(reports, payload=["lease_key", "months"]).filter(F.col("outcome") == DATA)
    return masks_from_months(decided.select("lease_key", F.explode_outer("months").alias("period"))
                             .filter(F.col("period").isNotNull()))


def merge_mask_tables(*tables: DataFrame) -> DataFrame:
    """Upsert by bitwise OR; bits never clear and all-zero rows are dropped."""
    union = None
    for t in tables:
        t = t.select("lease_key", F.col("year").cast("int"), F.col("month_mask").cast("int"))
        union = t if union is None else union.unionByName(t)
    return (union.groupBy("lease_key", "year")
            .agg(F.bit_or("month_mask").cast("int").alias("month_mask"))
            .filter(F.col("month_mask") != 0))


def merge_masks(masks: DataFrame, state_docs: DataFrame) -> DataFrame:
    """Saved masks OR legacy month lists (every legacy document counts)."""
    return merge_mask_tables(masks, legacy_month_masks(state_docs, lowest_doc_wins=False))


def held_months(masks: DataFrame) -> DataFrame:
    """Masks back to one row per lease, year and held month; bits above December are ignored."""
    combined = masks.groupBy("lease_key", "year").agg(F.bit_or("month_mask").alias("m"))
    months = F.filter(F.sequence(F.lit(1), F.lit(12)),
                      lambda b: has_month(F.col("m"), b))
    return (combined
            .select("lease_key", "year", F.explode(months).alias("month"))
            .select("lease_key", "year", F.col("month").cast("int").alias("month"),
                    F.make_date("year", "month", F.lit(1)).alias("period")))


def year_coverage(leases: DataFrame, masks: DataFrame, start_year: int, end_year: int,
                  keys: DataFrame | None = None) -> DataFrame:
    """Months held for each lease and each year of the inclusive range.

    An absent mask counts as 0; fewer than 12 months marks the year
    incomplete; ``already_have`` sums the lease's months over the range.  A
    range with ``start_year > end_year`` has no years.
    """
    if keys is None:
        keys = leases.select(F.concat("district", F.lit("/"), "lease_number").alias("lease_key")).distinct()
    years = keys.select("lease_key", F.explode(F.sequence(F.lit(start_year), F.lit(end_year))).alias("year")) \
        .filter(F.lit(start_year <= end_year))
    held = (masks.filter(F.col("year").between(start_year, end_year))
            .groupBy("lease_key", "year").agg(F.bit_or("month_mask").alias("mask")))
    cov = (years.join(held, ["lease_key", "year"], "left")
           .select("lease_key", F.col("year").cast("int").alias("year"),
                   held_count(F.coalesce("mask", F.lit(0))).alias("held")))
    per_lease = Window.partitionBy("lease_key")
    return cov.select("lease_key", "year", "held", (F.col("held") == 12).alias("complete"),
                      F.sum("held").over(per_lease).cast("long").alias("already_have"))


def missing_ranges(coverage: DataFrame) -> DataFrame:
    """Incomplete years merged into maximal runs of consecutive years (gaps and islands)."""
    w = Window.partitionBy("lease_key").orderBy("year")
    gaps = coverage.filter(~F.col("complete")).withColumn("grp", F.col("year") - F.row_number().over(w))
    return (gaps.groupBy("lease_key", "grp")
            .agg(F.min("year").alias("first_year"), F.max("year").alias("last_year"),
                 F.count("*").cast("int").alias("years"))
            .drop("grp"))


def download_spans(ranges: DataFrame, request_cost: float = 26.0, year_cost: float = 4.0) -> DataFrame:
    """The cheapest requests that cover every incomplete year, from the runs of ``missing_ranges``.

    A request spans successive years and costs ``request_cost`` plus
    ``year_cost`` for each, in any unit, such as seconds.  Joining two runs
    saves a request and fetches the complete years between them again, whatever
    is done elsewhere, so each gap is decided alone; on a tie it is closed.
    """
    in_order = Window.partitionBy("lease_key").orderBy("first_year")
    gap = F.col("first_year") - F.lag("last_year").over(in_order) - 1
    begins = F.coalesce(gap * year_cost > request_cost, F.lit(True))
    years = F.col("last_year") - F.col("first_year") + 1
    return (ranges.withColumn("begins", begins).withColumn("span", F.count_if("begins").over(in_order))
            .groupBy("lease_key", "span").agg(F.min("first_year").alias("first_year"), F.max("last_year").alias("last_year"),
                                              F.sum("years").cast("int").alias("incomplete_years"))
            .select("lease_key", "first_year", "last_year", "incomplete_years", (years * year_cost + request_cost).alias("cost")))


def first_listing(leases: DataFrame, strip: bool = False) -> DataFrame:
    """One catalog row per (district, lease number), the first by file name then line."""
    number = F.col("lease_number")
    if strip:
        from leasekit.functions.text import strip_zeros
        number = strip_zeros(number)
    first = F.min(F.struct("source_file", "line_no", "name", "well_type", F.col("lease_number").alias("raw")))
    return (leases.groupBy("district", number.alias("lease_number"))
            .agg(first.alias("f"))
            .select("district", "lease_number", "f.name", "f.well_type", F.col("f.raw").alias("raw_number")))


def production_requests(leases: DataFrame, masks: DataFrame, districts: DataFrame,
                        start_year: int, end_year: int) -> DataFrame:
    """Plan one report request per lease with incomplete years in the range.

    The request spans January of the first incomplete year to December of
    the last (complete years in between are fetched again), with the lease
    number padded to five digits, the district's form code and the report
    type (anything but ``Oil`` is requested as ``Gas``).
    """
    catalog = first_listing(leases).withColumn(
        "lease_key", F.concat("district", F.lit("/"), "lease_number"))
    cov = year_coverage(None, masks, start_year, end_year, keys=catalog.select("lease_key"))
    spans = (cov.groupBy("lease_key")
             .agg(F.min(F.when(~F.col("complete"), F.col("year"))).alias("first"),
                  F.max(F.when(~F.col("complete"), F.col("year"))).alias("last"),
                  F.count_if(~F.col("complete")).cast("int").alias("missing_years"),
                  F.sum("held").cast("int").alias("held_months"))
             .filter(F.col("missing_years") > 0))
    codes = bounded_broadcast(districts.select("district", "form_code"))
    return (catalog.join(spans, "lease_key")
            .join(codes, "district", "left")
            .select("lease_key", pad_left("lease_number", 5).alias("lease_number"),
                    F.coalesce("form_code", "district").alias("form_code"),
                    F.when(F.col("well_type") == "Oil", "Oil").otherwise("Gas").alias("well_type"),
                    F.make_date("first", F.lit(1), F.lit(1)).alias("start_date"),
                    F.make_date("last", F.lit(12), F.lit(31)).alias("end_date"),
                    "missing_years", "held_months"))


def district_form_codes(leases: DataFrame, districts: DataFrame) -> DataFrame:
    """Report-form fields of every catalog row: form code, padded number and type."""
    codes = bounded_broadcast(districts.select("district", "form_code"))
    return (leases.join(codes, "district", "left")
            .select("source_file", "line_no",
                    F.coalesce("form_code", "district").alias("form_code"),
                    pad_left("lease_number", 5).alias("form_lease_number"),
                    F.when(F.col("well_type") == "Oil", "Oil").otherwise("Gas").alias("form_type")))


def drop_held(rows: DataFrame, masks: DataFrame) -> DataFrame:
    """Rows whose month is not set in any saved mask of their lease and year.

    A lease's masks meet its rows in one row, so the join is by lease alone
    and leaves the rows where joins with other lease data need them.
    """
    held = masks.groupBy(F.col("lease_key").alias("m_key")).agg(F.collect_list(F.struct("year", "month_mask")).alias("held"))
    has = F.exists("held", lambda m: (m["year"] == F.year("period")) & (m["month_mask"].bitwiseAND(month_bit(F.month("period"))) != 0))
    return rows.join(held, (F.col("lease_key") == F.col("m_key")) & has, "left_anti")


def first_per_month(rows: DataFrame, cols: list[str]) -> DataFrame:
    """One row per (lease_key, period): the lowest capture, then first on the page.

    Expressed as a grouped ``min`` over a struct so the choice is partially
    aggregated before the shuffle, which keeps a lease with a huge share of
    captures from landing whole in one task.
    """
    first = F.min(F.struct("capture_id", "row_pos", *[F.col(c) for c in cols]))
    return (rows.groupBy("lease_key", "period").agg(first.alias("f"))
            .select("lease_key", "period", "f.capture_id", "f.row_pos", *[f"f.{c}" for c in cols]))


def new_months(captures: DataFrame, masks: DataFrame, incremental: bool = True) -> DataFrame:
    """Captured month rows whose month is not yet held; revisions of held months are ignored.

    Rows are reduced to one per lease and month before they meet the masks.
    """
    return months_to_add(chosen_month_rows(captures), masks if incremental else None)


def months_to_add(rows: DataFrame, masks: DataFrame | None) -> DataFrame:
    """One row per lease and month of the deciding reports' rows, without the months held in ``masks``."""
    months = first_per_month(rows, VOLUMES).select("lease_key", "period", "capture_id", *VOLUMES)
    return months if masks is None else drop_held(months, masks)


def state_stats(metadata: DataFrame, masks: DataFrame) -> DataFrame:
    """Distinct leases across both state tables and total months held (0 when empty)."""
    keys = metadata.select("lease_key").unionByName(masks.select("lease_key"))
    masks_summary = masks.agg(F.coalesce(F.sum(held_count("month_mask")), F.lit(0)).cast("long").alias("months_held"),
                              F.count_distinct("lease_key").alias("leases_with_months"))
    # Each figure is a one-row aggregate; the two other tables join in as scalar subqueries.
    return masks_summary.select(
        keys.agg(F.count_distinct("lease_key")).scalar().alias("leases"),
        "months_held",
        metadata.agg(F.count("*")).scalar().alias("leases_with_metadata"),
        "leases_with_months")


def run_summary(captures: DataFrame, masks: DataFrame, incremental: bool = True) -> DataFrame:
    """Requests, ok, empty, errors and new records of one production run.

    ``ok`` is a data outcome with at least one new row; ``empty`` also covers
    data with nothing new; ``skip``, ``retry`` and ``failed`` are errors.
    """
    return summarize_reports(resolve_attempts(captures.filter(F.col("kind") == "production")),
                             new_months(captures, masks, incremental))


def summarize_reports(reports: DataFrame, added: DataFrame) -> DataFrame:
    """``run_summary`` of resolved requests and the months they added."""
    per_capture = added.groupBy("capture_id").agg(F.count("*").alias("n"))
    joined = reports.join(per_capture, "capture_id", "left").select(
        "outcome", F.coalesce("n", F.lit(0)).alias("n"))
    o = F.col("outcome")
    return joined.agg(
        F.count("*").alias("requests"),
        F.count_if((o == DATA) & (F.col("n") > 0)).alias("ok"),
        F.count_if((o == EMPTY) | ((o == DATA) & (F.col("n") == 0))).alias("empty"),
        F.count_if(~o.isin(DATA, EMPTY)).alias("errors"),
        F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("new_records"))


def coverage_holes(masks: DataFrame) -> DataFrame:
    """Runs of missing months inside each lease's held span, for backfills.

    Held months become month numbers; a hole lies between two consecutive
    held months more than one apart.  The window per lease is bounded by the
    months in the lease's span, whatever the lease's share of captures.
    """
    held = held_months(masks).select("lease_key", (F.col("year") * 12 + F.col("month") - 1).alias("m"))
    w = Window.partitionBy("lease_key").orderBy("m")
    nxt = held.withColumn("next_m", F.lead("m").over(w)).filter(F.col("next_m") - F.col("m") > 1)

    def to_date(m):
        return F.make_date((m / 12).cast("int"), (m % 12 + 1).cast("int"), F.lit(1))

    return nxt.select("lease_key", to_date(F.col("m") + 1).alias("gap_start"),
                      to_date(F.col("next_m") - 1).alias("gap_end"),
                      (F.col("next_m") - F.col("m") - 1).cast("int").alias("months"))


def empty_masks(spark) -> DataFrame:
    return spark.createDataFrame([], MONTH_MASKS)


__all__ = ["chosen_reports", "chosen_month_rows", "masks_from_months", "capture_month_masks",
           "merge_mask_tables", "merge_masks", "held_months", "year_coverage", "missing_ranges",
           "production_requests", "district_form_codes", "drop_held", "first_per_month", "new_months",
           "state_stats", "run_summary", "coverage_holes", "month_index", "lease_key"]


def select_production(monthly: DataFrame, requests: DataFrame) -> DataFrame:
    """Monthly rows inside each request's lease and period, as the report form returns them.

    ``monthly`` has ``lease_key`` and ``period``; ``requests`` has
    ``lease_key``, ``start_date`` and ``end_date``.  Keys match without the
    leading zeros of their numbers, and the request's own key is returned.
    The join is an equi-join on the lease with the period range as an extra
    condition, so it plans as a hash or sort-merge join, never a nested loop.
    """
    district = F.substring_index("lease_key", "/", 1)
    number = F.substring(F.col("lease_key"), F.length(district) + 2, F.length("lease_key"))
    req = requests.select("lease_key", lease_key(district, number).alias("_match"), "start_date", "end_date")
    rows = monthly.withColumnRenamed("lease_key", "_match")
    within = F.col("period").between(F.col("start_date"), F.col("end_date"))
    others = [c for c in monthly.columns if c != "lease_key"]
    return req.join(rows, "_match").filter(within).select("lease_key", *others, "start_date", "end_date")


def repair_month_state(masks: DataFrame, captures: DataFrame) -> DataFrame:
    """Months that the saved masks hold although no deciding report lists them.

    A run that stops between saving its months and writing their rows leaves
    such months behind, and they would never be fetched again.  One row per
    lease and year with a lost month; both sides are reduced to one mask
    before they meet.
    """
    held = (masks.groupBy("lease_key", "year")
            .agg(F.bit_or("month_mask").bitwiseAND(4095).cast("int").alias("held_mask")))
    seen = capture_month_masks(captures).withColumnRenamed("month_mask", "_seen")
    lost = F.col("held_mask").bitwiseAND(F.bitwise_not(F.coalesce("_seen", F.lit(0))))
    return (held.join(seen, ["lease_key", "year"], "left")
            .select("lease_key", "year", "held_mask", lost.cast("int").alias("lost_mask"))
            .filter(F.col("lost_mask") != 0)
            .withColumn("lost_months", F.bit_count("lost_mask").cast("int")))


def without_lost_months(masks: DataFrame, lost: DataFrame) -> DataFrame:
    """The saved masks with the months of ``lost`` (from ``repair_month_state``) cleared."""
    left = F.col("month_mask").bitwiseAND(F.bitwise_not(F.coalesce("lost_mask", F.lit(0))))
    return (merge_mask_tables(masks).join(lost.select("lease_key", "year", "lost_mask"), ["lease_key", "year"], "left")
            .select("lease_key", "year", left.cast("int").alias("month_mask")).filter(F.col("month_mask") != 0))
