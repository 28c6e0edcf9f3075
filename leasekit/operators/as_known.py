"""The monthly production table as it would have read at any time.

Figures and lease data each have versions that follow one another.  A row of
the table holds while both its versions do, so the two histories are joined
where they overlap.  For a lease whose data has very many versions, time is cut
into bins and versions only meet within one, so they aren't all compared.  Other
leases have one bin, so their figures are joined as they are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from leasekit.operators.enrich import metadata_updates
from leasekit.operators.pages import VOLUMES, month_rows
from leasekit.operators.reports import by_day, joined_versions
from leasekit.session import cut_lineage

GROUPS = ["county", "operator", "coords"]
BIN_SECONDS = 30 * 86_400
FEW_VERSIONS = 50
# Year 1, before any page was fetched, in microseconds.
BEGINNING = -62_135_596_800_000_000


def figure_versions(captures: DataFrame) -> DataFrame:
    """``lease_key, period, valid_from, valid_to, figures``: of pages with a month, the newest one counts."""
    newest = F.max_by(F.struct(*VOLUMES), F.struct("capture_id", "row_pos")).alias("figures")
    rows = month_rows(captures, "fetched_at").filter("lease_key IS NOT NULL").withColumnRenamed("fetched_at", "valid_from")
    pages = (by_day(rows, "lease_key", "period").groupBy("lease_key", "period", "day", "valid_from")
             .agg(newest, F.max("capture_id").alias("capture_id")))
    return joined_versions(pages, "lease_key", "period")


def lease_versions(leases: DataFrame, metadata: DataFrame, updates: DataFrame) -> DataFrame:
    """``lease_key, valid_from, valid_to, state``: county, operator and coordinates of each lease over time.

    ``updates`` are those of lookup pages with their ``fetched_at``.  Saved
    metadata counts from the beginning of time.  A day's last values are
    carried to later days through one row per day, so no window spans all
    pages of a lease.
    """
    saved = metadata.select("lease_key", "county", F.struct("operator", "operator_no").alias("operator"), F.struct("lat", "lon", "datum").alias("coords"))
    start = leases.join(saved, "lease_key", "left").select(
        "lease_key", F.timestamp_micros(F.lit(BEGINNING)).alias("valid_from"), F.lit(-1).cast("long").alias("capture_id"), *GROUPS)
    pages = updates.join(leases, "lease_key", "left_semi").select("lease_key", F.col("fetched_at").alias("valid_from"), "capture_id", *GROUPS)
    found = pages.groupBy("lease_key", "valid_from").agg(
        F.max("capture_id").alias("capture_id"), *[F.max_by(g, F.when(F.col(g).isNotNull(), F.col("capture_id"))).alias(g) for g in GROUPS])
    events = cut_lineage(start.unionByName(found).withColumn("day", F.date_trunc("day", "valid_from")))
    last_of_day = events.groupBy("lease_key", "day").agg(
        *[F.max_by(g, F.when(F.col(g).isNotNull(), F.col("valid_from"))).alias(g) for g in GROUPS])
    before = Window.partitionBy("lease_key").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    carried = last_of_day.select("lease_key", "day", *[F.last(g, ignorenulls=True).over(before).alias(f"{g}_before") for g in GROUPS])
    today = Window.partitionBy("lease_key", "day").orderBy("valid_from")
    state = F.struct(*[F.coalesce(F.last(g, ignorenulls=True).over(today), f"{g}_before").alias(g) for g in GROUPS])
    states = events.join(carried, ["lease_key", "day"]).select("lease_key", "day", "valid_from", "capture_id", state.alias("figures"))
    return joined_versions(states, "lease_key").withColumnRenamed("figures", "state")


def _bin_of(time: Column) -> Column:
    return F.when(F.col("busy"), F.floor(F.unix_seconds(time) / BIN_SECONDS)).otherwise(F.lit(0).cast("long"))


def in_bins(versions: DataFrame, busy: DataFrame, first: Column, last: Column) -> DataFrame:
    """Each version in every ``bin`` that it touches from ``first`` to ``last``; leases that aren't ``busy`` have one bin."""
    start, end = F.greatest("valid_from", first), F.least(F.coalesce("valid_to", last), last)
    return (versions.filter(start <= end).join(busy, "lease_key", "left")
            .withColumn("bin", F.explode(F.sequence(_bin_of(start), _bin_of(end)))))


def production_as_known(captures: DataFrame, metadata: DataFrame, counties: DataFrame) -> DataFrame:
    """Every lease month's figures and lease data with the span of time in which none of them changed.

    ``valid_from`` is included and ``valid_to`` excluded, null for the last
    row.  At any time the newest page fetched by then counts, by fetch time and
    then capture id; lease data that no page had given yet comes from
    ``metadata``.  Reports of requests without a lease are left out.
    """
    figures = cut_lineage(figure_versions(captures))
    times = captures.select("capture_id", "fetched_at")
    updates = metadata_updates(captures, counties).join(times, "capture_id")
    states = cut_lineage(lease_versions(figures.select("lease_key").distinct(), metadata, updates))
    busy = states.groupBy("lease_key").count().filter(F.col("count") > FEW_VERSIONS).select("lease_key", F.lit(True).alias("busy"))
    # From the first report to the newest page of any kind; without reports nothing is joined.
    first = figures.agg(F.unix_micros(F.min("valid_from"))).first()[0] or 0
    last = captures.agg(F.unix_micros(F.max("fetched_at"))).first()[0] or 0
    lo, hi = (F.timestamp_micros(F.lit(time).cast("long")) for time in (first, last))

    figures, states = in_bins(figures, busy, lo, hi), in_bins(states, busy, lo, hi).drop("busy")

    def named(versions: DataFrame, name: str) -> DataFrame:
        return versions.withColumnsRenamed({"valid_from": f"{name}_from", "valid_to": f"{name}_to"})

    begins, ends = F.greatest("f_from", "s_from"), F.least("f_to", "s_to")
    both = (named(figures, "f").join(named(states, "s"), ["lease_key", "bin"])
            .withColumn("valid_from", begins).withColumn("valid_to", ends)
            .filter((F.col("valid_to").isNull() | (F.col("valid_from") < F.col("valid_to"))) & (F.col("bin") == _bin_of(F.col("valid_from")))))
    return both.select("lease_key", "period", "valid_from", "valid_to", "figures.*", "state.county", "state.operator.operator",
                       "state.operator.operator_no", F.col("state.coords.lat").alias("latitude"),
                       F.col("state.coords.lon").alias("longitude"), "state.coords.datum")
