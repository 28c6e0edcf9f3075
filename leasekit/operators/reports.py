"""Analytics over extracted production: volumes, operators, revisions and activity.

All per-month choices ("the latest capture of each lease month") are grouped
``max``/``min`` over structs, which Spark aggregates partially before the
shuffle; a lease with a large share of captures is therefore spread over
many tasks until the last, already-reduced step.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from leasekit.operators.coverage import VOLUMES
from leasekit.operators.ordered import previous_value, running_max_before
from leasekit.functions.text import lease_key
from leasekit.operators.pages import current_operators, gis_coordinates, month_rows, report_arrays, request_lease_key
from leasekit.session import cut_lineage


def latest_per_month(rows: DataFrame, cols: list[str]) -> DataFrame:
    """Per (lease_key, period): the row of the highest capture id, then the last on its page."""
    last = F.max(F.struct("capture_id", "row_pos", *[F.col(c) for c in cols]))
    return (rows.groupBy("lease_key", "period").agg(last.alias("l"))
            .select("lease_key", "period", "l.capture_id", *[f"l.{c}" for c in cols]))


def county_monthly_volumes(captures: DataFrame, metadata: DataFrame) -> DataFrame:
    """Gas and oil totals per county and month over each lease's latest figures."""
    latest = latest_per_month(month_rows(captures), VOLUMES)
    meta = metadata.select("lease_key", "county")
    return (latest.join(meta, "lease_key", "left")
            .groupBy("county", "period")
            .agg(F.count_distinct("lease_key").alias("leases"), *[F.sum(c).alias(c) for c in VOLUMES]))


def top_operators_by_year(captures: DataFrame, top: int = 10) -> DataFrame:
    """The ``top`` operators per year by gas production (ties by name).

    ``row_number() <= top`` lets Spark keep only the top rows of each year
    inside every task before the final shuffle.
    """
    latest = latest_per_month(month_rows(captures), ["operator", "gas_production", "oil_production"])
    per = (latest.filter(F.col("operator").isNotNull())
           .groupBy(F.year("period").alias("year"), "operator")
           .agg(F.sum("gas_production").alias("gas"), F.sum("oil_production").alias("oil"),
                F.count_distinct("lease_key").alias("leases")))
    w = Window.partitionBy("year").orderBy(F.desc("gas"), F.asc("operator"))
    return (per.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= top)
            .select("year", F.col("rank").cast("int"), "operator", "gas", "oil", "leases"))


def volume_revisions(captures: DataFrame) -> DataFrame:
    """Lease months captured more than once with differing volumes."""
    rows = month_rows(captures)
    order = F.struct("capture_id", "row_pos")
    return (rows.groupBy("lease_key", "period")
            .agg(F.count_distinct("capture_id").alias("captures"),
                 F.count_distinct(F.struct(*VOLUMES)).alias("versions"),
                 F.min_by("gas_production", order).alias("first_gas"),
                 F.max_by("gas_production", order).alias("last_gas"))
            .filter(F.col("versions") > 1))


def district_yearly_trend(captures: DataFrame) -> DataFrame:
    """Gas and oil totals per district and year, with the change from the year before.

    Figures are each lease month's latest; the district is the request's.
    The change is null when the district reported nothing the year before.
    The per-year table is tiny (districts x years), so the comparison window
    over it is cheap however large the input.
    """
    latest = latest_per_month(month_rows(captures), ["district", "gas_production", "oil_production"])
    per = (latest.groupBy("district", F.year("period").alias("year"))
           .agg(F.count_distinct("lease_key").alias("leases"), F.sum("gas_production").alias("gas"),
                F.sum("oil_production").alias("oil")))
    w = Window.partitionBy("district").orderBy("year")
    prev_year = F.lag("year").over(w)

    def change(c):
        return F.when(prev_year == F.col("year") - 1, F.col(c) - F.lag(c).over(w))
    return per.select("district", "year", "leases", "gas", "oil",
                      change("gas").alias("gas_change"), change("oil").alias("oil_change"))


def stale_leases(leases: DataFrame, captures: DataFrame, min_months: int = 3) -> DataFrame:
    """Catalog leases whose newest reported month lags the newest capture by more than ``min_months``.

    The newest capture's month stands in for "now", so the result depends on
    the data, not the clock.  Leases with no reported month at all are left
    to ``uncaptured_leases``.  The newest month per lease is a grouped
    ``max``, partially aggregated before the shuffle.
    """
    newest = captures.agg(F.trunc(F.to_date(F.max("fetched_at")), "month")).scalar()
    last = month_rows(captures).groupBy("lease_key").agg(F.max("period").alias("last_period"))
    catalog = leases.select(lease_key("district", "lease_number").alias("lease_key")).distinct()
    behind = F.months_between(newest, F.col("last_period")).cast("int")
    return (catalog.join(last, "lease_key")
            .select("lease_key", "last_period", behind.alias("months_behind"))
            .filter(F.col("months_behind") > min_months))


def duplicate_report_months(captures: DataFrame) -> DataFrame:
    """Report pages listing the same month more than once; ``identical`` if all copies agree."""
    rows = month_rows(captures)
    return (rows.groupBy("capture_id", "request_key", "period")
            .agg(F.count("*").alias("copies"),
                 (F.count_distinct(F.struct(*VOLUMES)) == 1).alias("identical"))
            .filter(F.col("copies") > 1))


def lease_activity_summary(captures: DataFrame) -> DataFrame:
    """Per lease: first and last month, months reported, idle months and lifetime volumes."""
    latest = latest_per_month(month_rows(captures), ["gas_production", "oil_production"])
    idle = (F.col("gas_production") == 0) & (F.col("oil_production") == 0)
    return (latest.groupBy("lease_key")
            .agg(F.min("period").alias("first_period"), F.max("period").alias("last_period"),
                 F.count("*").alias("months"), F.count_if(idle).alias("idle_months"),
                 F.sum("gas_production").alias("gas_total"), F.sum("oil_production").alias("oil_total")))


def capture_operators(captures: DataFrame) -> DataFrame:
    """The operator each production report sets (first row with six or more cells)."""
    return (report_arrays(captures)
            .filter(F.col("carry.operator").isNotNull())
            .select("capture_id", "fetched_at", request_lease_key().alias("lease_key"), "district",
                    F.col("carry.operator").alias("operator"), F.col("carry.operator_no").alias("operator_no")))


def operator_changes(captures: DataFrame) -> DataFrame:
    """Report captures whose operator differs from the lease's previous report.

    Pages are parsed once, into a narrow table that is written out for the two uses that follow.
    """
    ops = cut_lineage(capture_operators(captures).select("lease_key", "capture_id", "fetched_at", "operator"))
    with_prev = previous_value(ops, "lease_key", "capture_id", "operator", "previous_operator")
    return (with_prev.filter(F.col("previous_operator").isNotNull()
                             & (F.col("previous_operator") != F.col("operator")))
            .select("lease_key", "capture_id", "fetched_at", "previous_operator", "operator"))


def location_conflicts(captures: DataFrame, max_deg: float = 0.001) -> DataFrame:
    """Leases whose map pages disagree beyond ``max_deg`` or mix datums."""
    coords = gis_coordinates(captures)
    agg = (coords.groupBy("lease_key")
           .agg(F.count("*").alias("captures"),
                (F.max("lat") - F.min("lat")).alias("lat_spread"),
                (F.max("lon") - F.min("lon")).alias("lon_spread"),
                F.sort_array(F.collect_set("datum")).alias("datums")))
    return agg.filter((F.col("captures") >= 2) & ((F.col("lat_spread") > max_deg)
                                                 | (F.col("lon_spread") > max_deg)
                                                 | (F.size("datums") > 1)))


def operator_portfolio(captures: DataFrame, metadata: DataFrame) -> DataFrame:
    """Per operator, by each lease's latest one: leases, districts, numbers and the latest month's volumes.

    Reports are parsed once, into one row per lease and month with its latest
    figures, its latest operator and all operators named, which is written
    out for the three uses that follow.
    """
    named = F.col("operator").isNotNull()
    months = cut_lineage(month_rows(captures).groupBy("lease_key", "period").agg(
        F.max(F.struct("capture_id", "row_pos", "gas_production", "oil_production")).alias("figures"),
        F.max(F.when(named, F.struct("capture_id", "operator"))).alias("latest"),
        F.collect_set(F.when(named, F.struct("operator", "operator_no"))).alias("named")))
    saved = metadata.select("lease_key", "operator", "operator_no").filter(named)
    numbers = (months.select(F.explode("named").alias("o")).select("o.operator", "o.operator_no")
               .unionByName(saved.select("operator", "operator_no"))
               .groupBy("operator").agg(F.sort_array(F.collect_set("operator_no")).alias("operator_nos")))
    runs = (months.filter(F.col("lease_key").isNotNull()).groupBy("lease_key").agg(F.max("latest").alias("latest"))
            .join(saved.withColumnRenamed("operator", "_saved"), "lease_key", "full")
            .select("lease_key", F.coalesce("latest.operator", "_saved").alias("operator"))
            .filter(named))
    leases = runs.groupBy("operator").agg(
        F.count("*").alias("leases"), F.count_distinct(F.substring_index("lease_key", "/", 1)).alias("districts"))
    volumes = (months.select("lease_key", "period", "figures.gas_production", "figures.oil_production")
               .join(runs, "lease_key").groupBy("operator", "period")
               .agg(F.sum("gas_production").alias("gas_production"), F.sum("oil_production").alias("oil_production"))
               .groupBy("operator").agg(F.max(F.struct("period", "gas_production", "oil_production")).alias("v")))
    return (leases.join(numbers, "operator", "left").join(volumes, "operator", "left")
            .select("operator", "leases", "districts", "operator_nos", F.col("v.period").alias("latest_period"),
                    "v.gas_production", "v.oil_production"))


def operator_directory(captures: DataFrame, metadata: DataFrame, carried: DataFrame | None = None) -> DataFrame:
    """Operators by number: the latest name, every spelling and the leases ever named with it.

    Names come from reports, lease detail pages and saved metadata, which
    counts as older than any page.  ``carried`` is what ``capture_operators``
    found in the reports, where that is known already.
    """
    columns = ["capture_id", "lease_key", "operator", "operator_no"]
    saved = metadata.select(F.lit(None).cast("long").alias("capture_id"), *columns[1:])
    carried = capture_operators(captures) if carried is None else carried
    mentions = (carried.select(*columns)
                .unionByName(current_operators(captures).select(*columns)).unionByName(saved)
                .filter(F.col("operator").isNotNull() & F.col("operator_no").isNotNull()))
    return (mentions.groupBy("operator_no")
            .agg(F.coalesce(F.max_by("operator", "capture_id"), F.min("operator")).alias("operator"),
                 F.sort_array(F.collect_set("operator")).alias("names"),
                 F.count_distinct("lease_key").alias("leases")))


def _runs(reports: DataFrame, *keys: str) -> DataFrame:
    """Successive reports of a key with equal figures as one: its first time and capture and how many captures it has."""
    in_time = Window.partitionBy(*keys).orderBy("valid_from", "capture_id")
    changed = ~F.lag("figures").over(in_time).eqNullSafe(F.col("figures"))
    return (reports.withColumn("changed", changed).withColumn("version", F.count_if("changed").over(in_time))
            .groupBy(*keys, "version")
            .agg(F.min(F.struct("valid_from", "capture_id")).alias("first"), F.sum("captures").alias("captures"),
                 F.min("figures").alias("figures"))
            .select(*keys, F.col("version").cast("int").alias("version"), "first.*", "captures", "figures"))


def by_day(reports: DataFrame, *keys: str) -> DataFrame:
    """``reports`` with the ``day`` of their ``valid_from``; those of a key and day lie together for all steps within a day."""
    return reports.withColumn("day", F.date_trunc("day", "valid_from")).repartition(*keys, "day")


def joined_versions(reports: DataFrame, *keys: str) -> DataFrame:
    """The versions of ``figures`` that follow each other, with the time that each was current.

    ``reports`` has the keys, ``day``, ``valid_from``, ``capture_id`` and ``figures``.
    Those of one day are joined first, so a key that is reported all the time
    brings its changes of each day together, not all its reports.
    """
    each = reports.withColumn("captures", F.lit(1).cast("long"))
    versions = _runs(_runs(each, *keys, "day").drop("day", "version"), *keys)
    following = F.lead("valid_from").over(Window.partitionBy(*keys).orderBy("version"))
    return versions.select(*keys, "version", "valid_from", following.alias("valid_to"), "captures", "figures")


def production_history(captures: DataFrame) -> DataFrame:
    """Every version of a lease month's figures with the time it was current.

    Captures follow each other by fetch time, so one that arrives late takes
    its own place; neighbours with equal volumes form one version.
    """
    rows = month_rows(captures, "fetched_at").filter(F.col("lease_key").isNotNull()).withColumnRenamed("fetched_at", "valid_from")
    pages = (by_day(rows, "lease_key", "period").groupBy("lease_key", "period", "day", "valid_from", "capture_id")
             .agg(F.max_by(F.struct(*VOLUMES), "row_pos").alias("figures")))
    return joined_versions(pages, "lease_key", "period").select(
        "lease_key", "period", "version", "valid_from", "valid_to", "captures", "figures.*")


def latest_figures(captures: DataFrame) -> DataFrame:
    """The latest gas and oil production of every lease month."""
    return latest_per_month(month_rows(captures).filter(F.col("lease_key").isNotNull()), ["gas_production", "oil_production"])


def lease_decline_rates(captures: DataFrame) -> DataFrame:
    """Share of gas and oil production that each lease loses per month, fitted over its latest figures.

    The fit is the least-squares line of the logarithm of positive volumes
    over calendar months; fewer than two such months give null.
    """
    latest = latest_figures(captures)
    month = (F.year("period") * 12 + F.month("period")).cast("double")

    def fit(volume: str, name: str) -> list[Column]:
        produced = F.col(volume) > 0
        slope = F.regr_slope(F.when(produced, F.ln(volume)), F.when(produced, month))
        return [F.count_if(produced).alias(f"{name}_months"),
                F.when(F.count_if(produced) >= 2, F.round(1 - F.exp(slope), 6)).alias(f"{name}_decline")]

    return latest.groupBy("lease_key").agg(*fit("gas_production", "gas"), *fit("oil_production", "oil"))


def late_captures(captures: DataFrame) -> DataFrame:
    """Captures fetched earlier than some capture with a lower id.

    ``lag_seconds`` is how far behind the latest earlier fetch time they are.
    """
    base = captures.select("capture_id", "kind", "fetched_at")
    with_max = running_max_before(base, "capture_id", "fetched_at", "_seen")
    return (with_max.filter(F.col("_seen") > F.col("fetched_at"))
            .select("capture_id", "kind", "fetched_at",
                    F.floor((F.unix_micros("_seen") - F.unix_micros("fetched_at")) / 1_000_000).cast("long").alias("lag_seconds")))


KINDS = ["landing", "roster", "search", "production", "county", "wellbore", "lease_detail", "gis", "land"]


def capture_checks(captures: DataFrame) -> DataFrame:
    """Each capture with the first failed validity check, or null when it is usable."""
    kind = F.col("kind")

    def missing(c):
        return F.col(c).isNull() | (F.col(c) == "")

    needs_lease = kind.isin("production", "county", "wellbore", "lease_detail", "gis")
    missing_request = ((kind == "search") & (missing("district") | missing("pattern"))) \
        | (needs_lease & (missing("district") | missing("lease_number"))) \
        | ((kind == "land") & missing("api_number"))
    no_content = F.col("error").isNull() & missing("body") & missing("body_text")
    reason = (F.when(~F.coalesce(kind.isin(*KINDS), F.lit(False)), "bad_kind")
              .when(F.col("attempt") < 1, "bad_attempt")
              .when(missing_request, "missing_request")
              .when(no_content, "no_content"))
    return captures.withColumn("reason", reason)


def quarantine_bad_captures(captures: DataFrame) -> DataFrame:
    """Captures no extractor can use, with the first failed check."""
    return (capture_checks(captures).filter(F.col("reason").isNotNull())
            .select("capture_id", "kind", "request_key", "reason"))


def valid_captures(captures: DataFrame) -> DataFrame:
    """Captures that pass every check, for extraction."""
    return capture_checks(captures).filter(F.col("reason").isNull()).drop("reason")
