"""Enrichment: county, well id, operator and coordinates for every lease and month.

Lookup pages update the per-lease metadata state; monthly rows are joined
to it.  Joins are declared plainly and the fixed county table (254 rows) is
broadcast behind a size check; the metadata state, which grows with the
number of leases, is joined by key and left to adaptive execution, which
broadcasts it when its measured size allows and splits a skewed lease's
partition otherwise.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leasekit.functions import patterns as P
from leasekit.functions.html import after, elements
from leasekit.functions.text import blank_to_null, pad_left, per_jvm, strip_ws
from leasekit.operators.coverage import VOLUMES, chosen_month_rows, drop_held
from leasekit.operators.pages import fence, first_linked_well, gis_pair, operator_pair, report_arrays, request_lease_key
from leasekit.session import bounded_broadcast

COUNTY_LIMIT = 10_000
METADATA_COLUMNS = ["lease_key", "county", "api_id", "operator", "operator_no", "lat", "lon", "datum"]


def lease_counties(captures: DataFrame, counties: DataFrame) -> DataFrame:
    """County of each lease from its county pages.

    Per page: the first name cell followed by a number cell, if it is a
    known county; otherwise the lowest-code county named in the visible
    text before optional white space and a digit or comma.  Per lease, the
    latest page that yields a county wins.
    """
    pages_ = captures.filter((F.col("kind") == "county") & F.col("error").isNull()).select(
        "capture_id", "kind", request_lease_key().alias("lease_key"), *_county_inputs())
    per_page = _resolve_counties(pages_, counties).filter(F.col("county").isNotNull())
    return (per_page.groupBy("lease_key").agg(F.max_by(F.struct("county", "fips"), "capture_id").alias("l"))
            .select("lease_key", "l.county", "l.fips"))


LOOKUP_KINDS = ["county", "wellbore", "lease_detail", "gis"]


@per_jvm
def _county_inputs() -> list[Column]:
    is_county = F.col("kind") == "county"
    cells = F.transform(elements(F.when(is_county, F.col("body")), "td"), strip_ws)
    pairs = F.arrays_zip(cells.alias("name"), F.slice(cells, 2, F.greatest(F.size(cells), F.lit(1))).alias("next"))
    cell = F.get(F.filter(pairs, lambda p: p["name"].rlike(P.COUNTY_NAME) & p["next"].rlike(P.COUNTY_NUMBER)), 0)["name"]
    return [F.when(is_county, cell).alias("cell"), F.when(is_county, F.col("body_text")).alias("body_text")]


def _resolve_counties(pages_: DataFrame, counties: DataFrame) -> DataFrame:
    """``county, fips`` of every county page row (null for other rows), the other columns kept.

    The fixed county table, of ``COUNTY_LIMIT`` rows at most, travels as one
    array in order of code, so a page is matched in its own row.  Only county
    pages without a cell match scan their text against each county name (a
    cheap substring test first, then the exact pattern); the lowest code wins.
    """
    table = F.sort_array(F.collect_list(F.when(F.col("county").isNotNull(), F.struct("fips", "county"))))
    small = F.when(F.count("*") <= COUNTY_LIMIT, table).otherwise(F.raise_error(F.lit("the county table is too large")))
    found, keep = _county_match(), [c for c in pages_.columns if c not in ("cell", "body_text")]
    return (pages_.withColumn("_counties", counties.agg(small.alias("counties")).scalar())
            .withColumn("_county", fence(found)).select(*keep, "_county.county", "_county.fips"))


@per_jvm
def _county_match() -> Column:
    """The entry of ``_counties`` that a page names, by its cell or else by its text."""
    text = F.col("body_text")
    by_cell = F.get(F.filter("_counties", lambda c: c["county"] == F.col("cell")), 0)
    by_text = F.get(F.filter("_counties", lambda c: F.contains(text, c["county"]) & F.regexp_like(
        text, F.concat(F.lit(r"\Q"), c["county"], F.lit(r"\E\s*[\d,]")))), 0)
    return F.when(F.col("kind") == "county", F.coalesce(by_cell, by_text))


def metadata_updates(captures: DataFrame, counties: DataFrame) -> DataFrame:
    """Every lookup page's update, one row per page, from a single scan of the lookup kinds.

    Columns ``capture_id, lease_key, county, api_id, operator (struct of name
    and number), coords (struct of lat, lon and datum)``; each page fills the
    group of its kind when it yields a value.  A page requested without a
    lease (no district or number) updates nothing.
    """
    c = _update_columns()
    pages_ = captures.filter(c["lookup"]).select(*c["values"]).filter(F.col("lease_key").isNotNull())
    return _resolve_counties(pages_, counties).filter(c["found"]).drop("fips", "kind")


@per_jvm
def _update_columns() -> dict:
    """Column expressions of ``metadata_updates``, built once."""
    kind, body = F.col("kind"), F.col("body")
    usable_wellbore = (kind == "wellbore") & body.isNotNull() & ~body.contains(P.LOGIN_TITLE) \
        & ~body.contains(P.CHOOSE_APP) & ~body.contains(P.NO_RESULTS)
    op = operator_pair()
    return {
        "lookup": kind.isin(*LOOKUP_KINDS) & F.col("error").isNull(),
        "values": [F.col("capture_id"), kind, request_lease_key().alias("lease_key"),
                   F.when(usable_wellbore, first_linked_well()).alias("api_id"),
                   F.when((kind == "lease_detail") & op["operator"].isNotNull() & op["operator_no"].isNotNull(), op)
                   .alias("operator"),
                   F.when(kind == "gis", gis_pair()).alias("coords"),
                   *_county_inputs()],
        "found": (F.col("county").isNotNull() | F.col("api_id").isNotNull() | F.col("operator").isNotNull()
                  | F.col("coords").isNotNull()),
    }


def _latest(present: Column, value: Column, name: str) -> Column:
    """Latest value of one column group: updates by capture id, the saved state below them."""
    order = F.when(present, F.struct(F.col("_update"), F.col("capture_id")))
    return F.max_by(value, order).alias(name)


def apply_updates(metadata: DataFrame, updates: DataFrame) -> DataFrame:
    """Last write wins separately for county, well id, operator pair and coordinate pair.

    A lease without an update of a group keeps its saved values; a missing
    update never clears a value.  Saved rows and updates meet in one grouped
    aggregate per lease, partially aggregated before the shuffle, so a lease
    with very many lookup pages costs no more than any other.
    """
    c = _upsert_columns()
    both = metadata.select(*c["saved"]).unionByName(updates.select(*c["news"]))
    return both.groupBy("lease_key").agg(*c["aggs"]).select(*c["out"])


@per_jvm
def _upsert_columns() -> dict:
    """Column expressions of ``apply_updates``, built once."""
    s = F.col("_saved")
    return {
        "saved": [F.col("lease_key"), F.lit(False).alias("_update"), F.lit(-1).cast("long").alias("capture_id"),
                  F.col("county"), F.col("api_id"), F.struct("operator", "operator_no").alias("operator"),
                  F.struct("lat", "lon", "datum").alias("coords"), F.lit(True).alias("_saved")],
        "news": [F.col("lease_key"), F.lit(True).alias("_update"), F.col("capture_id"), F.col("county"),
                 F.col("api_id"), F.col("operator"), F.col("coords"), F.lit(False).alias("_saved")],
        "aggs": [_latest(s | F.col(g).isNotNull(), F.col(g), g) for g in ("county", "api_id", "operator", "coords")],
        "out": [F.col(x) for x in ("lease_key", "county", "api_id", "operator.operator", "operator.operator_no",
                                   "coords.lat", "coords.lon", "coords.datum")],
    }


def newest_updates(updates: DataFrame) -> DataFrame:
    """The updates that still count when later ones follow: of each lease, the newest one for every column group."""
    groups = ["county", "api_id", "operator", "coords"]
    newest = updates.groupBy("lease_key").agg(
        *[F.max(F.when(F.col(g).isNotNull(), F.struct("capture_id", g))).alias(g) for g in groups])
    nulls = {g: F.lit(None).cast(updates.schema[g].dataType) for g in groups}
    rows = [F.when(F.col(g).isNotNull(), F.struct(F.col(f"{g}.capture_id").alias("capture_id"), F.col("lease_key"), *[
        (F.col(f"{g}.{g}") if h == g else nulls[h]).alias(h) for h in groups])) for g in groups]
    return newest.select(F.explode(F.array_compact(F.array(*rows))).alias("u")).select(*[f"u.{c}" for c in updates.columns])


def upsert_metadata(metadata: DataFrame, captures: DataFrame, counties: DataFrame) -> DataFrame:
    """Metadata state after applying every lookup page, in capture order."""
    return apply_updates(metadata, metadata_updates(captures, counties))


def api_number(county_fips: Column, lease_number: Column, well_number: Column) -> Column:
    """Well identifier: ``42``, county code, lease number padded to 6, well padded to 2.

    Padding never truncates, so a three-digit well gives 14 digits; missing
    numbers pad to zeros; an unknown county gives null.
    """
    return F.when(county_fips.isNotNull(), F.concat(
        F.lit("42"), county_fips, pad_left(F.coalesce(lease_number, F.lit("")), 6),
        pad_left(F.coalesce(well_number, F.lit("")), 2)))


def with_api_number(captures: DataFrame, counties: DataFrame, metadata: DataFrame) -> DataFrame:
    """Well identifier of each report with a header, from the lease's saved county."""
    dims = bounded_broadcast(counties.select(F.col("county").alias("ucounty"), "fips"), COUNTY_LIMIT)
    reports = (captures.filter((F.col("kind") == "production") & F.col("body").contains("Lease Name:"))
               .select("capture_id", request_lease_key().alias("lease_key"),
                       F.regexp_extract(after(F.col("body"), "Lease No:"), r"^\s*([0-9]+)", 1).alias("hl"),
                       F.regexp_extract(F.regexp_extract("body", r"Well No:([^\r\n]*)", 1),
                                        r"^[^\S\r\n]*(\d+)", 1).alias("hw")))
    meta = metadata.select("lease_key", F.upper("county").alias("ucounty"))
    joined = reports.join(meta, "lease_key", "left").join(dims, "ucounty", "left")
    return joined.select("capture_id", "lease_key", F.col("ucounty").alias("county"),
                         api_number(F.col("fips"), F.col("hl"), F.col("hw")).alias("api_number"))


def pending_lookups(captures: DataFrame, metadata: DataFrame) -> DataFrame:
    """Lookups each reported lease still needs, each decided on its own.

    A lease needs its county when none is saved; an operator when none is
    saved and no month row of its reports carries one; coordinates when
    either is missing; a well id when coordinates are needed and none is
    saved.
    """
    arrays = report_arrays(captures).filter(F.size("rows") > 0)
    leases = (arrays.groupBy(request_lease_key().alias("lease_key"))
              .agg(F.bool_or(F.col("carry.operator").isNotNull()).alias("page_operator")))
    j = leases.join(metadata.select(*METADATA_COLUMNS), "lease_key", "left")
    need_coords = F.col("lat").isNull() | F.col("lon").isNull()
    flags = j.select("lease_key",
                     F.col("county").isNull().alias("need_county"),
                     (F.col("operator").isNull() & ~F.col("page_operator")).alias("need_operator"),
                     need_coords.alias("need_coordinates"),
                     (need_coords & F.col("api_id").isNull()).alias("need_api_id"))
    return flags.filter(F.col("need_county") | F.col("need_operator") | F.col("need_coordinates")
                        | F.col("need_api_id"))


def _operator_pair(meta_prefix: str = "") -> list[Column]:
    page = F.col("operator").isNotNull()
    return [F.when(page, F.col("operator")).otherwise(F.col(f"{meta_prefix}operator")).alias("operator"),
            F.when(page, F.col("operator_no")).otherwise(F.col(f"{meta_prefix}operator_no")).alias("operator_no")]


def with_lease_metadata(captures: DataFrame, metadata: DataFrame) -> DataFrame:
    """Every month row with county, coordinates, request type and operator.

    The page's carried operator wins; otherwise operator name and number
    come together from metadata.  Rows without metadata stay.
    """
    from leasekit.operators.pages import month_rows

    rows = month_rows(captures)
    meta = metadata.select("lease_key", "county", F.col("lat").alias("latitude"),
                           F.col("lon").alias("longitude"), "datum",
                           F.col("operator").alias("m_operator"), F.col("operator_no").alias("m_operator_no"))
    j = rows.join(meta, "lease_key", "left")
    return j.select("capture_id", "row_pos", "lease_key", "county", "latitude", "longitude", "datum",
                    "well_type", *_operator_pair("m_"))


def production_table(captures: DataFrame, metadata: DataFrame, counties: DataFrame,
                     masks: DataFrame | None = None) -> DataFrame:
    """Enriched monthly production rows: one per (lease_key, period).

    Months come from each request's deciding report; with ``masks`` the
    months already held are dropped first (an incremental run), otherwise
    every month counts (a rebuild).  The lowest capture, then first row on
    the page, wins a month.  Header, carried operator and volumes travel
    with the row; metadata comes from the state after this run's lookup
    pages.
    """
    return enriched_months(chosen_month_rows(captures, "header"), upsert_metadata(metadata, captures, counties),
                           counties, masks)


def enriched_months(rows: DataFrame, metadata: DataFrame, counties: DataFrame,
                    masks: DataFrame | None = None) -> DataFrame:
    """Month rows of deciding reports (with their ``header``) as ``production_table`` returns them."""
    cols = ["header", "well_type", "operator", "operator_no", "field", "field_no", *VOLUMES]
    first = F.min(F.struct("capture_id", "row_pos", *[F.col(c) for c in cols]))
    months = (rows.groupBy("lease_key", "period").agg(first.alias("f"))
              .select("lease_key", "period", *[F.col(f"f.{c}").alias(c) for c in cols]))
    if masks is not None:
        months = drop_held(months, masks)
    meta = metadata.select(
        "lease_key", "county", F.col("lat").alias("latitude"), F.col("lon").alias("longitude"), "datum",
        F.col("operator").alias("m_operator"), F.col("operator_no").alias("m_operator_no"))
    dims = bounded_broadcast(counties.select(F.col("county").alias("ucounty"), "fips"), COUNTY_LIMIT)
    j = (months.join(meta, "lease_key", "left")
         .join(dims, F.upper(F.col("county")) == F.col("ucounty"), "left"))
    h = F.col("header")
    return j.select(
        "lease_key", "period",
        api_number(F.col("fips"), h["lease_number"], h["well_number"]).alias("api_number"),
        h["lease_number"].alias("lease_number"), h["name"].alias("lease_name"),
        h["well_number"].alias("well_number"), h["district"].alias("district"),
        "county", "latitude", "longitude", "datum", "well_type",
        *_operator_pair("m_"), "field", "field_no", *VOLUMES)
