"""Extraction jobs over ``captures``, the table of fetched pages.

Every job here works on one capture at a time with Spark's built-in regular
expression and array functions, so it runs in a single narrow stage with no
shuffle and no Python code in the tasks.  Pages are cut into table rows
before any row pattern runs, so no pattern ever scans a whole long page with
backtracking.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leasekit.functions import patterns as P
from leasekit.functions.html import after, bold_after, elements
from leasekit.functions.text import (blank_to_null, clean_cell, is_numeric, lease_key, month_index,
                                     pad_left, per_jvm, strip_ws, strip_zeros, to_decimal, to_volume)

RETRY, EMPTY, FAILED, DATA = "retry", "empty", "failed", "data"
VOLUMES = ["gas_production", "gas_disposition", "oil_production", "oil_disposition"]


# --------------------------------------------------------------------------- classify
@per_jvm
def outcome_expr() -> Column:
    """Outcome of one fetch attempt from its error, alert and marker text.

    The first matching rule wins; anything else is ``data``.  Markers are
    matched case-sensitively except the production alert; a null body matches
    nothing.
    """
    kind, body, alert, err = F.col("kind"), F.col("body"), F.col("alert_text"), F.col("error")
    low_alert = F.lower(alert)
    search = (F.when(err.isNotNull(), RETRY)
              .when(alert.contains(P.SEARCH_TOO_SHORT), EMPTY)
              .when(body.contains(P.SESSION_TIMEOUT), RETRY)
              .when(body.contains(P.NO_MATCHES), EMPTY)
              .otherwise(DATA))
    production = (F.when(err.isNotNull(), RETRY)
                  .when(low_alert.contains("invalid") | low_alert.contains("not found"), EMPTY)
                  .when(body.contains(P.SESSION_TIMEOUT), RETRY)
                  .when(body.contains(P.NO_DATA) | body.contains(P.NO_MATCHES), EMPTY)
                  .otherwise(DATA))
    wellbore = (F.when(err.isNotNull(), FAILED)
                .when(body.contains(P.LOGIN_TITLE) | body.contains(P.CHOOSE_APP), FAILED)
                .when(body.contains(P.NO_RESULTS), EMPTY)
                .otherwise(DATA))
    other = F.when(err.isNotNull(), FAILED).otherwise(DATA)
    return (F.when(kind == "search", search)
            .when(kind == "production", production)
            .when(kind == "wellbore", wellbore)
            .otherwise(other))


def classify_captures(captures: DataFrame) -> DataFrame:
    """Label every capture ``retry``, ``empty``, ``failed`` or ``data``."""
    return captures.select("capture_id", "request_key", "kind", "attempt",
                           outcome_expr().alias("outcome"))


@per_jvm
def request_lease_key() -> Column:
    """State key of the lease a capture was requested for (request fields, never the page)."""
    return lease_key("district", "lease_number")


# --------------------------------------------------------------------------- production reports
def _month_of(cell: Column) -> Column:
    """The ``Mon YYYY`` text of a cell that holds one in bold, else an empty string."""
    months = F.filter(F.transform(elements(cell, "strong"), strip_ws),
                      lambda t: t.rlike(P.MONTH_TEXT) & F.substring(t, 1, 3).isin(P.MONTH_NAMES))
    return F.when(F.contains(cell, F.lit("<strong")), F.coalesce(F.get(months, 0), F.lit(""))).otherwise("")


def fence(c: Column) -> Column:
    """``c`` unchanged, but computed in a projection that filters cannot pass.

    Catalyst pushes a filter below the projection that computes the columns
    it tests by substituting their expressions, so a filter on a parsed
    report would parse every page a second time, and below the exchange that
    spreads the pages.  A projection holding a non-deterministic expression
    is never crossed; ``spark_partition_id() >= 0`` is always true.
    """
    return F.when(F.spark_partition_id() >= 0, c)


def _name_cell(c: Column) -> Column:
    """A name cell: blank or purely numeric gives null."""
    return F.when((c != "") & ~is_numeric(c), c)


def report_arrays(captures: DataFrame, with_failed: bool = False) -> DataFrame:
    """Per production capture: its counting month rows as one array, plus the
    operator/field setter row, all computed inside the capture's own row.

    A counting row holds a bold ``Mon YYYY`` label and at least four
    markup-free cells after the month cell, which is the first one with a label.

    The page is parsed in stages, one projection each, so that every array
    is computed once and then referenced: a single projection would repeat
    the whole page parse for each reference to the setter row.
    """
    keep = F.col("kind") == "production"
    if not with_failed:
        keep = keep & F.col("error").isNull()
    s = _report_stages()
    staged = (captures
              .filter(keep)
              .select(*s["first"])
              .withColumn("_labelled", s["labelled"]).drop("_trs")
              .withColumn("_placed", s["placed"]).drop("_labelled")
              .withColumn("_counting", s["counting"]).drop("_placed")
              .withColumn("rows", s["rows"]).drop("_counting")
              .withColumn("_setter", s["setter"]))
    return staged.select(*s["last"])


@per_jvm
def _report_stages() -> dict:
    """The column expressions of each stage of ``report_arrays``, built once."""
    first = [F.col(c) for c in ("capture_id", "request_key", "kind", "attempt", "district", "lease_number",
                                "well_type", "fetched_at")]
    first += [outcome_expr().alias("outcome"), header_struct().alias("header"),
              F.transform(elements(F.col("body"), "tr"), lambda r: elements(r, "td")).alias("_trs")]
    labelled = F.transform("_trs", lambda cells: F.struct(F.transform(cells, _month_of).alias("months"),
                                                          cells.alias("cells")))
    # Where a row's month cell is, found once; 0 if it has none.
    placed = F.transform("_labelled", lambda x: F.struct(
        F.array_position(F.transform(x["months"], lambda m: m != ""), True).cast("int").alias("at"),
        x["months"].alias("months"), x["cells"].alias("cells")))

    def month_row(x: Column) -> Column:
        label = F.get(x["months"], x["at"] - 1)
        rest = F.filter(F.slice(x["cells"], x["at"] + 1, F.size(x["cells"])), lambda c: ~F.contains(c, F.lit("<")))
        return F.struct(F.substring(label, 1, 3).alias("mon"), F.right(label, F.lit(4)).alias("yr"),
                        F.transform(rest, clean_cell).alias("cells"))

    counting = F.filter(F.transform(F.filter("_placed", lambda x: x["at"] > 0), month_row), lambda x: F.size(x["cells"]) >= 4)
    rows = F.transform("_counting", lambda x, i: F.struct(
        i.alias("pos"), x["mon"].alias("mon"), x["yr"].alias("yr"), x["cells"].alias("cells")))
    setter_of = F.get(F.filter("rows", lambda x: F.size(x["cells"]) >= 6), 0)
    setter = F.col("_setter")
    n = F.size(setter["cells"])

    def cell(i):
        return F.get(setter["cells"], i)

    wide = n >= 8
    carry = F.when(setter.isNotNull(), F.struct(
        setter["pos"].alias("from_pos"),
        _name_cell(cell(4)).alias("operator"),
        F.when(wide, blank_to_null(cell(5))).alias("operator_no"),
        _name_cell(F.when(wide, cell(6)).otherwise(cell(5))).alias("field"),
        F.when(wide, blank_to_null(cell(7))).alias("field_no")))
    last = [F.col(c) for c in ("capture_id", "request_key", "kind", "attempt", "district", "lease_number",
                               "well_type", "fetched_at")]
    last += [fence(F.transform("rows", _month_figures)).alias("rows"), fence(carry).alias("carry"), F.col("outcome"), F.col("header")]
    return {"first": first, "labelled": labelled, "placed": placed, "counting": counting, "rows": rows, "setter": setter_of, "last": last}


def _month_figures(row: Column) -> Column:
    """A counting row's month and volumes as values, so that no cell text travels further."""
    cells = row["cells"]
    numeric = [is_numeric(F.get(cells, i)) for i in range(4)]
    volumes = [to_volume(F.get(cells, i)).alias(name) for i, name in enumerate(VOLUMES)]
    return F.struct(row["pos"].alias("pos"), F.make_date(row["yr"].cast("int"), month_index(row["mon"]), F.lit(1)).alias("period"),
                    *volumes, (~(numeric[0] & numeric[1] & numeric[2] & numeric[3])).alias("volumes_coerced"),
                    F.size(cells).alias("n_cells"))


def explode_rows(arrays: DataFrame, *keep: str) -> DataFrame:
    """One row per counting month row with volumes, coercion flag and carried operator."""
    # explode_outer plus a null filter: a plain explode makes the optimizer add
    # a non-empty test that repeats the whole page parse below the generator.
    generate, row_columns = _row_columns(tuple(keep))
    return arrays.select(*generate).filter(F.col("r").isNotNull()).select(*row_columns)


@per_jvm
def _row_columns(keep: tuple) -> tuple[list, list]:
    """The generator projection and the per-row projection of ``explode_rows``, built once."""
    r = F.col("r")
    applies = F.col("carry").isNotNull() & (r["pos"] >= F.col("carry.from_pos"))
    carried = [F.when(applies, F.col(f"carry.{c}")).alias(c)
               for c in ("operator", "operator_no", "field", "field_no")]
    base = [F.col(c) for c in ("capture_id", "request_key", "district", "lease_number", "well_type")]
    kept = [F.col(c) for c in keep]
    generate = [*base, F.col("carry"), *kept, F.explode_outer("rows").alias("r")]
    rows = [*base, *kept, request_lease_key().alias("lease_key"), r["pos"].alias("row_pos"),
            *[r[c].alias(c) for c in ("period", *VOLUMES, "volumes_coerced", "n_cells")], *carried]
    return generate, rows


def month_rows(captures: DataFrame, *keep: str) -> DataFrame:
    """Counting month rows of every production capture with a null error; ``keep`` adds columns of its page."""
    return explode_rows(report_arrays(captures), *keep)


def production_rows(captures: DataFrame) -> DataFrame:
    """One monthly volume row per counting table row; blank or text cells are 0.0."""
    return month_rows(captures).select(
        "capture_id", "row_pos", "period", "gas_production", "gas_disposition",
        "oil_production", "oil_disposition", "volumes_coerced", "n_cells")


def carry_operator(captures: DataFrame) -> DataFrame:
    """Operator and field of every month row, set by the first row with six or more cells.

    With eight or more cells the row reads operator, operator number, field
    and field number; with six or seven it reads operator and field only.
    Rows before the setter, and reports without one, carry nulls; later
    differing cells are ignored.
    """
    return month_rows(captures).select("capture_id", "row_pos", "operator", "operator_no",
                                       "field", "field_no")


@per_jvm
def header_struct() -> Column:
    """Lease name, lease number, well number and district of a report header.

    The name runs from ``Lease Name:`` to the next comma; the well number is
    the leading digits of the token after ``Well No:`` on the same line
    (``5H`` gives ``5``); the district is the first code that follows the word
    ``District`` and white space.
    Missing pieces are null.
    """
    body = F.col("body")
    name, number = after(body, "Lease Name:"), after(body, "Lease No:")
    return F.struct(
        F.when(F.contains(name, F.lit(",")), strip_ws(F.substring_index(name, ",", 1))).alias("name"),
        blank_to_null(F.regexp_extract(number, r"^\s*(\d+)", 1)).alias("lease_number"),
        blank_to_null(F.regexp_extract(after(body, "Well No:"), r"^[^\S\r\n]*(\d+)", 1)).alias("well_number"),
        F.get(F.filter(F.transform(F.split(body, "District"), _leading_code), lambda code: code.isNotNull()), 0).alias("district"))


def _leading_code(text: Column, place: Column) -> Column:
    """The district code that a text begins with after white space; null if there is none, or at place 0."""
    words = F.regexp_replace(text, r"^\s+", "")
    code = F.substring(words, 1, 2)
    return F.when((place > 0) & (F.length(words) < F.length(text)) & code.rlike(P.DISTRICT_CODE), code)


def report_headers(captures: DataFrame) -> DataFrame:
    """Lease name, lease number, well number and district from each report header."""
    return (captures
            .filter((F.col("kind") == "production") & F.col("body").contains("Lease Name:"))
            .select("capture_id", "request_key", header_struct().alias("h"))
            .select("capture_id", "request_key", "h.name", "h.lease_number", "h.well_number", "h.district"))


# --------------------------------------------------------------------------- search pages
def search_matches() -> Column:
    """Leases of a page: from values ``NUMBER^0^NAME^1^TYPE^2^DISTRICT^3^..``, else from what is displayed.

    Further fields may follow the district's.  A displayed lease reads
    ``(DISTRICT-NUMBER):NAME``; its type is not known.
    """
    values = F.transform(F.regexp_extract_all("body", F.lit(P.ATTRIBUTE_VALUE), 1), lambda v: F.split(v, r"\^"))
    leases = F.filter(values, lambda v: (F.size(v) >= 9) & (v[1] == "0") & (v[3] == "1") & (v[5] == "2") & (v[7] == "3")
                      & v[0].rlike(P.DIGITS) & (v[2] != "") & v[4].isin("O", "G") & v[6].rlike(P.DISTRICT_CODE))
    options = F.transform(leases, lambda v: F.struct(
        v[0].alias("n"), v[2].alias("name"), F.when(v[4] == "O", "Oil").otherwise("Gas").alias("well_type"),
        v[6].alias("d")))
    opened = F.filter(F.split("body", r"\("), lambda t, i: (i > 0) & F.contains(t, F.lit("):")))
    parts = F.transform(opened, lambda t: F.struct(
        F.split(F.substring_index(t, "):", 1), "-").alias("code"), after(t, "):").alias("rest")))
    shown = F.filter(parts, lambda t: (F.size(t["code"]) == 2) & F.get(t["code"], 0).rlike(P.DISTRICT_CODE)
                     & F.get(t["code"], 1).rlike(P.DIGITS))
    display = F.transform(shown, lambda t: F.struct(
        t["code"][1].alias("n"), F.split(t["rest"], P.NAME_END, 2)[0].alias("name"),
        F.lit("Unknown").alias("well_type"), t["code"][0].alias("d")))
    return F.when(F.size(options) > 0, options).otherwise(display)


def explode_hits(pages: DataFrame) -> DataFrame:
    """One row per lease of each search page's ``hits``, as ``search_matches`` found them."""
    h = F.col("h")
    return (pages
            .select("capture_id", "pattern", F.posexplode_outer("hits").alias("position", "h"))
            .filter(F.col("position").isNotNull())
            .select("capture_id", F.col("position").cast("int").alias("position"), "pattern",
                    strip_zeros(h["n"]).alias("lease_number"), h["d"].alias("district"),
                    strip_ws(h["name"]).alias("name"), h["well_type"].alias("well_type")))


def search_hits(captures: DataFrame) -> DataFrame:
    """Lease hits of search pages fetched without error or alert; no deduplication."""
    pages = captures.filter((F.col("kind") == "search") & F.col("error").isNull()
                            & F.col("alert_text").isNull())
    return explode_hits(pages.select("capture_id", "pattern", search_matches().alias("hits")))


# --------------------------------------------------------------------------- roster and landing pages
def roster_leases(captures: DataFrame, strip_zeros_: bool = False) -> DataFrame:
    """Roster text lines to lease rows, with field and county values; repeats kept.

    A line counts when it starts with ``OIL `` or ``GAS ``, is not the title
    and reads TYPE NUMBER NAME FIELDNO FIELDNAME CONO COUNTY.  Lease numbers
    keep their zeros unless ``strip_zeros_`` is set.
    """
    line = F.col("line")
    lines = (captures
             .filter((F.col("kind") == "roster") & F.col("error").isNull())
             .select("capture_id", "district",
                     F.posexplode_outer(F.split(F.col("body_text"), P.LINE_BREAK)).alias("pos", "raw"))
             .filter(F.col("pos").isNotNull())
             .select("capture_id", "district", (F.col("pos") + 1).cast("int").alias("line_no"),
                     strip_ws("raw").alias("line"))
             .filter((line.startswith("OIL ") | line.startswith("GAS ")) & ~line.contains(P.ROSTER_TITLE))
             .withColumn("words", F.split("line", P.WORD_START)).withColumn("bare", F.transform("words", strip_ws)))

    def first_number(digits: str, start: Column) -> Column:
        """The place of the first word of so many digits from ``start`` on; both count from 0."""
        return F.get(F.filter(F.transform("bare", lambda w, i: F.when(w.rlike(f"^[0-9]{{{digits}}}$") & (i >= start), i)),
                              lambda i: i.isNotNull()), 0)

    def text(start: Column, stop: Column) -> Column:
        return strip_ws(F.array_join(F.slice("words", start + 1, F.greatest(stop - start, F.lit(0))), ""))

    # A name lies between the lease number and the field number, a field name between that and the county's.
    placed = (lines.withColumn("field_at", first_number("8", F.lit(3)))
              .withColumn("county_at", first_number("1,3", F.col("field_at") + 2))
              .filter(F.get("bare", 1).rlike("^[0-9]+$") & (F.col("county_at") < F.size("bare") - 1)))
    number = F.get("bare", 1)
    return (placed
            .select("capture_id", "line_no",
                    (strip_zeros(number) if strip_zeros_ else number).alias("lease_number"),
                    "district", text(F.lit(2), F.col("field_at")).alias("name"),
                    F.when(F.get("bare", 0) == "OIL", "Oil").otherwise("Gas").alias("well_type"),
                    F.get("bare", "field_at").alias("field_no"),
                    text(F.col("field_at") + 1, F.col("county_at")).alias("field_name"),
                    F.get("bare", "county_at").alias("county_no"),
                    text(F.col("county_at") + 1, F.size("words")).alias("county"))
            .filter(F.col("name") != ""))


def latest_district_links(captures: DataFrame) -> DataFrame:
    """District roster links of each landing page, up to the first repeated district.

    The landing page lists the newest roster of every district first; the
    first district seen twice marks the start of older rosters, so it and
    everything after it is dropped.
    """
    body = F.col("body")
    hrefs = F.regexp_extract_all(body, F.lit(P.ANCHOR), 1)
    texts = F.regexp_extract_all(body, F.lit(P.ANCHOR), 2)
    anchors = F.arrays_zip(hrefs.alias("href"), texts.alias("text"))
    anchors = F.transform(anchors, lambda a: F.struct(
        strip_ws(a["href"]).alias("href"),
        F.regexp_replace(a["text"], "<[^>]*>", "").alias("text")))
    links = F.filter(anchors, lambda a: a["href"].rlike(P.PDF_HREF) & a["text"].rlike(P.DISTRICT_WORD))

    def code(a):
        word = F.regexp_extract(a["text"], P.DISTRICT_WORD, 1)
        return F.when(word.rlike("^[0-9]+$"), pad_left(word, 2)).otherwise(F.upper(word))

    parsed = F.transform(links, lambda a: F.struct(code(a).alias("district"), a["href"].alias("href")))
    links = F.col("links")
    codes = F.transform(links, lambda a: a["district"])
    repeated = F.transform(codes, lambda c, i: F.array_contains(F.slice(codes, 1, i), c))
    cut = F.array_position(repeated, True)
    kept = F.when(cut > 0, F.slice(links, 1, (cut - 1).cast("int"))).otherwise(links)
    origin = F.regexp_extract(F.col("url"), P.URL_ORIGIN, 1)
    link = F.col("link")
    return (captures
            .filter((F.col("kind") == "landing") & F.col("error").isNull())
            .select("capture_id", "url", fence(parsed).alias("links"))  # the page is parsed once, not for each link
            .select("capture_id", "url", F.explode_outer(kept).alias("link"))
            .filter(F.col("link").isNotNull())
            .select("capture_id", link["district"].alias("district"),
                    F.when(link["href"].startswith("http"), link["href"])
                    .otherwise(F.concat(origin, link["href"])).alias("url")))


# --------------------------------------------------------------------------- lookup pages
def wellbore_pages(captures: DataFrame) -> DataFrame:
    body = F.col("body")
    return captures.filter((F.col("kind") == "wellbore") & F.col("error").isNull() & body.isNotNull()
                           & ~body.contains(P.LOGIN_TITLE) & ~body.contains(P.CHOOSE_APP)
                           & ~body.contains(P.NO_RESULTS))


def linked_wells() -> Column:
    """For each lease-detail link of a page, its well id, or an empty string."""
    pieces = F.split("body", "leaseDetailAction")
    return F.transform(F.slice(pieces, 2, F.greatest(F.size(pieces), F.lit(1))),
                       lambda p: F.regexp_extract(F.substring_index(p, ">", 1), "apiNo=([0-9]+)", 1))


def first_linked_well() -> Column:
    return blank_to_null(F.get(linked_wells(), 0))


def wellbore_ids(captures: DataFrame) -> DataFrame:
    """The well id (``apiNo``) of the first lease-detail link on each wellbore page."""
    return (wellbore_pages(captures)
            .select("capture_id", request_lease_key().alias("lease_key"), first_linked_well().alias("api_id"))
            .filter(F.col("api_id").isNotNull()))


def wellbore_links(captures: DataFrame) -> DataFrame:
    """Every well id linked from each wellbore page (not only the first)."""
    return (wellbore_pages(captures)
            .select("capture_id", request_lease_key().alias("lease_key"), F.explode_outer(linked_wells()).alias("api_id"))
            .filter("api_id != ''"))


@per_jvm
def operator_pair() -> Column:
    """``struct(operator, operator_no)`` of a lease detail page; either may be null."""
    body = F.col("body")
    name = F.replace(strip_ws(bold_after(body, "Current Operator Name:")), F.lit("&amp;"), F.lit("&"))
    number = strip_ws(bold_after(body, "Current Operator Number:"))
    return F.struct(blank_to_null(name).alias("operator"),
                    F.when(number.rlike("^[0-9]+$"), number).alias("operator_no"))


def current_operators(captures: DataFrame) -> DataFrame:
    """Current operator name and number of lease detail pages; both or neither."""
    return (captures
            .filter((F.col("kind") == "lease_detail") & F.col("error").isNull())
            .select("capture_id", request_lease_key().alias("lease_key"), operator_pair().alias("o"))
            .select("capture_id", "lease_key", "o.operator", "o.operator_no")
            .filter(F.col("operator").isNotNull() & F.col("operator_no").isNotNull()))


def _gis_pair(datum: str) -> Column:
    """The cells after the headers of both axes in one datum, if both hold numbers."""
    lat, lon = (to_decimal(strip_ws(F.get(elements(after(F.col("body"), f"GIS {axis} ({datum})"), "td"), 0)))
                for axis in ("LAT", "LONG"))
    return F.when(lat.isNotNull() & lon.isNotNull(),
                  F.struct(lat.alias("lat"), lon.alias("lon"), F.lit(datum).alias("datum")))


@per_jvm
def gis_pair() -> Column:
    """``struct(lat, lon, datum)`` of a map page: the complete NAD83 pair, else NAD27, else null."""
    return F.coalesce(_gis_pair("NAD83"), _gis_pair("NAD27"))


def gis_coordinates(captures: DataFrame) -> DataFrame:
    """Map-page coordinates: the complete NAD83 pair, else the complete NAD27 pair.

    No conversion between datums happens; the datum travels with the pair.
    """
    return (captures
            .filter((F.col("kind") == "gis") & F.col("error").isNull())
            .select("capture_id", request_lease_key().alias("lease_key"), gis_pair().alias("p"))
            .filter(F.col("p").isNotNull())
            .select("capture_id", "lease_key", "p.lat", "p.lon", "p.datum"))


def land_pair(body: Column) -> Column:
    """First ``number / number`` right after the first ``Lat/Lon:`` label, as a struct."""
    after = F.regexp_extract(body, r"(?is)Lat/Lon:(.*)$", 1)
    num = r"([+-]?(?:\d+\.?\d*|\.\d+))"
    pair_re = r"(?s)^\s*" + num + r"\s*/\s*" + num
    lat = F.regexp_extract(after, pair_re, 1).try_cast("double")
    lon = F.regexp_extract(after, pair_re, 2).try_cast("double")
    return F.when(body.rlike(r"(?i)Lat/Lon:") & after.rlike(pair_re), F.struct(
        lat.alias("latitude"), lon.alias("longitude"),
        F.when(body.contains("NAD27"), "NAD27").otherwise("NAD83").alias("datum")))


def land_coordinates(captures: DataFrame) -> DataFrame:
    """Land office coordinates; datum NAD27 when the page says so anywhere, else NAD83."""
    return (captures
            .filter((F.col("kind") == "land") & F.col("error").isNull())
            .select("capture_id", "api_number", land_pair(F.col("body")).alias("p"))
            .filter(F.col("p").isNotNull())
            .select("capture_id", "api_number", "p.latitude", "p.longitude", "p.datum"))
