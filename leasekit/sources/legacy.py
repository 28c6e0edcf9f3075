"""Take over legacy JSON state: lease state documents and discovery checkpoints.

Each legacy file is one pretty-printed JSON object stored as a text column
(``state_docs``).  Documents are parsed with ``from_json`` into maps whose
values keep their raw JSON text, so lists, strings and numbers can each be
checked before use; nothing is parsed in Python.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leasekit.functions.text import month_bit, month_index

def _lease_fields(state_docs: DataFrame, values: str) -> DataFrame:
    """``doc_id, lease_key, fields`` for every lease of every lease-state document, with values of one type."""
    parsed = F.from_json("text", f"struct<leases: map<string, map<string, {values}>>>")
    return (state_docs.filter(F.col("kind") == "lease_state")
            .select("doc_id", F.explode_outer(parsed["leases"]).alias("lease_key", "fields"))
            .filter(F.col("lease_key").isNotNull()))


def legacy_month_masks(state_docs: DataFrame, lowest_doc_wins: bool = True) -> DataFrame:
    """Legacy month lists as masks.

    Keys that are whole years with a list value count; ``_`` keys, other keys,
    non-lists and unknown month names (case matters) are skipped, and zero
    masks are dropped.  With ``lowest_doc_wins`` one document decides each
    lease and year; otherwise every document's mask is returned for OR-ing.
    """
    items = F.when(F.schema_of_variant("v").startswith("ARRAY"), F.try_variant_get("v", "$", "array<variant>"))
    names = F.transform(items, lambda item: F.try_variant_get(item, "$", "string"))
    mask = F.aggregate(names, F.lit(0),
                       lambda acc, n: acc.bitwiseOR(
                           F.coalesce(month_bit(month_index(n)), F.lit(0))))
    rows = (_lease_fields(state_docs, "variant")
            .select("doc_id", "lease_key", F.explode_outer("fields").alias("k", "v"))
            .filter(F.col("k").rlike("^[0-9]+$"))
            .select("doc_id", "lease_key", F.col("k").try_cast("int").alias("year"),
                    mask.cast("int").alias("month_mask"))
            .filter(F.col("year").isNotNull() & F.col("month_mask").isNotNull()
                    & (F.col("month_mask") != 0)))
    if not lowest_doc_wins:
        return rows.select("lease_key", "year", "month_mask")
    return (rows.groupBy("lease_key", "year")
            .agg(F.min(F.struct("doc_id", "month_mask")).alias("f"))
            .select("lease_key", "year", F.col("f.month_mask").alias("month_mask")))


def _when_empty(candidate: DataFrame, existing: DataFrame) -> DataFrame:
    """``candidate`` rows only if ``existing`` has no row (one row is read to decide)."""
    probe = existing.limit(1).select(F.lit(1).alias("_exists"))
    return candidate.join(probe, F.lit(True), "left_anti")


def legacy_metadata(state_docs: DataFrame) -> DataFrame:
    """Lease metadata from legacy documents; a lease needs a county, well id,
    operator or latitude to be kept, and the lowest document wins."""
    f = F.col("fields")
    values = F.struct(
        f["_county"].alias("county"), f["_api_id"].alias("api_id"), f["_operator"].alias("operator"),
        f["_operator_no"].alias("operator_no"), f["_lat"].try_cast("double").alias("lat"),
        f["_lon"].try_cast("double").alias("lon"))
    rows = (_lease_fields(state_docs, "string").select("doc_id", "lease_key", values.alias("v"))
            .filter(F.col("v.county").isNotNull() | F.col("v.api_id").isNotNull()
                    | F.col("v.operator").isNotNull() | F.col("v.lat").isNotNull()))
    return (rows.groupBy("lease_key").agg(F.min(F.struct("doc_id", "v")).alias("f"))
            .select("lease_key", "f.v.county", "f.v.api_id", "f.v.operator", "f.v.operator_no",
                    "f.v.lat", "f.v.lon", F.lit(None).cast("string").alias("datum")))


def import_legacy_metadata(state_docs: DataFrame, metadata: DataFrame) -> DataFrame:
    """Saved metadata if there is any, else the legacy documents' metadata."""
    cols = ["lease_key", "county", "api_id", "operator", "operator_no", "lat", "lon", "datum"]
    return metadata.select(*cols).unionByName(_when_empty(legacy_metadata(state_docs), metadata))


def import_legacy_months(state_docs: DataFrame, masks: DataFrame) -> DataFrame:
    """Saved masks plus legacy masks for (lease, year) pairs not saved yet."""
    imported = legacy_month_masks(state_docs, lowest_doc_wins=True)
    saved = masks.select("lease_key", "year", "month_mask")
    return saved.unionByName(imported.join(saved.select("lease_key", "year"), ["lease_key", "year"], "left_anti"))


def migrate_legacy_state(state_docs: DataFrame, metadata: DataFrame, masks: DataFrame) -> DataFrame:
    """Month masks after taking over legacy state; nothing is imported when
    metadata already exists, so a second migration changes nothing."""
    imported = legacy_month_masks(state_docs, lowest_doc_wins=True)
    saved = masks.select("lease_key", "year", "month_mask")
    new = _when_empty(imported.join(saved.select("lease_key", "year"), ["lease_key", "year"], "left_anti"),
                      metadata)
    return saved.unionByName(new)


def import_search_state(state_docs: DataFrame) -> DataFrame:
    """Discovery checkpoints (district to pattern list) as a distinct done-search table.

    Non-list values and non-string list items are ignored; values are kept
    as written.
    """
    items = F.when(F.schema_of_variant("v").startswith("ARRAY"), F.variant_get("v", "$", "array<variant>"))
    return (state_docs.filter(F.col("kind") == "search_state")
            .select(F.explode_outer(F.from_json("text", "map<string,variant>")).alias("district", "v"))
            .filter(F.col("district").isNotNull())
            .select("district", F.explode_outer(items).alias("item"))
            .filter(F.schema_of_variant("item") == "STRING")
            .select("district", F.variant_get("item", "$", "string").alias("pattern"))
            .distinct())


def import_coordinate_index(docs: DataFrame) -> DataFrame:
    """Older coordinate indexes, JSON objects of ``{api: [lat, lon]}``, as one index table.

    An entry counts if its list holds exactly two members, each a JSON number
    or the text of a plain decimal.  The lowest document with such an entry
    decides a well; texts that hold no JSON object give nothing.
    """
    def number(item: Column) -> Column:
        kind, text = F.schema_of_variant(item), F.try_variant_get(item, "$", "string")
        numeric = kind.isin("BIGINT", "DOUBLE", "FLOAT") | kind.startswith("DECIMAL")
        plain = (kind == "STRING") & text.rlike(r"^[+-]?[0-9]+(\.[0-9]+)?\z")
        return F.when(numeric | plain, text.try_cast("double"))

    pair = F.when(F.schema_of_variant("v").startswith("ARRAY"), F.try_variant_get("v", "$", "array<variant>"))
    entries = (docs.select("doc_id", F.explode_outer(F.from_json("text", "map<string,variant>")).alias("api_number", "v"))
               .filter(F.col("api_number") != "")
               .select("doc_id", "api_number", pair.alias("pair")).filter(F.size("pair") == 2)
               .select("doc_id", "api_number", number(F.get("pair", F.lit(0))).alias("latitude"),
                       number(F.get("pair", F.lit(1))).alias("longitude"))
               .filter(F.col("latitude").isNotNull() & F.col("longitude").isNotNull()))
    return (entries.groupBy("api_number").agg(F.min(F.struct("doc_id", "latitude", "longitude")).alias("first"))
            .select("api_number", "first.latitude", "first.longitude", "first.doc_id"))
