"""Declared schemas of the engine's tables.

Identifiers are always text: district codes carry letters and lease numbers
carry leading zeros, so no column is ever inferred.
"""

from pyspark.sql.types import (BooleanType, DateType, DoubleType, IntegerType, LongType,
                               StringType, StructField, StructType, TimestampType)


def _schema(*fields):
    return StructType([StructField(n, t, True) for n, t in fields])


S, L, I, D, B = StringType(), LongType(), IntegerType(), DoubleType(), BooleanType()

CAPTURES = _schema(
    ("capture_id", L), ("kind", S), ("request_key", S), ("attempt", I),
    ("district", S), ("lease_number", S), ("well_type", S), ("pattern", S),
    ("api_id", S), ("api_number", S), ("url", S), ("body", S), ("body_text", S),
    ("alert_text", S), ("error", S), ("fetched_at", TimestampType()))

LEASES = _schema(("lease_number", S), ("district", S), ("name", S), ("well_type", S),
                 ("source_file", S), ("line_no", L))

LEASE_METADATA = _schema(("lease_key", S), ("county", S), ("api_id", S), ("operator", S),
                         ("operator_no", S), ("lat", D), ("lon", D), ("datum", S))

MONTH_MASKS = _schema(("lease_key", S), ("year", I), ("month_mask", I))

STATE_DOCS = _schema(("doc_id", L), ("kind", S), ("path", S), ("text", S))

DISCLOSURES = _schema(("row_no", L), ("APINumber", S), ("Latitude", S), ("Longitude", S),
                      ("JobStartDate", S), ("OperatorName", S), ("TotalBaseWaterVolume", S))

API_LIST = _schema(("row_no", L), ("api_number", S))
INDEX_DOCS = _schema(("doc_id", L), ("path", S), ("text", S))

DISTRICTS = _schema(("district", S), ("form_code", S))
COUNTIES = _schema(("county", S), ("fips", S))
PATTERNS = _schema(("pattern", S), ("position", I))
SEARCHES_DONE = _schema(("district", S), ("pattern", S))

TABLES = {
    "captures": CAPTURES, "leases": LEASES, "lease_metadata": LEASE_METADATA,
    "month_masks": MONTH_MASKS, "state_docs": STATE_DOCS, "disclosures": DISCLOSURES,
    "api_list": API_LIST, "index_docs": INDEX_DOCS, "districts": DISTRICTS, "counties": COUNTIES,
    "patterns": PATTERNS, "searches_done": SEARCHES_DONE,
}

# The enriched monthly production table, keyed by (lease_key, period).
PRODUCTION = _schema(
    ("lease_key", S), ("period", DateType()), ("api_number", S), ("lease_number", S),
    ("lease_name", S), ("well_number", S), ("district", S), ("county", S),
    ("latitude", D), ("longitude", D), ("datum", S), ("well_type", S), ("operator", S),
    ("operator_no", S), ("field", S), ("field_no", S), ("gas_production", D),
    ("gas_disposition", D), ("oil_production", D), ("oil_disposition", D))

# Column order of the production CSV export.
EXPORT_COLUMNS = [
    "api_number", "lease_number", "lease_name", "well_number", "district", "county",
    "latitude", "longitude", "well_type", "operator", "operator_no", "field", "field_no",
    "date", "month", "year", "gas_production", "gas_disposition",
    "oil_production", "oil_disposition",
]

LOCATION_COLUMNS = ["api_number", "latitude", "longitude", "datum", "source"]
CATALOG_COLUMNS = ["lease_number", "district", "name", "well_type"]

__all__ = ["CAPTURES", "LEASES", "LEASE_METADATA", "MONTH_MASKS", "STATE_DOCS", "DISCLOSURES",
           "API_LIST", "DISTRICTS", "COUNTIES", "PATTERNS", "SEARCHES_DONE", "TABLES",
           "PRODUCTION", "EXPORT_COLUMNS", "LOCATION_COLUMNS", "CATALOG_COLUMNS", "B"]
