"""Jobs that write: discovery runs, quarantines, the coordinate index, lookups and state take-over.

Each job takes its inputs as DataFrames and its outputs as folders, writes
with overwrite into folders it alone owns (a ``batch_id=N`` folder where a
job runs repeatedly), and returns what it wrote, read back.  No job writes
into a folder it reads from.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from leasekit import schemas
from leasekit.operators import catalog, coverage, locations, pages, reports
from leasekit.sources import csv_io, legacy
from leasekit.sources.tables import load_coordinate_index


@dataclass
class DiscoveryResult:
    catalog: DataFrame
    done: DataFrame


def run_discovery(spark: SparkSession, captures: DataFrame, existing: DataFrame, done: DataFrame,
                  out_dir: str, batch_id: int) -> DiscoveryResult:
    """One discovery run: the catalog of all sources as a sorted four-column CSV and the new done set.

    Existing catalog rows win; searches that ended with data or an empty
    result join the done set once each, while searches with only retries stay
    pending.  A resumed run over the same captures writes the same catalog.
    """
    cat_path = f"{out_dir}/catalog/batch_id={batch_id}"
    done_path = f"{out_dir}/searches_done/batch_id={batch_id}"
    csv_io.write_leases(catalog.full_lease_catalog(captures, existing), cat_path)
    catalog.record_searches(done, captures).write.mode("overwrite").parquet(done_path)
    return DiscoveryResult(csv_io.read_csv_text(spark, cat_path), spark.read.parquet(done_path))


def write_roster_catalog(captures: DataFrame, path: str) -> None:
    """Roster lines as a four-column lease CSV (header included), repeats kept, in roster order."""
    (pages.roster_leases(captures).orderBy("capture_id", "line_no").select(*schemas.CATALOG_COLUMNS)
     .write.mode("overwrite").options(**csv_io.CSV_WRITE).csv(path))


def quarantine_captures(spark: SparkSession, captures: DataFrame, quarantine_path: str) -> DataFrame:
    """Write captures that fail a validity check, with the reason; return the valid ones."""
    reports.quarantine_bad_captures(captures).write.mode("overwrite").parquet(quarantine_path)
    return reports.valid_captures(captures)


def quarantine_catalog(spark: SparkSession, leases: DataFrame, districts: DataFrame, out_dir: str) -> DataFrame:
    """Normalise catalog rows; rows other than ``ok`` go to a quarantine table, the rest are returned."""
    normalized = catalog.normalize_lease_catalog(leases, districts)
    normalized.write.mode("overwrite").parquet(f"{out_dir}/normalized")
    written = spark.read.parquet(f"{out_dir}/normalized")
    written.filter("status <> 'ok'").write.mode("overwrite").parquet(f"{out_dir}/quarantine")
    return written.filter("status = 'ok'")


def save_coordinate_index(spark: SparkSession, disclosures: DataFrame, path: str) -> DataFrame:
    """Build the coordinate index once and keep it as a table for later lookups."""
    locations.coordinate_index(disclosures).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def take_over_coordinate_index(spark: SparkSession, docs: DataFrame, path: str) -> DataFrame:
    """Save older JSON coordinate indexes as the index table that lookups read."""
    legacy.import_coordinate_index(docs).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def repair_months(spark: SparkSession, masks: DataFrame, captures: DataFrame, out_dir: str) -> DataFrame:
    """Write the month state without its lost months, so that they are requested again; ``masks`` stays as it is."""
    lost = coverage.repair_month_state(masks, captures)
    coverage.without_lost_months(masks, lost).write.mode("overwrite").parquet(f"{out_dir}/month_masks")
    return spark.read.parquet(f"{out_dir}/month_masks")


def run_lookup(spark: SparkSession, api_list: DataFrame, captures: DataFrame, index_path: str,
               path: str) -> DataFrame:
    """Resolve every listed well by the saved index and overwrite the five-column locations CSV in input order."""
    resolved = locations.resolve_well_locations(api_list, captures, load_coordinate_index(spark, index_path))
    csv_io.write_locations(resolved, path)
    return csv_io.read_csv_text(spark, path)


def migrate_legacy(spark: SparkSession, state_docs: DataFrame, metadata: DataFrame, masks: DataFrame,
                   out_dir: str) -> tuple[DataFrame, DataFrame]:
    """Take over legacy JSON state into the table format; nothing is imported if metadata exists.

    Writes ``lease_metadata`` and ``month_masks`` below ``out_dir`` (never
    over the tables read) and returns them read back.
    """
    legacy.import_legacy_metadata(state_docs, metadata).write.mode("overwrite").parquet(f"{out_dir}/lease_metadata")
    legacy.migrate_legacy_state(state_docs, metadata, masks).write.mode("overwrite").parquet(f"{out_dir}/month_masks")
    return spark.read.parquet(f"{out_dir}/lease_metadata"), spark.read.parquet(f"{out_dir}/month_masks")
