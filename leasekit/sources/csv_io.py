"""CSV sources and sinks: lease catalogs, well lists, locations and the production export.

CSV files are read by header name and entirely as text (district ``08``
and lease ``00022`` must not become numbers), with the source file and its
position recorded so that "first listing wins" rules can be applied later.
Writers produce folders of part files; Spark commits them atomically, so a
failed task never leaves half a file behind.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leasekit import schemas
from leasekit.functions.text import strip_ws

# Options that make Spark's CSV reader and writer treat every value as
# uninterpreted text: double quotes escape themselves, spaces are kept and
# an empty value is written as nothing.
CSV_TEXT = {"header": "true", "escape": '"', "ignoreLeadingWhiteSpace": "false",
            "ignoreTrailingWhiteSpace": "false"}
CSV_WRITE = {**CSV_TEXT, "emptyValue": "", "nullValue": ""}
# Cells that a data row may have at least before the reader calls it broken, whatever the header's length.
MAX_ROW_CELLS = 20480


def read_leases(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Lease catalog CSVs (``lease_number, district, name, well_type``) as text.

    Accepts a glob or a list; records ``source_file`` and a ``line_no`` that
    orders rows within a file (the split's start offset, then the row's
    position in the split).  Columns are found by each file's own header.
    """
    return _with_file_order(spark, paths, schemas.CATALOG_COLUMNS)


def _with_file_order(spark: SparkSession, paths: str | list[str], columns: list[str]) -> DataFrame:
    """``columns`` plus ``source_file`` and the 1-based ``line_no`` of each row within its file.

    The first row of every file is its header; a column that it lacks is null.
    Rows of one split arrive in file order and splits are ordered by their
    start offset, both taken at the scan.  All rows are numbered in one
    distributed sort, so a large file is never one task's work.
    """
    from leasekit.operators.sequence import with_sequence
    from leasekit.session import bounded_broadcast

    width = _widest_header(spark, paths)
    cells = [f"_c{i}" for i in range(width)]
    raw = (spark.read.schema(", ".join(f"{c} string" for c in cells))
           .options(**{**CSV_TEXT, "header": "false", "maxColumns": str(max(width + 1, MAX_ROW_CELLS))}).csv(paths)
           .select(F.array(*cells).alias("_cells"), F.col("_metadata.file_path").alias("source_file"),
                   F.struct(F.col("_metadata.file_block_start"), F.monotonically_increasing_id()).alias("_at")))
    headers = raw.groupBy("source_file").agg(F.min_by("_cells", "_at").alias("_header"), F.min("_at").alias("_first"))
    rows = raw.join(bounded_broadcast(headers), "source_file").filter("_at > _first")
    named = [F.get("_cells", F.array_position("_header", c).cast("int") - 1).alias(c) for c in columns]
    numbered = with_sequence(rows.select(*named, "source_file", "_at"), ["source_file", "_at"], "_seq")
    starts = numbered.groupBy("source_file").agg(F.min("_seq").alias("_start"))
    return (numbered.join(bounded_broadcast(starts), "source_file")
            .select(*columns, "source_file", (F.col("_seq") - F.col("_start") + 1).alias("line_no")))


def _widest_header(spark: SparkSession, paths: str | list[str]) -> int:
    """At least as many cells as the longest header of the files has; commas within quotes count too.

    A header is the first line of a file, so only splits that start a file send theirs on.
    """
    first = (spark.read.text(paths)
             .select("value", F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("start"),
                     F.monotonically_increasing_id().alias("at"))
             .filter("start = 0").groupBy("file").agg(F.min_by("value", "at").alias("header")))
    return first.agg(F.max(F.size(F.split("header", ",")))).first()[0] or 1


def read_api_csv(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """A CSV of well numbers (column ``api_number``, by header name, as text) as ``row_no, api_number``.

    ``row_no`` orders rows by file name, then line, so ``read_api_list``
    keeps the input order.
    """
    from pyspark.sql import Window

    from leasekit.session import bounded_broadcast

    ordered = _with_file_order(spark, paths, ["api_number"])
    # Files are ranked on a table of their names alone (one row per file), then joined back.
    files = (ordered.select("source_file").distinct()
             .select("source_file", F.row_number().over(Window.orderBy("source_file")).alias("_file")))
    return (ordered.join(bounded_broadcast(files), "source_file")
            .select((F.col("_file") * F.lit(1 << 32) + F.col("line_no")).cast("long").alias("row_no"),
                    "api_number"))


def write_leases(catalog: DataFrame, path: str) -> None:
    """Overwrite a four-column catalog CSV sorted by district then lease number, as text.

    The sort is a range-partitioned global sort, so part files concatenated
    in name order are in catalog order; the header is written even when the
    catalog is empty.
    """
    (catalog.select(*schemas.CATALOG_COLUMNS)
     .orderBy("district", "lease_number")
     .write.mode("overwrite").options(**CSV_WRITE).csv(path))


def read_api_list(api_list: DataFrame, extra: list[str] | None = None) -> DataFrame:
    """Well numbers to look up: ``extra`` first, then the list by ``row_no``.

    Values are trimmed, blanks dropped, non-digits removed; duplicates stay.
    ``seq`` is the 1-based position, assigned by a distributed global sort.
    """
    from leasekit.operators.sequence import with_sequence

    listed = api_list.select(F.lit(1).alias("src"), F.col("row_no").alias("ord"), strip_ws("api_number").alias("v"))
    if extra:
        given = api_list.sparkSession.createDataFrame(
            [(0, i, v) for i, v in enumerate(extra)], "src int, ord bigint, v string")
        listed = given.select("src", "ord", strip_ws("v").alias("v")).unionByName(listed)
    kept = listed.filter(F.col("v").isNotNull() & (F.col("v") != "")) \
        .select("src", "ord", F.regexp_replace("v", r"\D", "").alias("api_number"))
    return with_sequence(kept, ["src", "ord"], "seq").select("seq", "api_number")


def write_locations(locations: DataFrame, path: str, order: str = "row_no") -> None:
    """Overwrite the five-column locations CSV in input order."""
    (locations.orderBy(order).select(*schemas.LOCATION_COLUMNS)
     .write.mode("overwrite").options(**CSV_WRITE).csv(path))


def read_csv_text(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.options(**CSV_TEXT, inferSchema="false").csv(path)
