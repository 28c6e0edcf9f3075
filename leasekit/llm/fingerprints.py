"""Document fingerprints: the smallest hashes of a text's word shingles.

The ``SIZE`` smallest distinct shingle hashes of a text are a random sample of
its shingles that depends on nothing else, so two fingerprints tell how much two
texts share, and the fingerprint of several parts is the smallest hashes of
theirs.  Everything is built-in array functions; nothing leaves the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from leasekit.operators.sequence import with_sequence

SIZE = 128
SHINGLE_WORDS = 5
_HASHES = float(2**64)


def with_fingerprint(docs: DataFrame, text: str, name: str, words: int = SHINGLE_WORDS, size: int = SIZE) -> DataFrame:
    """Add column ``name``: the ``size`` smallest distinct hashes of the text's shingles, ascending.

    Words are cut at white space, in lower case.  A text of fewer words than a
    shingle is one shingle; a null or blank text has an empty fingerprint.
    """
    parts = F.filter(F.split(F.lower(F.coalesce(text, F.lit(""))), r"\s+"), lambda w: w != "")
    hashed = docs.withColumn("_words", F.transform(parts, lambda w: F.xxhash64(w)))
    first = F.slice("_words", 1, F.greatest(F.size("_words") - (words - 1), F.least(F.size("_words"), F.lit(1))))
    # get() gives null past the end, which the hash skips.
    shingles = F.transform(first, lambda w, i: F.xxhash64(w, *(F.get("_words", i + k) for k in range(1, words))))
    return (hashed.withColumn("_shingles", shingles)
            .withColumn(name, F.slice(F.sort_array(F.array_distinct("_shingles")), 1, size))
            .drop("_words", "_shingles"))


def resemblance(a: str, b: str, size: int = SIZE) -> Column:
    """Estimated share of the shingles of either text that both have; 1 for two empty fingerprints."""
    smallest = F.slice(F.sort_array(F.array_union(a, b)), 1, size)
    shared = F.size(F.array_intersect(smallest, F.array_intersect(a, b)))
    return F.when((F.size(a) == 0) & (F.size(b) == 0), 1.0).otherwise(shared / F.size(smallest))


def distinct_shingles(a: str | Column, size: int = SIZE) -> Column:
    """Estimated number of distinct shingles; exact for texts with fewer than ``size``."""
    highest = F.element_at(a, size).cast("double") + _HASHES / 2
    return F.when(F.size(a) < size, F.size(a).cast("double")).otherwise((size - 1) * _HASHES / highest)


def containment(a: str, b: str, size: int = SIZE) -> Column:
    """Estimated share of the shingles of ``a`` that ``b`` has too; 1 if ``a`` has none."""
    union = distinct_shingles(F.slice(F.sort_array(F.array_union(a, b)), 1, size), size)
    own = distinct_shingles(a, size)
    return F.when(F.size(a) == 0, 1.0).otherwise(F.least(F.lit(1.0), resemblance(a, b, size) * union / own))


def merge_fingerprints(parts: DataFrame, key: str, fingerprint: str, size: int = SIZE) -> DataFrame:
    """``key, fingerprint`` of all parts with one key together.

    Hashes are ranked before they are gathered, so a key with very many parts
    never holds more than ``size`` of them in one row.
    """
    hashes = parts.select(key, F.explode(fingerprint).alias("_hash")).distinct()
    ranked = hashes.withColumn("_rank", F.row_number().over(Window.partitionBy(key).orderBy("_hash")))
    return (ranked.filter(F.col("_rank") <= size).groupBy(key)
            .agg(F.sort_array(F.collect_list("_hash")).alias(fingerprint)))


def as_text(fingerprint: str) -> Column:
    """A fingerprint as 16 hexadecimal digits for each hash."""
    return F.lower(F.array_join(F.transform(fingerprint, lambda h: F.lpad(F.hex(h), 16, "0")), ""))


def with_next_text(docs: DataFrame) -> DataFrame:
    """``doc_id, text, head, next_text_fingerprint`` with the start of the next document by ``doc_id``.

    ``head`` holds as many code points as a quarter of the text, or all that the
    next document has; after the last document comes the first.  Only ids and
    lengths are sorted; texts are shuffled once by id, and of the next text only
    the start that is wanted.  Null texts count as empty and a null id as the
    smallest.  Of documents that share an id, the next document is the one whose
    text comes first.
    """
    # Both joins read these two columns, so that they can share one shuffle of the texts.
    docs = docs.select(F.coalesce("doc_id", F.lit(-2**63)).alias("key"), F.coalesce("text", F.lit("")).alias("text"))
    quarters = docs.groupBy("key").agg(F.max(F.length("text") / 4).cast("int").alias("quarter"))
    order = with_sequence(quarters, ["key"])
    total = order.agg(F.max("seq")).first()[0] or 1
    wanted = order.select((F.col("seq") % total + 1).alias("seq"), F.col("key").alias("to"), "quarter")
    givers = order.select("seq", "key").join(wanted, "seq").drop("seq")
    given = with_fingerprint(docs.join(givers, "key"), "text", "next_text_fingerprint")
    heads = given.select(F.col("to").alias("key"), F.expr("substring(text, 1, quarter)").alias("head"),
                         "next_text_fingerprint")
    return docs.join(heads.groupBy("key").agg(F.min_by(F.struct("head", "next_text_fingerprint"), "head").alias("next")),
                     "key").select(F.nullif("key", F.lit(-2**63)).alias("doc_id"), "text", "next.*")


def edited_fingerprints(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fingerprints of every document and of an edited copy, with how alike they and the next document look.

    The edited copy ends in the start of the next document instead of its own
    last quarter, so the estimates can be held against known overlaps.
    """
    docs = with_next_text(spark.read.parquet(f"{sf_dir}/documents.parquet")).withColumn("n_chars", F.length("text"))
    edited = docs.withColumn("edited", F.expr(
        "concat(substring(text, 1, n_chars - n_chars div 4), substring(head, 1, int(n_chars div 4)))"))
    both = with_fingerprint(with_fingerprint(edited, "text", "own"), "edited", "changed")
    return both.select("doc_id", F.col("n_chars").cast("long").alias("n_chars"),
                       F.sha2("edited", 256).alias("edited_sha256"), as_text("own").alias("fingerprint"),
                       as_text("changed").alias("edited_fingerprint"), resemblance("own", "changed").alias("near_edited"),
                       resemblance("own", "next_text_fingerprint").alias("near_next"))
