"""Licence scans: documents whose whole text is a known licence.

Two copies of a licence differ in case, line breaks, punctuation, copyright
lines and a few spellings.  All of that is levelled first; what is left is
hashed and looked up among the digests of known licences, so a match means equal
wording from the first word to the last.  Built-in string functions only.
"""

from __future__ import annotations

from importlib.resources import files

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from leasekit.session import bounded_broadcast

# Spellings that licence texts use for the same word, each with the one that stands for both.
EQUIVALENT = {
    "acknowledgement": "acknowledgment",
    "authorisation": "authorization",
    "centre": "center",
    "favour": "favor",
    "honour": "honor",
    "licence": "license",
    "merchantibility": "merchantability",
    "modelling": "modeling",
    "non infringement": "noninfringement",
    "organisation": "organization",
    "per cent": "percent",
    "programme": "program",
    "recognise": "recognize",
    "sub license": "sublicense",
    "whilst": "while",
    "wilful": "willful",
}


# A copyright notice, as opposed to wording such as "the above copyright notice" that a line break cuts: it
# begins a line or follows the title, and has a sign, a year or its own paragraph.  A year may follow any list
# of holders.  The notice ends with the line or where the licence's wording begins.
_YEAR = r"(?:(?:19|20)\d\d|year|yyyy)\b"
_WORDING = r"[^\w\n]*(?:notices?|holders?|owners?|laws?|licen[sc]es?|statements?|and|or|in|to|is)\b"
_NOTICE = (r"(?m)(^|\blicen[sc]e\b)[^\w\n]*?(?:copyright[^\w\n]*(?:\(c\)|©)|copyright\b(?!" + _WORDING + r")[^\n]*?\b" + _YEAR
           + r"|(?:\(c\)|©)[^\w\n]*" + _YEAR + r"|(?<=\A|\n[ \t\r]{0,9}\n)copyright\b|all rights reserved[^\w\n]*$)"
           r"[^\n]*?(?=$|\bpermission (?:is hereby granted|to use)|\bredistribution and use|\bthis software is provided"
           r"|\beveryone is permitted)")


def canonical(text: str) -> Column:
    """A text's words in lower case and one spelling, without punctuation and copyright notices."""
    lines = F.regexp_replace(F.lower(F.coalesce(text, F.lit(""))), _NOTICE, "$1 ")
    words = F.trim(F.regexp_replace(lines, r"[^\p{L}\p{N}]+", " "))
    for other, usual in EQUIVALENT.items():
        words = F.replace(words, F.lit(other), F.lit(usual))
    return words


def digest(text: str) -> Column:
    """SHA-256 of the canonical text; null for a text without words."""
    return F.sha2(F.nullif(canonical(text), F.lit("")), 256)


def known_licenses(spark: SparkSession) -> DataFrame:
    """``license_id, text`` of the licences that come with the package."""
    folder = files("leasekit.llm") / "licenses"
    rows = [(file.name.removesuffix(".txt"), file.read_text(encoding="utf-8")) for file in folder.iterdir()]
    return spark.createDataFrame(sorted(rows), "license_id string, text string")


def _layouts(text: str) -> Column:
    """A licence with and without its title and its notes on how to apply it, each also in a single line."""
    parts = F.split(F.ltrim(F.regexp_replace(text, r"\r", "")), r"\n[ \t]*\n", 2)
    titled = (F.size(parts) == 2) & (F.length(parts[0]) < 200) & F.rlike(parts[0], F.lit("(?i)licen[sc]e"))
    whole = F.array(F.col(text), F.when(titled, parts[1]))
    texts = F.concat(whole, F.transform(whole, lambda t: F.regexp_replace(t, r"(?s)(\bEND OF TERMS AND CONDITIONS\b).*", "$1")))
    return F.array_compact(F.concat(texts, F.transform(texts, lambda t: F.regexp_replace(t, r"\s+", " "))))


def find_licenses(docs: DataFrame, known: DataFrame) -> DataFrame:
    """``doc_id, text_digest, license_id`` of every document in ``doc_id, text``.

    ``license_id`` is null unless the whole text is a known licence, whose title
    and closing notes on how to apply it may be missing; of known licences with
    the same wording, the first id counts.  Line breaks may differ, but a licence
    with copyright notices inside its paragraphs is found only where these begin
    a line as in the known text, or all of it is one line.  Null and blank texts
    have no digest.  Only digests are compared, so the table of known licences
    may have any size.
    """
    layouts = known.select("license_id", F.explode(_layouts("text")).alias("text"))
    digests = layouts.select(digest("text").alias("text_digest"), "license_id").filter("text_digest IS NOT NULL")
    digests = digests.groupBy("text_digest").agg(F.min("license_id").alias("license_id"))
    return (docs.select("doc_id", digest("text").alias("text_digest"))
            .join(bounded_broadcast(digests), "text_digest", "left").select("doc_id", "text_digest", "license_id"))
