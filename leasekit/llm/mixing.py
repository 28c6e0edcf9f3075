"""Mixing documents to target weights of domains, with soft membership.

A classifier fitted to a table of labelled documents gives every document a
probability for each domain.  The documents' rates, how often each should be
seen, then solve a least-squares problem by projected gradient: the expected
tokens of every domain, summed over all documents by their probabilities, shall
meet the domain's target.  A step needs one sum for each domain, and a
document's rate follows from its own probabilities and the steps so far, so
rates are never stored or shuffled.
"""

from __future__ import annotations

import math
import warnings
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from leasekit.session import cut_lineage

LABELLED_SAMPLE = 5_000
WORDS_PER_DOMAIN = 24
LANGUAGE_TARGETS = {"de": 0.2, "en": 0.5, "es": 0.12, "fr": 0.18}


def _words(text: str) -> Column:
    """Words between white space; a null text has none."""
    return F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[\x20\x09-\x0D]+"), "")


def _score(bias: float, weights: dict[str, float]) -> Column:
    """The bias and the weights of all ``_words``."""
    table = F.create_map(*[F.lit(x) for pair in weights.items() for x in pair])
    return F.aggregate("_words", F.lit(bias), lambda total, word: total + table[word])


@dataclass
class Mixture:
    """Domains, the classifier's weights, and the steps that lead to the rates."""

    domains: list[str]
    least_rate: float
    words: list[str] = field(default_factory=list)
    bias: list[float] = field(default_factory=list)
    weights: dict[str, list[float]] = field(default_factory=dict)
    steps: list[list[float]] = field(default_factory=list)
    # The largest share of its target by which a domain is missed.
    miss: float = 0.0

    def with_membership(self, docs: DataFrame) -> DataFrame:
        """Add ``tokens``, the number of words, and ``membership``, the probability of each domain."""
        docs = docs.withColumn("_words", _words("text")).withColumn("tokens", F.size("_words").cast("long"))
        if not self.words:
            even = F.array(*[F.lit(1 / len(self.domains))] * len(self.domains))
            return docs.withColumn("membership", even).drop("_words")
        docs = docs.withColumn("_words", F.array_intersect("_words", F.array(*map(F.lit, self.words))))
        for i, domain in enumerate(self.domains):
            docs = docs.withColumn(f"_{i}", _score(self.bias[i], dict(zip(self.words, self.weights[domain]))))
        docs = docs.withColumn("_best", F.greatest(*[f"_{i}" for i in range(len(self.domains))])
                               if len(self.domains) > 1 else F.col("_0"))
        docs = docs.withColumn("_odds", F.array(*[F.exp(F.col(f"_{i}") - F.col("_best"))
                                                  for i in range(len(self.domains))]))
        total = F.aggregate("_odds", F.lit(0.0), lambda s, x: s + x)
        return (docs.withColumn("_total", total)
                .withColumn("membership", F.transform("_odds", lambda x: x / F.col("_total")))
                .drop("_words", "_best", "_odds", "_total", *[f"_{i}" for i in range(len(self.domains))]))

    def rate(self) -> Column:
        """How often to see a document, from its ``membership``."""
        if not self.steps:
            return F.lit(1.0)
        steps = F.array(*[F.array(*map(F.lit, step)) for step in self.steps])

        def move(rate: Column, step: Column) -> Column:
            slope = sum((F.col("membership")[i] * step[i] for i in range(len(self.domains))), F.lit(0.0))
            return F.greatest(F.lit(self.least_rate), rate - slope)

        return F.aggregate(steps, F.lit(1.0), move)


def _fit_classifier(mix: Mixture, docs: DataFrame, labelled: DataFrame) -> None:
    """Naive Bayes on which of the domains' most common words a document holds.

    A document without any of them keeps the shares of the labelled documents.
    """
    labelled = labelled.filter(F.col("domain").isin(mix.domains)).select("doc_id", "domain")
    chosen = labelled.orderBy(F.xxhash64("doc_id"), "doc_id", "domain").limit(LABELLED_SAMPLE)
    sample = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")  # at most LABELLED_SAMPLE rows
    held = cut_lineage(sample.select("domain", F.array_distinct(_words("text")).alias("words")))
    sizes = dict(held.groupBy("domain").count().collect())
    if not sizes:
        return
    counts = held.select("domain", F.explode("words").alias("word")).filter("word != ''").groupBy("word").agg(
        *[F.count_if(F.col("domain") == d).alias(f"n{i}") for i, d in enumerate(mix.domains)])
    counts = cut_lineage(counts)
    found = {row.word: list(row)[1:] for i in range(len(mix.domains))
             for row in counts.orderBy(F.desc(f"n{i}"), "word").limit(WORDS_PER_DOMAIN).collect()}
    mix.words = sorted(found)
    total = sum(sizes.values())
    for i, domain in enumerate(mix.domains):
        size = sizes.get(domain, 0)
        shares = [(found[word][i] + 0.5) / (size + 1) for word in mix.words]
        mix.weights[domain] = [math.log(p) for p in shares]
        mix.bias.append(math.log((size + 0.5) / (total + 1)))


def fit_mixture(docs: DataFrame, labelled: DataFrame, targets: dict[str, float], least_rate: float = 0.0,
                room: float = 0.05, max_steps: int = 40, tolerance: float = 1e-3) -> tuple[Mixture, DataFrame]:
    """Fit rates for ``doc_id, text``; also returns every document's ``doc_id, tokens, membership``.

    ``labelled`` holds ``doc_id, domain``; the classifier is fitted to up to
    ``LABELLED_SAMPLE`` of its rows, taken by hash.  ``targets`` gives the weight
    of each domain.  The total is the smallest at which no domain has to lose
    tokens, and a share of ``room`` more, since a document between domains
    brings tokens to all of them.  Each gradient is scaled by the domain's and the document's
    tokens, which makes a full step safe.  Null texts count as empty; without
    labelled documents all domains are equally likely; an empty table needs no
    steps.  Should ``max_steps`` not suffice, a warning says so, and ``miss`` of
    the mixture holds the largest share by which a target is missed.
    """
    domains = sorted(targets)
    mix = Mixture(domains, least_rate)
    _fit_classifier(mix, docs, labelled)
    members = cut_lineage(mix.with_membership(docs.select("doc_id", "text")).select("doc_id", "tokens", "membership"))

    def totals() -> list[float]:
        seen = members.withColumn("_seen", mix.rate() * F.col("tokens"))
        return list(seen.agg(*[F.coalesce(F.sum(F.col("_seen") * F.col("membership")[i]), F.lit(0.0))
                               for i in range(len(domains))]).first())

    own = totals()
    weight = sum(targets.values())
    wanted = [targets[d] / weight * (1 + room) * max((n * weight / targets[x] for n, x in zip(own, domains) if targets[x] > 0),
                                        default=0.0) for d in domains]
    now = own
    while len(mix.steps) < max_steps and any(abs(n - w) > tolerance * max(w, 1) for n, w in zip(now, wanted)):
        mix.steps.append([(n - w) / o if o > 0 else 0.0 for n, w, o in zip(now, wanted, own)])
        now = totals()
    mix.miss = max((abs(n - w) / max(w, 1) for n, w in zip(now, wanted)), default=0.0)
    if mix.miss > tolerance:
        warnings.warn(f"a domain misses its target by {mix.miss:.1%} after {len(mix.steps)} steps", stacklevel=2)
    return mix, members


def mixed_documents(docs: DataFrame, mix: Mixture) -> DataFrame:
    """The documents, each as often as its rate says; a fraction is one more copy for that share, by hash.

    All columns stay as they are, also those that are named like what the fit counts.
    """
    chance = F.pmod(F.xxhash64("doc_id", "text"), F.lit(1_000_003)) / 1_000_003
    rated = mix.with_membership(docs.select(F.struct("*").alias("_row"), "doc_id", "text")).withColumn("_rate", mix.rate())
    copies = F.floor("_rate").cast("int") + F.when(chance < F.col("_rate") - F.floor("_rate"), 1).otherwise(0)
    return rated.select("_row", F.explode(F.array_repeat(F.lit(0), copies))).select("_row.*")


def language_labels(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The languages of the documents that were labelled by hand."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet").select("doc_id")
    return docs.select("doc_id", F.col("lang").alias("domain")).join(labels, "doc_id", "left_semi")


def language_rates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How often to see each document so that the languages meet their target shares."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    mix, members = fit_mixture(docs, language_labels(spark, docs, sf_dir), LANGUAGE_TARGETS, least_rate=1.0)
    return members.withColumn("rate", mix.rate()).withColumn(
        "membership", F.map_from_arrays(F.array(*map(F.lit, mix.domains)), "membership"))
