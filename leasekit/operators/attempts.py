"""Decide each request's result from its fetch attempts.

A request is tried up to a per-kind limit of attempts.  The first attempt
within the limit that is not a ``retry`` decides the request; with none, the
request is ``skip`` once its attempts are used up, else still ``retry``.

Requests are small groups (one per run and page), so the grouping shuffle
carries only a few compact columns per attempt; page bodies are classified
before the shuffle and never travel.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leasekit.operators.pages import DATA, EMPTY, RETRY, outcome_expr

# Attempts allowed per request kind; every other kind gets one.
ATTEMPT_LIMITS = {"search": 3, "production": 2}


def attempt_limit(kind: Column | str = "kind", limits: dict | None = None) -> Column:
    kind = F.col(kind) if isinstance(kind, str) else kind
    limits = ATTEMPT_LIMITS if limits is None else limits
    expr = F.lit(1)
    for k, n in limits.items():
        expr = F.when(kind == k, F.lit(n)).otherwise(expr)
    return expr


def resolve(attempts: DataFrame, payload: list[str] | None = None, limits: dict | None = None) -> DataFrame:
    """Resolve classified attempts (``request_key, kind, attempt, capture_id, outcome``).

    ``payload`` columns of the deciding attempt are carried along, which lets
    a caller keep per-capture extraction results without joining back to the
    page table.
    """
    payload = payload or []
    lim = attempt_limit("kind", limits)
    within = F.col("attempt") <= lim
    deciding = F.struct(F.col("attempt"), F.col("capture_id"), F.col("outcome"),
                        *[F.col(c) for c in payload])
    agg = (attempts
           .groupBy("request_key")
           .agg(F.min("kind").alias("kind"),
                F.min(F.when(within & (F.col("outcome") != RETRY), deciding)).alias("d"),
                F.count_if(within).alias("attempts"),
                F.max(lim).alias("limit")))
    outcome = F.coalesce(F.col("d.outcome"),
                         F.when(F.col("attempts") >= F.col("limit"), F.lit("skip")).otherwise(F.lit(RETRY)))
    return agg.select("request_key", "kind", outcome.alias("outcome"),
                      F.col("d.capture_id").alias("capture_id"), "attempts",
                      *[F.col(f"d.{c}").alias(c) for c in payload])


def resolve_attempts(captures: DataFrame, limits: dict | None = None) -> DataFrame:
    """Per request: outcome, deciding capture and attempts counted within the limit."""
    classified = captures.select("request_key", "kind", "attempt", "capture_id",
                                 outcome_expr().alias("outcome"))
    return resolve(classified, limits=limits)


def chosen_captures(captures: DataFrame, kind: str, outcomes=(DATA, EMPTY)) -> DataFrame:
    """Deciding captures of one kind's requests whose outcome is in ``outcomes``."""
    res = resolve_attempts(captures.filter(F.col("kind") == kind))
    return res.filter(F.col("outcome").isin(*outcomes))
