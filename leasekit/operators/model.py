"""Predict Oil or Gas for catalog leases listed as Unknown, from their reported volumes.

Features are per-lease sums of the four monthly volumes (log-scaled) and
the gas share of production, aggregated in Spark; the classifier is Spark
ML's logistic regression, trained on leases whose catalog type is a single
known type.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leasekit.functions.text import lease_key
from leasekit.operators.coverage import VOLUMES
from leasekit.operators.pages import month_rows
from leasekit.session import cut_lineage

FEATURES = ["log_gas", "log_gas_disp", "log_oil", "log_oil_disp", "gas_share"]


def lease_features(captures: DataFrame) -> DataFrame:
    rows = month_rows(captures)
    sums = rows.groupBy("lease_key").agg(*[F.sum(c).alias(c) for c in VOLUMES])
    total = F.col("gas_production") + F.col("oil_production")
    return sums.select(
        "lease_key",
        F.log1p(F.greatest("gas_production", F.lit(0.0))).alias("log_gas"),
        F.log1p(F.greatest("gas_disposition", F.lit(0.0))).alias("log_gas_disp"),
        F.log1p(F.greatest("oil_production", F.lit(0.0))).alias("log_oil"),
        F.log1p(F.greatest("oil_disposition", F.lit(0.0))).alias("log_oil_disp"),
        F.when(total > 0, F.col("gas_production") / total).otherwise(F.lit(0.5)).alias("gas_share"))


def catalog_labels(leases: DataFrame) -> DataFrame:
    """Per lease key: ``label`` 1.0 for Gas, 0.0 for Oil, null if unusable; ``unknown_only``."""
    types = (leases.groupBy(lease_key("district", "lease_number").alias("lease_key"))
             .agg(F.collect_set("well_type").alias("types")))
    known = F.array_except("types", F.array(F.lit("Unknown")))
    return types.select(
        "lease_key",
        F.when(F.size(known) == 1, F.when(F.get(known, 0) == "Gas", 1.0)
               .when(F.get(known, 0) == "Oil", 0.0)).alias("label"),
        ((F.size("types") == 1) & (F.get("types", 0) == "Unknown")).alias("unknown_only"))


def training_set(leases: DataFrame, captures: DataFrame) -> DataFrame:
    feats = lease_features(captures)
    return feats.join(catalog_labels(leases), "lease_key")


def fit(train: DataFrame):
    assembler = VectorAssembler(inputCols=FEATURES, outputCol="features")
    lr = LogisticRegression(featuresCol="features", labelCol="label", maxIter=100, regParam=0.001)
    model = lr.fit(assembler.transform(train.filter(F.col("label").isNotNull())))
    return assembler, model


def predict(assembler, model, rows: DataFrame) -> DataFrame:
    scored = model.transform(assembler.transform(rows))
    p_gas = vector_to_array("probability")[1]
    return scored.select("lease_key", F.when(p_gas >= 0.5, "Gas").otherwise("Oil").alias("predicted"),
                         F.greatest(p_gas, 1 - p_gas).alias("probability"), *[c for c in rows.columns
                                                                             if c == "label"])


def infer_well_type(leases: DataFrame, captures: DataFrame) -> DataFrame:
    """Predicted type and its probability for leases listed only as Unknown; no rows if no lease has a known type.

    Reports are parsed once, into one row per lease that is written out, since training reads it many times.
    """
    data = cut_lineage(training_set(leases, captures))
    if data.filter(F.col("label").isNotNull()).isEmpty():
        return data.select("lease_key", F.lit("").alias("predicted"), F.lit(0.0).alias("probability")).limit(0)
    assembler, model = fit(data)
    return predict(assembler, model, data.filter(F.col("unknown_only"))).select(
        "lease_key", "predicted", "probability")
