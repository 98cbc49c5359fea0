"""Cluster entities into peer groups based on account activity."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.amounts import HOME_CURRENCY
from tallyhouse.operators.ledger import join_statements
from tallyhouse.scratch import materialize_counting

_FEATURES = ["log_lines", "log_amount", "credit_share", "foreign_share"]


def build_entity_features(lines: DataFrame, statements: DataFrame) -> DataFrame:
    """Build clustering features for each entity that has lines.

    The features are the log-scaled line count and mean absolute amount, and the shares of credit
    and foreign-currency lines.
    """
    per_statement = lines.groupBy("statement_id").agg(
        F.count("*").alias("lines"),
        F.sum(F.abs("amount")).alias("volume"),
        F.count_if(F.col("amount") < 0).alias("credits"),
        F.count_if(F.col("currency") != HOME_CURRENCY).alias("foreign"),
    )
    line_count = F.sum("lines")
    return (
        join_statements(per_statement, statements)
        .groupBy("entity_id")
        .agg(
            F.log(line_count).alias("log_lines"),
            F.log1p(F.sum("volume").cast("double") / line_count).alias("log_amount"),
            (F.sum("credits") / line_count).alias("credit_share"),
            (F.sum("foreign") / line_count).alias("foreign_share"),
        )
    )


def segment_entities(
    lines: DataFrame, statements: DataFrame, num_segments: int = 5, seed: int = 1
) -> DataFrame:
    """Return each entity's features and its `segment` from k-means on the standardized features."""
    varying_count_expr = sum(
        (F.min(name) < F.max(name)).cast("int") for name in _FEATURES
    )
    features, varying_count = materialize_counting(
        build_entity_features(lines, statements), varying_count_expr
    )
    # Spark's k-means requires at least two distinct points.
    if not varying_count:
        return features.withColumn("segment", F.lit(0))
    model = Pipeline(
        stages=[
            VectorAssembler(inputCols=_FEATURES, outputCol="raw"),
            StandardScaler(inputCol="raw", outputCol="scaled", withMean=True),
            KMeans(
                k=num_segments, seed=seed, featuresCol="scaled", predictionCol="segment"
            ),
        ]
    ).fit(features)
    return model.transform(features).select(*features.columns, "segment")
