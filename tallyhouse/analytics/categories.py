"""Predict a bookkeeping category for each line, using manually labelled lines as training data.

The model is a two-part naive Bayes classifier. Description words, direction and magnitude are
hashed into a fixed-size feature vector. Category counts per receiving account are stored in a
lookup table and joined, because the number of accounts grows with the data.
"""

from __future__ import annotations

from datetime import date

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.skew import join_lookup
from tallyhouse.scratch import materialize, materialize_counting

_NUM_HASH_FEATURES = 1 << 16
# Number of labelled lines an account needs before its own history outweighs the class priors.
_HISTORY_SMOOTHING = 2.0


def categorize_lines(lines: DataFrame, train_before: date) -> DataFrame:
    """Return each line's `data_role`, `predicted_category` and `confidence` (0 to 1).

    The model is trained only on labelled lines dated before `train_before`. The remaining labelled
    lines get the `test` role and are held out for evaluation.
    """
    data_role = (
        F.when(F.isnull("booked_category"), "unlabelled")
        .when(F.col("operation_date") < train_before, "train")
        .otherwise("test")
    )
    lines = lines.withColumn("data_role", data_role)
    training_lines, training_count = materialize_counting(
        lines.filter(F.col("data_role") == "train").select(
            "booked_category", "receiver_code", _line_tokens().alias("tokens")
        )
    )
    if not training_count:
        return lines.selectExpr(
            "line_id",
            "data_role",
            "CAST(NULL AS string) AS predicted_category",
            "CAST(NULL AS double) AS confidence",
        )

    indexer, hashing_tf, classifier = _build_text_pipeline().fit(training_lines).stages
    account_history = materialize(
        _category_counts_by_account(indexer.transform(training_lines))
    )
    unlabelled = lines.drop("booked_category")
    model_input = join_lookup(
        unlabelled, account_history, "receiver_code", "line_id", "left"
    )
    log_priors = F.lit(classifier.pi.toArray().tolist())

    def weight_by_history(probability: Column, label: Column) -> Column:
        label_count = F.coalesce(F.try_element_at("history", label), F.lit(0))
        return probability * (
            label_count / F.exp(F.get(log_priors, label)) + _HISTORY_SMOOTHING
        )

    best = F.array_max("scores")
    category = F.element_at(
        F.lit(indexer.labels), F.array_position("scores", best).cast("int")
    )
    return (
        PipelineModel([hashing_tf, classifier])
        .transform(model_input.withColumn("tokens", _line_tokens()))
        .withColumn(
            "scores",
            F.transform(vector_to_array(F.col("probability")), weight_by_history),
        )
        .select(
            "line_id",
            "data_role",
            category.alias("predicted_category"),
            (best / F.aggregate("scores", F.lit(0.0), lambda acc, x: acc + x)).alias(
                "confidence"
            ),
        )
    )


def _category_counts_by_account(labelled_lines: DataFrame) -> DataFrame:
    """Build a map of category index to labelled line count for each receiving account."""
    return materialize(
        labelled_lines.groupBy(
            "receiver_code", F.col("label").cast("int").alias("label")
        )
        .count()
        .groupBy("receiver_code")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("label", "count"))).alias(
                "history"
            )
        )
    )


def _line_tokens() -> Column:
    """Return the distinct description words plus tokens for the amount's sign and magnitude."""
    words = F.regexp_extract_all(F.lower("description"), F.lit(r"\p{L}+"), 0)
    direction = F.concat(F.lit("#"), F.signum("amount").cast("string"))
    magnitude = F.concat(direction, F.floor(F.log1p(F.abs("amount"))).cast("string"))
    return F.array_union(words, F.array(direction, magnitude))


def _build_text_pipeline() -> Pipeline:
    return Pipeline(
        stages=[
            StringIndexer(
                inputCol="booked_category",
                outputCol="label",
                stringOrderType="alphabetAsc",
            ),
            HashingTF(
                inputCol="tokens", outputCol="features", numFeatures=_NUM_HASH_FEATURES
            ),
            NaiveBayes(smoothing=0.01),
        ]
    )
