"""Customer segment prediction from loyalty points and tier."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher, StringIndexerModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Tiers are free text. Feature hashing bounds the model size regardless of their cardinality.
_NUM_HASH_FEATURES = 1024

# Training stops when the relative change in loss is below this. Spark also needs an iteration cap.
_TOLERANCE = 1e-4
_NO_LIMIT = 2**31 - 1


def predict_segments(
    customers: DataFrame, training_flag: str, max_segments: int = 100
) -> DataFrame:
    """Add ``predicted_segment`` using multinomial logistic regression fitted on flagged customers.

    Segments of unflagged customers never affect the model. The prediction is null if no customers
    are flagged. Segments are free text, so only the ``max_segments`` most frequent are used.
    """
    training_df = customers.filter(F.col(training_flag) & F.isnotnull("segment"))
    log_points = F.when(
        F.isnotnull("loyalty_points"), F.log1p(F.greatest("loyalty_points", F.lit(0)))
    )
    segment_counts = (
        training_df.groupBy("segment").count().orderBy(F.desc("count"), "segment")
    )
    labels = [row.segment for row in segment_counts.take(max_segments)]
    if len(labels) < 2:
        constant_prediction = F.lit(labels[0] if labels else None).cast("string")
        return customers.withColumn("predicted_segment", constant_prediction)
    mean_log_points = training_df.agg(F.avg(log_points)).first()[0]

    # The tier is derived from the points, so it is most informative when points are missing.
    features = {
        "_points": F.coalesce(log_points - (mean_log_points or 0.0), F.lit(0.0)),
        "_tier": F.concat_ws(
            "/", "loyalty_tier", F.isnull("loyalty_points").cast("string")
        ),
    }
    hasher = FeatureHasher(
        inputCols=list(features), outputCol="features", numFeatures=_NUM_HASH_FEATURES
    )
    label_indexer = StringIndexerModel.from_labels(
        labels, "segment", "label", handleInvalid="skip"
    )
    model = LogisticRegression(maxIter=_NO_LIMIT, tol=_TOLERANCE, regParam=1e-3).fit(
        label_indexer.transform(hasher.transform(training_df.withColumns(features)))
    )
    predictions = model.transform(hasher.transform(customers.withColumns(features)))
    predicted_label = F.lit(labels)[F.col("prediction").cast("int")]
    return predictions.select(
        *customers.columns, predicted_label.alias("predicted_segment")
    )
