"""Regularised logistic regression over text and numeric columns."""

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from hirelake.sources.scratch import staged

# Feature hashing keeps the model size fixed for free-text categories and handles values unseen in training.
_NUM_HASHED_FEATURES = 1 << 14


def predict_probability(
    train_df: DataFrame,
    scoring_df: DataFrame,
    label_col: str,
    feature_cols: Sequence[str],
    output_col: str,
    prior_strength: float,
) -> DataFrame:
    """Fit a boolean ``label_col`` on ``train_df`` and add its non-null probability to ``scoring_df`` as ``output_col``.

    String and boolean features are treated as categorical, and null features are ignored. Coefficients have a normal
    prior with variance ``1 / prior_strength``, which regularises small samples and has little effect on large ones.
    If either class is missing from the training data, every row gets the smoothed base rate.
    """
    hasher = FeatureHasher(
        inputCols=list(feature_cols),
        outputCol="_features",
        numFeatures=_NUM_HASHED_FEATURES,
    )
    example_counts = train_df.groupBy(
        *feature_cols, col(label_col).cast("double").alias("_label")
    ).count()
    with staged(example_counts, "training") as examples:
        total, positives = (
            examples.agg(F.sum("count"), F.sum(col("count") * col("_label")))
            .fillna(0)
            .first()
        )
        if positives in (0, total):
            return scoring_df.withColumn(output_col, lit((positives + 1) / (total + 2)))
        model = LogisticRegression(
            featuresCol="_features",
            labelCol="_label",
            weightCol="count",
            probabilityCol="_probabilities",
            rawPredictionCol="",
            predictionCol="",
            regParam=prior_strength / total,
            standardization=False,
            tol=1e-4,
        ).fit(hasher.transform(examples))
    scored = model.transform(hasher.transform(scoring_df))
    return scored.select(
        *scoring_df.columns, vector_to_array("_probabilities")[1].alias(output_col)
    )
