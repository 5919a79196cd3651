"""Logistic models fitted with Spark MLlib.

A model with one discrete feature only depends on how many rows, and how
many positive rows, each feature value has. Those counts are a small
aggregate computed with partial aggregation; MLlib then fits the unpenalised
maximum-likelihood model on them with row weights, which is the same fit as
on every row.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def fit_logistic_by_count(df: DataFrame, feature: str, label: str, prob_name: str,
                          max_iter: int = 200, tol: float = 1e-10) -> DataFrame:
    """Fit ``P(label = 1) = sigmoid(a + b * feature)`` and score each feature value seen.

    Returns one row per distinct non-null feature value with the fitted
    probability in ``prob_name``.
    """
    counts = (df.where(F.col(feature).isNotNull())
              .groupBy(feature, label).agg(F.count(F.lit(1)).cast("double").alias("__weight")))
    assembled = VectorAssembler(inputCols=["__x"], outputCol="__features").transform(
        counts.select(F.col(feature).cast("double").alias("__x"), F.col(label).cast("double")
                      .alias("__label"), "__weight"))
    lr = LogisticRegression(featuresCol="__features", labelCol="__label", weightCol="__weight",
                            regParam=0.0, elasticNetParam=0.0, fitIntercept=True,
                            standardization=True, maxIter=max_iter, tol=tol)
    model = lr.fit(assembled)
    slope = float(model.coefficients[0])
    intercept = float(model.intercept)
    values = df.where(F.col(feature).isNotNull()).select(feature).distinct()
    z = F.lit(intercept) + F.lit(slope) * F.col(feature).cast(T.DoubleType())
    return values.select(feature, (F.lit(1.0) / (F.lit(1.0) + F.exp(-z))).alias(prob_name))
