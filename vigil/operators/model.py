"""Fitting the signal weights to the insider label."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vigil.config import SIGNALS


class SeparableDataError(RuntimeError):
    """The label is perfectly separable by the signals, so no finite maximum exists."""


def label_weight_fit(scores: DataFrame, max_iter: int = 500, tol: float = 1e-12,
                     divergence_bound: float = 1e3) -> DataFrame:
    """Unpenalised logistic regression of the label on the six signals plus an intercept.

    MLlib fits the model with distributed gradient passes over the scored days.
    Without a penalty the maximum-likelihood estimate does not exist for
    separable data; that case, detected by a fit that parts the labels, does not
    converge or runs away, raises :class:`SeparableDataError`.
    """
    rows = scores.where(F.col("is_insider_threat").isNotNull()).select(
        *[F.col(s).cast("double").alias(s) for s in SIGNALS],
        F.col("is_insider_threat").cast("double").alias("label"))
    features = VectorAssembler(inputCols=list(SIGNALS), outputCol="features").transform(rows)
    lr = LogisticRegression(featuresCol="features", labelCol="label", regParam=0.0, elasticNetParam=0.0,
                            maxIter=max_iter, tol=tol, fitIntercept=True, standardization=True,
                            family="binomial")
    model = lr.fit(features)
    coefs = [float(model.intercept)] + [float(c) for c in model.coefficients]
    iterations = model.summary.totalIterations
    # If no labelled row lies below another, larger weights always fit better and there is no maximum.
    margin = sum(F.col(s) * c for s, c in zip(SIGNALS, coefs[1:]))
    lowest, highest = rows.agg(F.min(F.when(F.col("label") == 1, margin)), F.max(F.when(F.col("label") == 0, margin))).first()
    separable = lowest is None or highest is None or lowest >= highest
    if separable or iterations >= max_iter or any(abs(c) > divergence_bound for c in coefs):
        raise SeparableDataError(
            f"logistic fit did not reach a finite maximum (iterations={iterations}, coefficients={coefs})")
    spark = scores.sparkSession
    return spark.createDataFrame(list(zip(["intercept", *SIGNALS], coefs)), "term string, coefficient double")
