"""Logistic regression classifier shared by the risk and outage models."""

from collections.abc import Mapping, Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def fit_classifier(
    train_df: DataFrame,
    label_col: str,
    class_prototypes: Mapping[str, Sequence[float]],
    regularization: float,
) -> PipelineModel:
    """Fit a logistic regression pipeline that predicts the boolean column ``label_col``.

    ``class_prototypes`` maps each feature column to its typical negative and positive values. These
    form two synthetic training rows that act as a weak prior, so empty or single-class training
    data still yields a directionally correct model.
    """
    feature_cols = list(class_prototypes)
    label = F.col("id")
    prior = train_df.sparkSession.range(0, 2, numPartitions=1).select(
        label,
        *(
            F.lit([float(value) for value in pair])[label]
            for pair in class_prototypes.values()
        )
    )
    observed = train_df.select(
        *(F.col(name).cast("double") for name in [label_col, *feature_cols])
    )
    stages = [
        VectorAssembler(inputCols=feature_cols, outputCol="features"),
        LogisticRegression(labelCol=label_col, regParam=regularization, tol=1e-4),
    ]
    return Pipeline(stages=stages).fit(observed.union(prior))


def with_probability(df: DataFrame, model: PipelineModel, output_col: str) -> DataFrame:
    """Add ``output_col`` with the predicted probability of the positive class."""
    probability = vector_to_array("probability")[1]
    return model.transform(df).select(*df.columns, probability.alias(output_col))
