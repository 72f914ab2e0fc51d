"""Linear models over categorical features.

Features are hashed, so there is no vocabulary to collect, and a null or unseen value has no effect.
An array yields one feature per element. Examples with identical features are first aggregated into
one weighted row, so an iteration costs far less than a full pass over the examples.
"""

from collections.abc import Sequence

from pyspark.ml import Estimator, Model
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    avg,
    coalesce,
    col,
    concat,
    count,
    lit,
    transform,
)

from idpair.storage.workspace import materialize

# L2 regularization strength, measured in examples; it prevents overfitting to rare values.
PRIOR_STRENGTH = 3.0

CLASSIFIER_NUM_FEATURES = 2**14

# Small enough for the regression to be solved exactly, in a single pass.
REGRESSION_NUM_FEATURES = 2**9


def classify(
    train_df: DataFrame,
    scoring_df: DataFrame,
    feature_cols: Sequence[str],
    classes: int,
    copies: str | None = None,
) -> DataFrame:
    """Fit a logistic regression and add class probabilities to ``scoring_df`` as ``chances``.

    The ``label`` column of ``train_df`` is zero-based. Each class gets a featureless prior row of
    weight 0.5, so an unseen class or an empty training set still yields valid probabilities.
    ``copies`` names a column holding the number of examples that each row represents.
    """
    prior_df = train_df.sparkSession.range(0, classes, numPartitions=1).select(
        col("id").alias("label"), lit(0.5).alias("weight")
    )
    weight = F.sum(copies) if copies else count("*")
    aggregated_df = train_df.groupBy(*feature_cols, "label").agg(weight.alias("weight"))
    weighted_df = aggregated_df.unionByName(prior_df, allowMissingColumns=True)
    model = _fit(
        LogisticRegression(maxIter=40, tol=1e-5),
        weighted_df,
        feature_cols,
        CLASSIFIER_NUM_FEATURES,
    )
    scored_df = model.transform(
        _hash_features(scoring_df, feature_cols, CLASSIFIER_NUM_FEATURES)
    )
    return scored_df.select(
        *scoring_df.columns, vector_to_array("probability").alias("chances")
    )


def regress(
    train_df: DataFrame, scoring_df: DataFrame, feature_cols: Sequence[str]
) -> DataFrame:
    """Add a linear ``prediction`` of ``label`` to ``scoring_df``; null if ``train_df`` is empty."""
    weighted_df = train_df.groupBy(*feature_cols).agg(
        avg("label").alias("label"), count("*").alias("weight")
    )
    model = _fit(
        LinearRegression(solver="normal"),
        weighted_df,
        feature_cols,
        REGRESSION_NUM_FEATURES,
    )
    if model is None:
        return scoring_df.withColumn("prediction", lit(None).cast("double"))
    return model.transform(
        _hash_features(scoring_df, feature_cols, REGRESSION_NUM_FEATURES)
    ).drop("features")


def _fit(
    estimator: Estimator,
    train_df: DataFrame,
    feature_cols: Sequence[str],
    num_features: int,
) -> Model | None:
    train_df = materialize(train_df)
    (total_weight,) = train_df.agg(F.sum("weight")).first()
    if not total_weight:
        return None
    estimator.setParams(
        weightCol="weight",
        regParam=PRIOR_STRENGTH / total_weight,
        standardization=False,
    )
    return estimator.fit(_hash_features(train_df, feature_cols, num_features))


def _hash_features(
    df: DataFrame, feature_cols: Sequence[str], num_features: int
) -> DataFrame:
    dtypes = dict(df.dtypes)

    def build_terms(name: str) -> Column:
        values = col(name) if dtypes[name].startswith("array") else array(name)
        non_null_values = array_compact(coalesce(values.cast("array<string>"), array()))
        return transform(non_null_values, lambda value: concat(lit(f"{name}="), value))

    hasher = HashingTF(
        inputCol="_terms", outputCol="features", numFeatures=num_features
    )
    terms_df = df.withColumn("_terms", concat(*map(build_terms, feature_cols)))
    return hasher.transform(terms_df).drop("_terms")
