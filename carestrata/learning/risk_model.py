"""Train, save and apply a logistic regression risk model over named feature columns."""

from collections.abc import Sequence
from datetime import date

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from carestrata.functions.numbers import clamp
from carestrata.functions.patients import age_years
from carestrata.operators.frames import create_local_df
from carestrata.operators.sizing import materialize_if_large

NUM_HASHED_FEATURES = 1024
MAX_ITERATIONS = 25

# Precision of the Gaussian prior on each coefficient (L2 regularisation). It does not scale with
# the dataset size, so it mainly shrinks the coefficients of rare categories.
PRIOR_PRECISION = 5.0


def scaled_age(birth_date: Column, as_of: date) -> Column:
    """Return age in decades from 35, first clamped to 18-80 to handle placeholder birth dates."""
    return (clamp(age_years(birth_date, as_of), 18, 80) - 35) / 10


def train_risk_model(
    examples: DataFrame, label_col: str, features: Sequence[str], path: str
) -> None:
    """Fit a classifier for boolean ``label_col`` and save it to ``path``, which must not exist.

    String features are categorical, numeric features should be roughly unit scale, and nulls are
    ignored. Duplicate examples are aggregated into weighted rows to reduce the work per iteration.
    """
    # Add one all-null example per class so the fit is well defined even if a class is missing.
    pseudo_examples = create_local_df(
        examples.sparkSession, [(0.0,), (1.0,)], "label double"
    )
    labelled = examples.select(
        examples[label_col].cast("double").alias("label"), *features
    )
    training = materialize_if_large(
        labelled.unionByName(pseudo_examples, allowMissingColumns=True)
        .groupBy("label", *features)
        .agg(count("*").alias("weight"))
    )
    (total_weight,) = training.agg(F.sum("weight")).first()
    regression = LogisticRegression(
        weightCol="weight",
        maxIter=MAX_ITERATIONS,
        tol=1e-4,
        regParam=PRIOR_PRECISION / total_weight,
        standardization=False,
    )
    hasher = FeatureHasher(
        inputCols=features, outputCol="features", numFeatures=NUM_HASHED_FEATURES
    )
    Pipeline(stages=[hasher, regression]).fit(training).save(path)


def add_risk_score(examples: DataFrame, path: str) -> DataFrame:
    """Add a ``risk`` column with the positive-class probability from the model at ``path``."""
    scored = PipelineModel.load(path).transform(examples)
    return scored.select(
        *examples.columns, vector_to_array("probability")[1].alias("risk")
    )
