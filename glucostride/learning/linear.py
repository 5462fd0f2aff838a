"""Linear and logistic models stored as one row of weights and evaluated as column expressions."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.ml import Estimator
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from glucostride.sources.table import Table
from glucostride.workspace import cached

# A small ridge penalty keeps the fit solvable when features are constant or collinear.
_L2_PENALTY = 1e-4
_MAX_ITERATIONS = 25


@dataclass(frozen=True)
class LinearModel:
    """A linear model with an intercept and one weight per feature column."""

    intercept: float = 0.0
    weights: Mapping[str, float] = field(default_factory=dict)

    def score(self) -> Column:
        """Return the intercept plus the weighted sum of the features."""
        terms = (F.col(name) * weight for name, weight in self.weights.items())
        return sum(terms, F.lit(self.intercept))

    def chance(self) -> Column:
        """Convert the score from log odds to a probability."""
        return 1 / (1 + F.exp(-self.score()))

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model as a new version at `path`, retaining earlier versions."""
        values = {"intercept": self.intercept, **self.weights}
        columns = [F.lit(value).alias(name) for name, value in values.items()]
        Table(spark, path).replace(spark.range(1, numPartitions=1).select(*columns))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "LinearModel":
        """Load the latest model version from `path`."""
        weights = Table(spark, path).read().first().asDict()
        return cls(weights.pop("intercept"), weights)


def fit_least_squares(
    examples: DataFrame, features: Sequence[str]
) -> LinearModel | None:
    """Fit a linear regression on a numeric `label`, or return None if the label never varies.

    Training takes a single pass that accumulates the small normal-equation matrix.
    """
    return _fit(GeneralizedLinearRegression(regParam=_L2_PENALTY), examples, features)


def fit_logistic(examples: DataFrame, features: Sequence[str]) -> LinearModel | None:
    """Fit a logistic regression on a boolean `label`, or return None if the label never varies."""
    return _fit(
        LogisticRegression(regParam=_L2_PENALTY, maxIter=_MAX_ITERATIONS),
        examples,
        features,
    )


def _fit(
    estimator: Estimator, examples: DataFrame, features: Sequence[str]
) -> LinearModel | None:
    assembler = VectorAssembler(inputCols=list(features), outputCol="features")
    labelled = assembler.transform(examples.dropna(subset="label"))
    with cached(labelled.select("features", F.col("label").cast("double"))) as vectors:
        if not vectors.agg(F.min("label") < F.max("label")).first()[0]:
            return None
        model = estimator.fit(vectors)
    weights = model.coefficients.toArray().tolist()
    return LinearModel(model.intercept, dict(zip(features, weights)))
