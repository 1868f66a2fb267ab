"""Linear models that predict late delivery, delivery duration and shipment cost at booking time.

A trained model is a plain Spark ML ``PipelineModel`` that includes its feature stages. Once it is saved,
``LATE_DELIVERY.score(PipelineModel.load(path), bookings)`` scores new shipments.
"""

from collections.abc import Mapping
from dataclasses import dataclass, field
from datetime import date

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher, SQLTransformer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from freightloom.sources.scratch import materialize

# Feature hashing needs no vocabulary, so dirty or unseen categories cannot grow the model or cause errors.
CATEGORY_BUCKETS = 512

# The classifier's fixed-strength prior regularizes rare categories and has less effect as the training set grows.
PRIOR_STRENGTH = 20
MAX_ITERATIONS = 15

# The regressions are solved in one pass and only need enough L2 regularization to handle empty hash buckets.
RIDGE = 0.002

_IS_INTERNATIONAL = "string(origin_country != destination_country)"
_CATEGORICAL_FEATURES = {
    "service": "trim(shipment_type)",
    "priority": "trim(priority_level)",
    "cooling": "temperature_sensitivity",
    "origin": "origin_country",
    "destination": "destination_country",
    "route": f"concat_ws('/', trim(transport_mode), {_IS_INTERNATIONAL})",
    "service_on_route": f"concat_ws('/', trim(shipment_type), trim(transport_mode), {_IS_INTERNATIONAL})",
}


def _log_ratio(expr: str, typical: float) -> str:
    """Build SQL for ``ln(expr / typical)``, defaulting to 0 for null or out-of-range values."""
    return f"if({expr} BETWEEN 1e-9 AND 1e12, ln({expr} / {typical}), 0D)"


_SIZE_FEATURES = {
    "weight": _log_ratio("shipment_weight", typical=6.0),
    "weight_curve": f"pow({_log_ratio('shipment_weight', typical=6.0)}, 2)",
    "bulk": _log_ratio(
        "(shipment_length * shipment_width * shipment_height)", typical=40_000.0
    ),
}
_SEASONAL_FEATURES = {
    "winter": "coalesce(cos(2 * pi() * dayofyear(order_day) / 365.25), 0D)",
    "spring": "coalesce(sin(2 * pi() * dayofyear(order_day) / 365.25), 0D)",
}


@dataclass(frozen=True)
class Predictor:
    """A model specification with label column ``outcome`` and output column ``prediction``."""

    outcome: str
    prediction: str
    numbers: Mapping[str, str]
    is_probability: bool = False
    categories: Mapping[str, str] = field(default_factory=_CATEGORICAL_FEATURES.copy)
    """Categorical feature names mapped to SQL expressions, as in ``numbers``. Defaults to the booking features."""
    buckets: int = CATEGORY_BUCKETS

    def train(self, examples: DataFrame, model_path: str) -> PipelineModel:
        """Fit the model, save it to a new path and return the reloaded copy.

        Reloading drops the training summary, which would be serialized into every task along with the Spark session.
        """
        self._fit(examples).save(model_path)
        return PipelineModel.load(model_path)

    def score(self, model: PipelineModel, df: DataFrame) -> DataFrame:
        """Add a non-null prediction column to ``df``, which must contain the feature input columns."""
        scored = model.transform(df)
        if "probability" in scored.columns:
            prediction = vector_to_array(col("probability"))[1]
        else:
            prediction = F.expr("expm1(least(greatest(prediction, 0D), 30D))")
        return scored.select(*df.columns, prediction.alias(self.prediction))

    def backtest(self, examples: DataFrame, cutoff: date, model_path: str) -> DataFrame:
        """Train on orders before ``cutoff`` and return labels and predictions for the remaining orders."""
        examples = materialize(examples)
        is_train = col("order_day") < lit(cutoff.isoformat()).cast("date")
        model = self.train(examples.filter(is_train), model_path)
        return self.score(model, examples.filter(~is_train)).select(
            "shipment_id", self.outcome, self.prediction
        )

    def _fit(self, examples: DataFrame) -> PipelineModel:
        """Fit the pipeline, or return a model that always predicts 0 if there are no valid examples.

        Regression targets are log-transformed. This makes effects multiplicative, like tariffs, limits the
        influence of outliers, and makes the prediction approximate the median rather than the mean.
        """
        label_expr = (
            f"double({self.outcome})"
            if self.is_probability
            else f"ln(1 + greatest({self.outcome}, 0))"
        )
        labelled = examples.filter(f"{self.outcome} IS NOT NULL").selectExpr(
            "*", f"{label_expr} AS label"
        )
        valid_examples = labelled.filter("label < double('inf')")
        example_count = valid_examples.count()
        if example_count == 0:
            return PipelineModel([_add_columns({"prediction": "0D"})])
        if self.is_probability:
            estimator = LogisticRegression(
                regParam=PRIOR_STRENGTH / example_count,
                standardization=False,
                maxIter=MAX_ITERATIONS,
            )
        else:
            estimator = GeneralizedLinearRegression(regParam=RIDGE)
        feature_stages = [
            _add_columns({**self.categories, **self.numbers}),
            FeatureHasher(
                numFeatures=self.buckets,
                inputCols=list(self.categories),
                outputCol="categories",
            ),
            VectorAssembler(
                inputCols=["categories", *self.numbers], outputCol="features"
            ),
        ]
        return Pipeline(stages=[*feature_stages, estimator]).fit(valid_examples)


LATE_DELIVERY = Predictor(
    "is_late",
    "late_probability",
    _SIZE_FEATURES | _SEASONAL_FEATURES,
    is_probability=True,
)
DELIVERY_DAYS = Predictor(
    "actual_days", "predicted_days", _SIZE_FEATURES | _SEASONAL_FEATURES
)
SHIPMENT_COST = Predictor("shipment_cost", "expected_cost", _SIZE_FEATURES)


def _add_columns(columns: Mapping[str, str]) -> SQLTransformer:
    select_list = ", ".join(f"{expr} AS {name}" for name, expr in columns.items())
    return SQLTransformer(statement=f"SELECT *, {select_list} FROM __THIS__")
