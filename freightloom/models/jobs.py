"""Jobs that train the shipment models on all stored data and score bookings with a saved model."""

from collections.abc import Mapping
from datetime import date

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from freightloom.models import examples, predictors
from freightloom.reports.catalog import Report
from freightloom.sources.scratch import materialize

MODELS = {
    "late_delivery": (predictors.LATE_DELIVERY, Report(examples.lateness_examples)),
    "delivery_days": (predictors.DELIVERY_DAYS, Report(examples.delivery_day_examples)),
    "shipment_cost": (predictors.SHIPMENT_COST, Report(examples.cost_examples)),
}


def train_model(
    model_name: str, tables: Mapping[str, DataFrame], model_path: str
) -> None:
    """Train on all labelled shipments and save the model to a new path."""
    predictor, examples_report = MODELS[model_name]
    predictor.train(materialize(examples_report.build(tables)), model_path)


def score_bookings(
    model_name: str, tables: Mapping[str, DataFrame], model_path: str, since: date
) -> DataFrame:
    """Score each shipment ordered on or after ``since`` with the saved model, regardless of delivery status."""
    predictor, _ = MODELS[model_name]
    bookings = examples.get_bookings(
        tables["shipments"], tables["shipment_metadata"]
    ).filter(col("order_day") >= since)
    return predictor.score(PipelineModel.load(model_path), bookings).select(
        "shipment_id", predictor.prediction
    )
