"""Model backtests over the tables in a data directory.

Each backtest trains on orders before a cutoff and returns predictions and actuals for later orders. Trained
models are saved to ``model_path``, or to a scratch directory if no path is given.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from freightloom.models import churn, examples, forecast, predictors, segments
from freightloom.sources.datasets import read_table, read_tables
from freightloom.sources.scratch import materialize, scratch_folder

DEFAULT_CUTOFF = date(2025, 4, 1)
DEFAULT_FORECAST_START = date(2025, 5, 1)


def predict_late_delivery(
    spark: SparkSession,
    data_dir: str,
    cutoff: date = DEFAULT_CUTOFF,
    model_path: str | None = None,
) -> DataFrame:
    """Predict the booking-time probability of late delivery for shipments ordered on or after ``cutoff``."""
    tables = read_tables(
        spark, data_dir, "shipments", "shipment_metadata", "delivery_status"
    )
    return predictors.LATE_DELIVERY.backtest(
        examples.lateness_examples(*tables),
        cutoff,
        _resolve_model_path(spark, model_path),
    )


def predict_delivery_days(
    spark: SparkSession,
    data_dir: str,
    cutoff: date = DEFAULT_CUTOFF,
    model_path: str | None = None,
) -> DataFrame:
    """Predict the days from order to delivery for shipments ordered on or after ``cutoff``."""
    tables = read_tables(
        spark, data_dir, "shipments", "shipment_metadata", "delivery_status"
    )
    return predictors.DELIVERY_DAYS.backtest(
        examples.delivery_day_examples(*tables),
        cutoff,
        _resolve_model_path(spark, model_path),
    )


def predict_shipment_cost(
    spark: SparkSession,
    data_dir: str,
    cutoff: date = DEFAULT_CUTOFF,
    model_path: str | None = None,
) -> DataFrame:
    """Predict the cost of shipments ordered on or after ``cutoff``, for quoting and detecting overcharges."""
    tables = read_tables(spark, data_dir, "shipments", "shipment_metadata")
    return predictors.SHIPMENT_COST.backtest(
        examples.cost_examples(*tables), cutoff, _resolve_model_path(spark, model_path)
    )


def predict_customer_churn(
    spark: SparkSession,
    data_dir: str,
    quarter_start: date = DEFAULT_CUTOFF,
    model_path: str | None = None,
) -> DataFrame:
    """Predict, as of ``quarter_start``, the probability that each existing customer makes no bookings that quarter."""
    customers, *shipment_tables = read_tables(
        spark, data_dir, "customers", "shipments", "shipment_metadata"
    )
    bookings = materialize(churn.get_customer_bookings(*shipment_tables))
    model = churn.train_churn_model(
        customers, bookings, quarter_start, _resolve_model_path(spark, model_path)
    )
    return churn.score_churn(model, customers, bookings, quarter_start)


def customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each customer's shipping metrics and assign the customer to one of five segments."""
    return segments.segment_customers(read_table(spark, data_dir, "shipments"))


def forecast_daily_volume(
    spark: SparkSession, data_dir: str, start: date = DEFAULT_FORECAST_START
) -> DataFrame:
    """Return each warehouse's forecast and actual daily order volume for the four weeks from ``start``."""
    return forecast.forecast_daily_volume(
        read_table(spark, data_dir, "shipment_metadata"), start
    )


def _resolve_model_path(spark: SparkSession, model_path: str | None) -> str:
    return model_path or f"{scratch_folder(spark, 'model')}/pipeline"
