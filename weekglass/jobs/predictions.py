"""Train the prediction models on data up to a cutoff date, save them, and apply them to the period after it."""

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weekglass.learning import propensity, value
from weekglass.learning.classifier import cutoff_day
from weekglass.operators.sessions import build_sessions
from weekglass.session import rebind_to_session
from weekglass.sources.scratch import checkpoint, materialise_as_parquet
from weekglass.sources.spread import with_small_partitions
from weekglass.sources.store import Table

FORECASTS_SCHEMA = "user_pseudo_id string, revenue_before double, actual_revenue double, predicted_revenue double"


def score_recent_sessions(events: DataFrame, target: str) -> DataFrame:
    """Train the purchase propensity model on sessions up to the cutoff, and score those from the last four weeks."""
    identified_sessions = build_sessions(
        with_small_partitions(events).filter("user_pseudo_id IS NOT NULL")
    )
    is_recent = (F.col("session_date") > cutoff_day(events)).alias("recent")
    sessions = materialise_as_parquet(
        identified_sessions.select(*propensity.SESSION_COLUMNS, is_recent), "sessions"
    )
    model = _save_and_reload_model(
        propensity.train(sessions.filter("NOT recent")), f"{target}/propensity_model"
    )
    scores = materialise_as_parquet(
        propensity.score(model, propensity.with_features(sessions).filter("recent")),
        "scores",
    )
    return rebind_to_session(events.sparkSession, scores)


def forecast_customer_value(events: DataFrame, target: str) -> DataFrame:
    """Forecast the last four weeks' revenue for each user seen by the cutoff, and store it alongside the actuals."""
    spark = events.sparkSession
    cutoff = cutoff_day(events)
    user_days = checkpoint(value.aggregate_user_days(events))
    trained_model = value.train(user_days, cutoff)
    spend_table = Table(spark, target, "value_model/spend", value.SPEND_SCHEMA)
    spend_table.replace(trained_model.spend)
    model = value.ValueModel(
        _save_and_reload_model(
            trained_model.will_buy, f"{target}/value_model/will_buy"
        ),
        spend_table.read(),
    )
    forecasts_table = Table(spark, target, "value_forecasts", FORECASTS_SCHEMA)
    forecasts_table.replace(value.forecast(model, user_days, cutoff))
    return forecasts_table.read()


def _save_and_reload_model(model: PipelineModel, path: str) -> PipelineModel:
    model.write().overwrite().save(path)
    return PipelineModel.load(path)
