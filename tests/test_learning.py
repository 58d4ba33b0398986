"""Test the ML models for quality on holdout weeks, reproducibility and data leakage."""

from pathlib import Path

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.support.builders import make_event, make_df
from tests.support.compare import assert_same_rows, collect_rows, run_sql
from weekglass.jobs.predictions import forecast_customer_value, score_recent_sessions
from weekglass.learning.clusters import cluster_customers
from weekglass.plans.statements import build_statement
from weekglass.sources.inputs import read_events

CUTOFF_SQL = (
    "SELECT strptime(max(event_date), '%Y%m%d')::DATE - 28 AS day FROM web_events"
)
CUSTOMERS_SCHEMA = "user_pseudo_id string, recency_days int, frequency bigint, monetary double, segment string"


@pytest.fixture(scope="module")
def events(spark, sample_dir):
    return read_events(spark, sample_dir)


@pytest.fixture(scope="module")
def scores(events, tmp_path_factory):
    return score_recent_sessions(
        events, str(tmp_path_factory.mktemp("propensity"))
    ).checkpoint()


@pytest.fixture(scope="module")
def forecasts(events, tmp_path_factory):
    return forecast_customer_value(events, str(tmp_path_factory.mktemp("value")))


def test_propensity_model_scores_all_holdout_sessions_and_beats_chance(
    scores, sample_dir
):
    holdout_sql = f"""
        SELECT session_key, user_pseudo_id, purchased FROM ({build_statement("stg_sessions")})
        WHERE user_pseudo_id IS NOT NULL AND session_date > ({CUTOFF_SQL})
    """
    assert_same_rows(scores.drop("score"), run_sql(sample_dir, holdout_sql))
    scores_pdf = pd.DataFrame(collect_rows(scores))
    num_positives = scores_pdf.purchased.sum()
    num_negatives = (~scores_pdf.purchased).sum()
    roc_auc = (
        scores_pdf.score.rank()[scores_pdf.purchased].mean() - (num_positives + 1) / 2
    ) / num_negatives
    assert scores_pdf.score.between(0, 1).all()
    assert roc_auc >= 0.58


def test_scores_are_independent_of_in_session_events_and_row_order(
    events, scores, tmp_path
):
    single_session_users_df = (
        scores.groupBy("user_pseudo_id").count().where("count = 1")
    )
    first_seen_df = events.groupBy("user_pseudo_id").agg(
        F.min("event_date").alias("first_day")
    )
    new_users_df = (
        single_session_users_df.join(first_seen_df, "user_pseudo_id")
        .where("first_day > '20210110'")
        .select("user_pseudo_id")
    )
    flagged_df = events.join(
        new_users_df.withColumn("new_name", F.lit("purchase")), "user_pseudo_id", "left"
    )
    modified_df = flagged_df.withColumn(
        "event_name", F.coalesce("new_name", "event_name")
    ).repartition(5)
    assert_same_rows(
        score_recent_sessions(modified_df, str(tmp_path)).drop("purchased"),
        scores.drop("purchased"),
    )


def test_top_forecast_quintile_captures_large_share_of_holdout_buyers(
    forecasts, sample_dir
):
    expected_sql = f"""
        SELECT user_pseudo_id, round(sum(if(known, paid, 0)), 2) AS revenue_before,
            round(sum(if(known, 0, paid)), 2) AS actual_revenue
        FROM (
            SELECT user_pseudo_id, strptime(event_date, '%Y%m%d') <= ({CUTOFF_SQL}) AS known,
                if(event_name = 'purchase', coalesce(ecommerce.purchase_revenue, 0), 0) AS paid
            FROM web_events WHERE user_pseudo_id IS NOT NULL
        )
        GROUP BY 1 HAVING bool_or(known)
    """
    assert_same_rows(
        forecasts.drop("predicted_revenue"), run_sql(sample_dir, expected_sql)
    )
    ranked = collect_rows(
        forecasts.orderBy(F.desc("predicted_revenue"), "user_pseudo_id")
    )
    purchased = [row["actual_revenue"] > 0 for row in ranked]
    assert ranked[-1]["predicted_revenue"] >= 0
    assert sum(purchased[: len(purchased) // 5]) >= 0.35 * sum(purchased)


def test_forecast_total_is_close_to_actual_after_sales_peak(
    spark, sample_dir, tmp_path
):
    large_events_df = read_events(spark, str(Path(sample_dir).with_name("sf0.1")))
    totals_df = forecast_customer_value(large_events_df, str(tmp_path)).agg(
        F.sum("predicted_revenue"), F.sum("actual_revenue")
    )
    predicted, actual = totals_df.first()
    assert predicted == pytest.approx(actual, rel=0.3)


def test_holdout_events_do_not_leak_into_forecasts(
    events, forecasts, sample_dir, tmp_path
):
    (cutoff,) = run_sql(sample_dir, CUTOFF_SQL)
    is_holdout = F.col("event_date") > f"{cutoff['day']:%Y%m%d}"
    modified_df = events.withColumn(
        "event_name", F.when(is_holdout, "add_to_cart").otherwise(F.col("event_name"))
    )
    rerun_df = forecast_customer_value(modified_df.repartition(5), str(tmp_path))
    assert_same_rows(rerun_df.drop("actual_revenue"), forecasts.drop("actual_revenue"))


def test_scores_sessions_without_training_history(spark, tmp_path):
    (row,) = collect_rows(
        score_recent_sessions(
            make_df(spark, "web_events", [make_event()]), str(tmp_path)
        )
    )
    assert row["score"] == 0.5


def test_clusters_are_compact_and_independent_of_row_order(spark, sample_dir):
    customers = run_sql(sample_dir, build_statement("rfm_users"))
    assignments = collect_rows(
        cluster_customers(make_df(spark, CUSTOMERS_SCHEMA, customers))
    )
    assert_same_rows(
        cluster_customers(
            make_df(spark, CUSTOMERS_SCHEMA, customers[::-1]).repartition(3)
        ),
        assignments,
    )

    clustered_pdf = pd.DataFrame(customers).merge(pd.DataFrame(assignments))
    features = np.log(
        np.column_stack(
            [
                1 + clustered_pdf.recency_days,
                clustered_pdf.frequency,
                1 + clustered_pdf.monetary.clip(lower=0),
            ]
        )
    )
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    centroids = np.array(
        [features[clustered_pdf.cluster == label].mean(axis=0) for label in range(7)]
    )
    distances = np.sqrt(((features[:, None] - centroids) ** 2).sum(axis=2))
    assert len(clustered_pdf) == len(customers)
    assert clustered_pdf.distance.to_numpy() == pytest.approx(
        distances[clustered_pdf.index, clustered_pdf.cluster]
    )
    assert (clustered_pdf.distance**2).sum() <= 0.4 * (features**2).sum()
    assert (distances.argmin(axis=1) == clustered_pdf.cluster).mean() >= 0.95


def test_identical_customers_share_one_cluster(spark):
    customers = [
        {"user_pseudo_id": user_id, "recency_days": 3, "frequency": 1, "monetary": -0.1}
        for user_id in "abc"
    ]
    rows = collect_rows(cluster_customers(make_df(spark, CUSTOMERS_SCHEMA, customers)))
    assert [(row["cluster"], row["distance"]) for row in rows] == [(0, 0.0)] * 3
