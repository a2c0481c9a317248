"""Tests for the models: scoring coverage, accuracy on held-out data and absence of temporal leakage."""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from datetime import date

import numpy as np
import pandas as pd
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from tallydock.campaign import tables as campaign
from tallydock.campaign.tables import RECEIVED, TRANSACTION, read_campaign
from tallydock.freight.tables import (
    CUSTOMERS,
    ORDERS,
    SHIPMENTS,
    WAREHOUSES,
    read_stored,
)
from tallydock.models import completion, demand, lateness, recommender, segments, uplift
from tallydock.plans import predictions
from tallydock.plans.registry import load_expected_sql
from tests.support import (
    assert_same_rows,
    get_final_plan,
    make_df,
    open_duckdb,
    reopen_store,
)


@pytest.fixture(params=["large", "awkward", "empty"])
def data(request):
    return request.param


def run_query(folder: str, sql: str) -> list[tuple]:
    return open_duckdb(folder).sql(sql).fetchall()


def area_under_roc(labels: pd.Series, scores: pd.Series) -> float:
    y_true = labels.dropna().astype(bool)
    n_pos, n_neg = y_true.sum(), (~y_true).sum()
    return (scores[y_true.index].rank()[y_true].sum() - n_pos * (n_pos + 1) / 2) / (
        n_pos * n_neg
    )


def test_late_delivery(spark, folders, data, store):
    scores_df = predictions.late_delivery_model(spark, folders[data], store.root)
    labels_sql = "SELECT shipment_id, ship_date, actual_delivery_date > expected_delivery_date FROM stored_shipments"
    assert_same_rows(
        scores_df.drop("late_probability"),
        run_query(folders[data], f"{labels_sql} WHERE ship_date >= '2026-01-01'"),
    )
    scores_pdf = scores_df.drop("ship_date").toPandas()
    assert scores_pdf.late_probability.between(0, 1).all()
    if data == "large":
        report = store.last_report("late_delivery")
        auc = area_under_roc(scores_pdf.was_late, scores_pdf.late_probability)
        assert auc >= 0.65 and report["area_under_roc"] == pytest.approx(auc, abs=1e-3)
        assert PipelineModel.load(report["model"]).stages


def test_late_delivery_ignores_outcomes_after_cutoff(spark, folders, store):
    tables = read_stored(
        spark, folders["medium"], SHIPMENTS, ORDERS, WAREHOUSES, CUSTOMERS
    )
    cutoff = date(2026, 1, 1)
    masked_date = F.when(
        F.greatest("ship_date", "actual_delivery_date") < cutoff,
        F.col("actual_delivery_date"),
    )
    masked_df = tables["shipments"].withColumns(
        {"actual_delivery_date": masked_date, "delivery_status": F.lit("Delayed")}
    )
    full_scores, masked_scores = (
        {
            row[:2]: row[3]
            for row in lateness.predict_lateness(
                **inputs, store=store, cutoff=cutoff
            ).collect()
        }
        for inputs in (tables, {**tables, "shipments": masked_df})
    )
    assert full_scores == pytest.approx(masked_scores, abs=1e-6)


def test_offer_completion(spark, folders, data):
    scores_df = predictions.offer_completion_model(spark, folders[data])
    receipts_sql = f"""
        SELECT event_id, customer_id, offer_id, completed_at IS NOT NULL
        FROM ({load_expected_sql("offer_receipt_funnel")}) JOIN offers USING (offer_id)
        WHERE offer_type IN ('bogo', 'discount') AND received_at >= 480
    """
    assert_same_rows(
        scores_df.drop("completion_probability"), run_query(folders[data], receipts_sql)
    )
    scores_pdf = scores_df.toPandas()
    assert scores_pdf.completion_probability.between(0, 1).all()
    if data == "large":
        assert (
            area_under_roc(scores_pdf.was_completed, scores_pdf.completion_probability)
            >= 0.63
        )


def test_receipt_features_use_only_prior_events(spark, folders):
    tables = read_campaign(spark, folders["medium"])
    past_events_df = tables["events"].where(
        "time_hours < 528 OR time_hours = 528 AND event_type = 'offer received'"
    )
    full_features, truncated_features = (
        completion.build_receipt_features(**inputs)
        .where("received_at = 528")
        .drop("was_completed")
        .collect()
        for inputs in (tables, {**tables, "events": past_events_df})
    )
    assert full_features
    assert_same_rows(full_features, truncated_features)


def test_demand_forecast(spark, folders, data, store):
    rows = predictions.hub_demand_forecast(spark, folders[data], store.root).collect()
    order_counts = Counter(
        run_query(folders[data], "SELECT warehouse_id, order_date FROM stored_orders")
    )
    hubs = [
        hub
        for (hub,) in run_query(
            folders[data], "SELECT warehouse_id FROM stored_warehouses"
        )
    ]
    hub_days = [(hub, date(2026, 6, day)) for hub in hubs for day in range(1, 29)]
    assert_same_rows(
        [row[:3] for row in rows],
        [(*hub_day, order_counts[hub_day]) for hub_day in hub_days],
    )
    assert all(0 <= row.forecast_orders < math.inf for row in rows)
    if data == "large":
        means = {
            hub: sum(order_counts[hub, date(2026, 5, day)] for day in range(4, 32)) / 28
            for hub in hubs
        }
        forecast_sse = sum(
            (row.forecast_orders - row.actual_orders) ** 2 for row in rows
        )
        baseline_sse = sum(
            (means[row.warehouse_id] - row.actual_orders) ** 2 for row in rows
        )
        assert forecast_sse <= 0.8 * baseline_sse
        expected = {"forecast_error": forecast_sse, "baseline_error": baseline_sse}
        assert store.last_report("demand_forecast") == pytest.approx(expected)


def test_demand_forecast_ignores_future_orders_and_predicts_zero_for_new_hub(
    spark, folders
):
    orders_df, hubs_df = read_stored(
        spark, folders["medium"], ORDERS, WAREHOUSES
    ).values()
    forecast_start = date(2026, 6, 1)
    orders_df = orders_df.where(
        (F.col("warehouse_id") != 1) | (F.col("order_date") >= forecast_start)
    )
    full_df, truncated_df = (
        demand.forecast_demand(input_df, hubs_df, forecast_start).drop("actual_orders")
        for input_df in (
            orders_df,
            orders_df.where(F.col("order_date") < forecast_start),
        )
    )
    assert_same_rows(full_df, truncated_df)
    assert {
        row.forecast_orders for row in full_df.where("warehouse_id = 1").collect()
    } == {0}


def test_recommendations(spark, folders, data, store):
    history = defaultdict(set)
    holdout = defaultdict(set)
    recommendations = defaultdict(list)
    purchases_sql = f"SELECT customer_id, product_id, min(order_date) FROM ({load_expected_sql('sales')}) GROUP BY ALL"
    for customer, product, day in run_query(folders[data], purchases_sql):
        (history if day < date(2026, 1, 1) else holdout)[customer].add(product)
    buyer_counts = Counter(
        product for products in history.values() for product in products
    )
    for row in sorted(
        predictions.product_recommendations(spark, folders[data], store.root).collect()
    ):
        recommendations[row.customer_id].append(row)

    assert set(recommendations) <= set(history)
    for customer, purchased in history.items():
        rows, size = recommendations[customer], min(
            10, len(buyer_counts) - len(purchased)
        )
        assert [row.list_position for row in rows] == list(range(1, size + 1))
        assert (
            len(
                {row.product_id for row in rows if row.product_id in buyer_counts}
                - purchased
            )
            == size
        )
        scores = [row.score for row in rows]
        assert scores == sorted(filter(math.isfinite, scores), reverse=True)
    if data == "large":
        returning = set(holdout) & set(history)
        popular = sorted(
            buyer_counts, key=lambda product: (-buyer_counts[product], product)
        )
        model_hit_rate = np.mean(
            [
                any(row.product_id in holdout[c] for row in recommendations[c])
                for c in returning
            ]
        )
        baseline_hit_rate = np.mean(
            [
                bool(holdout[c] & set([p for p in popular if p not in history[c]][:10]))
                for c in returning
            ]
        )
        assert model_hit_rate >= 1.1 * baseline_hit_rate
        expected = {
            "customers": len(returning),
            "model_hit_rate": model_hit_rate,
            "baseline_hit_rate": baseline_hit_rate,
        }
        assert store.last_report("recommendations") == pytest.approx(expected)


def test_large_purchase_history_is_not_truncated(spark):
    heavy_buyer_df = spark.range(120_000).selectExpr(
        "0L AS customer_id", "id AS product_id"
    )
    history_df = heavy_buyer_df.union(
        make_df(
            spark,
            [(1, 119_999), (1, 500_000), (2, 500_001), (2, 500_000)],
            heavy_buyer_df.schema,
        )
    )
    recommendations = (
        recommender.Recommender.fit(history_df)
        .suggest(2)
        .orderBy("customer_id", "list_position")
        .collect()
    )
    assert [row.product_id for row in recommendations] == [
        500_000,
        500_001,
        0,
        1,
        119_999,
        0,
    ]


def test_recommender_does_not_broadcast_candidates_or_rankings(spark):
    history_df = spark.range(60).selectExpr(
        "id % 20 AS customer_id", "id % 30 AS product_id"
    )
    model = recommender.Recommender.fit(history_df)
    for recommendations_df in (model.suggest(), model.suggest_popular()):
        assert re.findall(
            r"(\w+Join)\S* \[.*\brank#", get_final_plan(recommendations_df)
        ) == ["SortMergeJoin"]


def test_loyalty_segments(spark, folders, data, store):
    segments_df = predictions.loyalty_segments(spark, folders[data], store.root)
    event_types = ("transaction", "offer viewed", "offer completed")
    counts_sql = ", ".join(
        f"count(DISTINCT event_id) FILTER (event_type = '{event_type}')"
        for event_type in event_types
    )
    activity_sql = f"SELECT customer_id, {counts_sql} FROM loyalty_customers LEFT JOIN campaign_events USING (customer_id)"
    assert_same_rows(
        segments_df.drop("segment"),
        run_query(folders[data], f"{activity_sql} GROUP BY customer_id"),
    )
    segments_pdf = segments_df.toPandas()
    sizes_df = reopen_store(store).read("segments").select("segment", "customer_count")
    assert_same_rows(sizes_df, Counter(segments_pdf.segment).items())
    assert (
        segments_pdf.groupby(list(segments.COUNT_COLUMNS)).segment.nunique() == 1
    ).all()
    if data != "empty":
        assert set(segments_pdf.segment) == set(range(5))
    if data == "large":
        log_counts = np.log1p(segments_pdf[list(segments.COUNT_COLUMNS)])
        points = (log_counts - log_counts.mean()) / log_counts.std(ddof=0)
        residuals = points - points.groupby(segments_pdf.segment).transform("mean")
        assert (residuals**2).to_numpy().sum() <= 0.45 * (points**2).to_numpy().sum()


@pytest.mark.parametrize("distinct", [1, 4, 5, 6])
def test_segment_count_is_capped_by_distinct_points(spark, distinct):
    rows = [(customer, min(customer, distinct - 1), 7, 0) for customer in range(300)]
    counts_df = make_df(
        spark,
        rows,
        "customer_id bigint, transactions bigint, viewed bigint, completed bigint",
    )
    assert {
        row.segment for row in segments.segment_customers(counts_df).collect()
    } == set(range(min(distinct, 5)))


def test_centroids_of_empty_clusters_are_replaced(spark):
    points_df = make_df(
        spark, [([0.0],), ([1.0],), ([5.0],), ([9.0],)], "point array<double>"
    )
    assert segments.fill_empty_clusters(points_df, [[0.5], [0.5], [-70.0]], 3) == [
        [0.5],
        [9.0],
        [5.0],
    ]


def test_uplift(spark, folders, data, store):
    scores_pdf = predictions.offer_uplift_model(
        spark, folders[data], store.root
    ).toPandas()
    assert_same_rows(
        zip(scores_pdf.customer_id),
        run_query(folders[data], "SELECT DISTINCT customer_id FROM loyalty_customers"),
    )
    assert np.isfinite(scores_pdf.predicted_uplift).all()
    if data == "large":
        report = store.last_report("uplift")
        assert report["observed_above_mean"] > 1.2 * report["observed_below_mean"] > 0
        effect_sql = "avg(purchases) FILTER (offer_id IS NOT NULL) - avg(purchases) FILTER (offer_id IS NULL)"
        effects = dict(
            run_query(
                folders[data],
                f"SELECT customer_id, {effect_sql} FROM offer_trial GROUP BY 1",
            )
        )
        trial_uplift = scores_pdf.customer_id.map(effects)
        is_above_median = (
            scores_pdf.predicted_uplift > scores_pdf.predicted_uplift.median()
        )
        assert (
            trial_uplift[is_above_median].mean()
            > 1.2 * trial_uplift[~is_above_median].mean()
            > 0
        )


def test_exposure_window_starts_at_each_receipt_and_lasts_for_offer_duration(spark):
    events = [(customer, 1, RECEIVED, 0) for customer in range(95)]
    events += [(customer, 1, RECEIVED, 250) for customer in range(95, 100)]
    events += [(99, None, TRANSACTION, hour) for hour in (249, 250, 260, 261)]
    events += [
        (98, 2, RECEIVED, 255),
        (98, 1, RECEIVED, 256),
        (97, 2, RECEIVED, 718),
        (97, None, TRANSACTION, 719),
    ]
    observed_df = uplift.compute_observed_uplift(
        make_df(
            spark, [(n, 40, 50_000) for n in range(101)], campaign.CUSTOMERS.schema
        ),
        make_df(
            spark,
            [(1, "bogo", 5, 5, 10), (2, "bogo", 5, 5, 48)],
            campaign.OFFERS.schema,
        ),
        make_df(
            spark,
            [(n, *event) for n, event in enumerate(events)],
            campaign.EVENTS.schema,
        ),
    )
    actual_df = observed_df.select(
        "customer_id",
        "receipts",
        "exposed_hours",
        "exposed_purchases",
        "unexposed_purchases",
    )
    assert_same_rows(
        actual_df.where("customer_id > 96"),
        [(97, 2, 13, 1, 0), (98, 3, 54, 0, 0), (99, 1, 11, 2, 2), (100, 0, 0, 0, 0)],
    )


def test_uplift_recovers_simulated_effect_regardless_of_baseline_purchase_rate(spark):
    rng, events = np.random.default_rng(0), []
    customers = [(n, 40, 100_000 if n < 400 else 25_000) for n in range(800)]
    for customer, _, income in customers:
        baseline_rate, effect = (1.0, 2.0) if income > 50_000 else (4.0, 0.0)
        for hour in range(0, 600, 120):
            is_treated = rng.random() < 0.5
            events += [(customer, 1, RECEIVED, hour)] * is_treated
            events += [(customer, None, TRANSACTION, hour + 30)] * rng.poisson(
                baseline_rate + effect * is_treated
            )
    scores_df = uplift.predict_uplift(
        make_df(spark, customers, campaign.CUSTOMERS.schema),
        make_df(spark, [(1, "bogo", 5, 5, 72)], campaign.OFFERS.schema),
        make_df(
            spark,
            [(n, *event) for n, event in enumerate(events)],
            campaign.EVENTS.schema,
        ),
    )
    means = dict(
        scores_df.groupBy(F.col("customer_id") < 400).avg("predicted_uplift").collect()
    )
    assert means == pytest.approx({True: 2.0, False: 0.0}, abs=0.3)
