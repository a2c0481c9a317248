"""Estimate the incremental purchases that an offer causes for each customer.

A customer is exposed from the hour they receive an offer until it expires. Purchases in exposed hours are compared
with a baseline from the same customer's unexposed hours, which controls for individual purchase propensity. Hours are
weighted by the purchase rate of unexposed customers, which controls for time effects. The difference is noisy, so it
is regressed on customer features. The estimate is causal only if offer assignment is independent of what customers
would have bought anyway.
"""

from __future__ import annotations

from itertools import accumulate

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tallydock.campaign.features import with_demographics
from tallydock.campaign.tables import (
    CAMPAIGN_HOURS,
    RECEIVED,
    TRANSACTION,
    VIEWED,
    is_event_type,
    deduplicate_events,
)
from tallydock.functions.numbers import count_sum
from tallydock.operators.joins import lookup_join, semi_join, union_all
from tallydock.runtime import map_concurrently, materialize

_FEATURES = (
    "zeroifnull(ln(income / 50000))",
    "double(income IS NULL)",
    "zeroifnull((age - 45D) / 20)",
    "double(age IS NULL)",
    "ln(habit)",
    "least((views + 1) / (receipts + 2), 1) - 0.5",
)


def _aggregate_customer_hours(offers: DataFrame, events: DataFrame) -> DataFrame:
    """Return event counts and the newly exposed interval [``opens``, ``until``) per customer and hour with an event.

    Missing offer durations are imputed with the median. Purchases are split by id hash into two independent halves,
    so the half used to estimate a customer's ``habit`` is not also the control for their uplift.
    """
    median_duration = offers.agg(F.median("duration").cast("int")).first()[0] or 0
    campaign_events = events.filter(
        is_event_type(RECEIVED, VIEWED, TRANSACTION)
        & (F.col("time_hours") < CAMPAIGN_HOURS)
    )
    unique_events = deduplicate_events(
        campaign_events, "customer_id", "offer_id", "event_type", "time_hours"
    )
    duration = F.when(
        is_event_type(RECEIVED),
        F.greatest(F.coalesce("duration", F.lit(median_duration)), F.lit(0)),
    ).otherwise(0)
    customer_hours = (
        lookup_join(unique_events, offers.select("offer_id", "duration"), ["offer_id"])
        .withColumn(
            "end",
            F.least(
                F.col("time_hours").cast("bigint") + duration + 1, F.lit(CAMPAIGN_HOURS)
            ),
        )
        .filter("end > 0")
        .groupBy("customer_id", F.greatest("time_hours", F.lit(0)).alias("hour"))
        .agg(
            F.max(F.when(is_event_type(RECEIVED), F.col("end").cast("int"))).alias(
                "end"
            ),
            F.count_if(is_event_type(RECEIVED)).alias("receipts"),
            F.count_if(is_event_type(VIEWED)).alias("views"),
            F.count_if(is_event_type(TRANSACTION)).alias("purchases"),
            F.count_if(is_event_type(TRANSACTION) & (F.xxhash64("event_id") > 0)).alias(
                "first_half"
            ),
        )
    )
    window = Window.partitionBy("customer_id").orderBy("hour")
    previous_end = F.max("end").over(window.rowsBetween(Window.unboundedPreceding, -1))
    customer_hours = customer_hours.withColumn(
        "opens", F.greatest("hour", previous_end)
    ).withColumn("until", F.greatest("opens", "end"))
    return customer_hours.withColumn("is_exposed", F.col("until") > F.col("hour"))


def _compute_cumulative_baseline_rate(
    customer_hours: DataFrame, num_customers: int
) -> list[float]:
    """Return prefix sums of the hourly purchase rate of unexposed customers; index h covers the hours before h.

    The rate counts buyers rather than purchases, so a high-volume shared card gets no extra weight. Hours with few
    unexposed customers are smoothed toward the overall mean.
    """
    buyer_flag = "int(purchases > 0 AND NOT is_exposed)"
    deltas = customer_hours.selectExpr(
        f"stack(3, opens, 1, 0, until, -1, 0, hour, 0, {buyer_flag}) AS (hour, exposed, buyers)"
    )
    totals_by_hour = {
        hour: totals
        for hour, *totals in deltas.groupBy("hour").sum("exposed", "buyers").collect()
    }
    exposure_deltas, buyer_counts = zip(
        *(totals_by_hour.get(hour, (0, 0)) for hour in range(CAMPAIGN_HOURS))
    )
    unexposed_counts = [
        num_customers - exposed for exposed in accumulate(exposure_deltas)
    ]
    mean_rate = (sum(buyer_counts) + 1) / (sum(unexposed_counts) + 1)
    return list(
        accumulate(
            (
                (buyers + 10 * mean_rate) / (unexposed + 10)
                for buyers, unexposed in zip(buyer_counts, unexposed_counts)
            ),
            initial=0.0,
        )
    )


def compute_observed_uplift(
    customers: DataFrame, offers: DataFrame, events: DataFrame
) -> DataFrame:
    """Compute each customer's incremental purchases per offer received, with an inverse-variance ``weight``.

    The uplift is null unless the customer had both exposed and unexposed hours.
    """
    customers = customers.distinct()
    customer_hours = materialize(
        semi_join(
            _aggregate_customer_hours(offers, events), customers, ["customer_id"]
        ),
        "hours",
    )
    cumulative_rates = _compute_cumulative_baseline_rate(
        customer_hours, customers.count()
    )
    cumulative_rates_col = F.from_json(F.lit(str(cumulative_rates)), "array<double>")
    is_exposed = F.col("is_exposed")
    exposure_stats = customer_hours.groupBy("customer_id").agg(
        F.sum("receipts").alias("receipts"),
        F.sum("views").alias("views"),
        F.sum(F.col("until") - F.col("opens")).alias("exposed_hours"),
        F.sum(
            F.get(cumulative_rates_col, "until") - F.get(cumulative_rates_col, "opens")
        ).alias("exposed_traffic"),
        count_sum(F.when(is_exposed, F.col("purchases"))).alias("exposed_purchases"),
        count_sum(F.when(~is_exposed, F.col("purchases"))).alias("unexposed_purchases"),
        count_sum(F.when(~is_exposed, F.col("first_half"))).alias("first_half"),
    )
    unexposed_traffic = F.when(
        F.col("exposed_hours") < CAMPAIGN_HOURS,
        cumulative_rates[-1] - F.col("exposed_traffic"),
    )
    scale = F.try_divide(2 * F.col("exposed_traffic"), unexposed_traffic)
    incremental_purchases = F.col("exposed_purchases") - scale * (
        F.col("unexposed_purchases") - F.col("first_half")
    )
    variance = F.col("habit") * F.col("exposed_traffic") * (1 + scale)
    return (
        with_demographics(customers)
        .join(exposure_stats, "customer_id", "left")
        .fillna(0, exposure_stats.columns[1:])
        .withColumn(
            "habit",
            (F.col("first_half") + 1) / (F.zeroifnull(unexposed_traffic) / 2 + 1),
        )
        .withColumn("observed_uplift", F.try_divide(incremental_purchases, "receipts"))
        .withColumn("weight", F.col("receipts") ** 2 / (variance + 1))
    )


def predict_uplift(
    customers: DataFrame, offers: DataFrame, events: DataFrame
) -> DataFrame:
    """Return each customer's ``predicted_uplift``: the incremental purchases during an offer's validity period.

    Uses two-fold cross-fitting: each fold is scored by a model trained on the other, which avoids target leakage.
    Sample weights keep a high-volume shared card from dominating the fit.
    """
    features = materialize(
        compute_observed_uplift(customers, offers, events), "uplift"
    ).withColumns(
        {
            "features": array_to_vector(F.array(*map(F.expr, _FEATURES))),
            "half": F.xxhash64("customer_id") > 0,
        }
    )
    # Two pseudo-observations of an average customer (labels -1 and 1) keep the fit defined on empty or constant data.
    prior = customers.sparkSession.range(-1, 2, 2, 1).select(
        array_to_vector(F.array_repeat(F.lit(0.0), len(_FEATURES))).alias("features"),
        F.lit(1.0).alias("weight"),
        F.col("id").cast("double").alias("observed_uplift"),
    )

    def score_fold(fold: bool) -> DataFrame:
        train_df = features.filter(
            (F.col("half") != fold) & F.isnotnull("observed_uplift")
        ).select(*prior.columns)
        regression = LinearRegression(
            labelCol="observed_uplift",
            weightCol="weight",
            predictionCol="predicted_uplift",
            regParam=0.05,
        )
        return regression.fit(train_df.unionByName(prior)).transform(
            features.filter(F.col("half") == fold)
        )

    scored = union_all(
        map_concurrently(customers.sparkSession, score_fold, [False, True])
    )
    observed_columns = [
        "receipts",
        "exposed_hours",
        "exposed_purchases",
        "unexposed_purchases",
        "observed_uplift",
        "weight",
    ]
    return scored.select("customer_id", *observed_columns, "predicted_uplift")


def evaluate_uplift(scores: DataFrame) -> dict[str, float | None]:
    """Return the mean prediction and the weighted observed uplift, overall and for predictions above and below it."""
    mean_prediction = scores.agg(F.avg("predicted_uplift")).first()[0]
    is_above_mean = F.col("predicted_uplift") > F.lit(mean_prediction)

    def compute_weighted_uplift(condition: Column) -> Column:
        weight = F.when(condition & F.isnotnull("observed_uplift"), F.col("weight"))
        return F.try_divide(F.sum(weight * F.col("observed_uplift")), F.sum(weight))

    groups = {
        "observed": F.lit(True),
        "observed_above_mean": is_above_mean,
        "observed_below_mean": ~is_above_mean,
    }
    metrics = scores.agg(
        *(
            compute_weighted_uplift(condition).alias(name)
            for name, condition in groups.items()
        )
    ).first()
    return {"predicted": mean_prediction, **metrics.asDict()}
