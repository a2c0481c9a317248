"""Forecast daily orders per warehouse as recent level x weekday seasonality x yearly seasonal factor."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallydock.functions.numbers import count_sum
from tallydock.runtime import materialize

LEVEL_DAYS = 56
BASELINE_DAYS = 28
_SEASONAL_LAG_DAYS = 364

# Prior strength, in orders. Shrinks each warehouse's weekday shares toward the global shares, and the seasonal
# factor toward 1.
_PRIOR_ORDERS = 500


def _sum_orders_in_age_range(min_age: int, max_age: int) -> Column:
    return count_sum(F.when(F.col("age").between(min_age, max_age), F.col("orders")))


def _estimate_seasonality(history: DataFrame, days: int) -> tuple[list[float], float]:
    """Return each weekday's share of orders and last year's ratio of horizon to level-window daily demand."""
    weekday_sums = [
        count_sum(F.when(F.weekday("day") == weekday, F.col("orders")))
        for weekday in range(7)
    ]
    *counts, level_orders, horizon_orders, max_age = history.agg(
        *weekday_sums,
        _sum_orders_in_age_range(
            _SEASONAL_LAG_DAYS + 1, _SEASONAL_LAG_DAYS + LEVEL_DAYS
        ),
        _sum_orders_in_age_range(_SEASONAL_LAG_DAYS - days + 1, _SEASONAL_LAG_DAYS),
        F.zeroifnull(F.max("age")),
    ).first()
    shares = [(count + 1) / (sum(counts) + 7) for count in counts]
    if max_age < _SEASONAL_LAG_DAYS + LEVEL_DAYS or not level_orders:
        return shares, 1.0
    return shares, (horizon_orders + _PRIOR_ORDERS) / (
        level_orders * min(days, _SEASONAL_LAG_DAYS) / LEVEL_DAYS + _PRIOR_ORDERS
    )


def forecast_demand(
    orders: DataFrame, warehouses: DataFrame, first_day: date, days: int = 28
) -> DataFrame:
    """Return actual, forecast and baseline orders per warehouse and day, starting at ``first_day``.

    The forecast uses only data before ``first_day``. The baseline is the warehouse's daily mean over the previous
    four weeks. Warehouses with no recent orders get a forecast of zero.
    """
    order_counts = orders.groupBy("warehouse_id", F.col("order_date").alias("day")).agg(
        F.count("*").alias("orders")
    )
    daily_orders = materialize(order_counts, "demand")
    history = daily_orders.filter(F.col("day") < first_day).withColumn(
        "age", F.datediff(F.lit(first_day), "day")
    )
    global_shares, seasonal_factor = _estimate_seasonality(history, days)

    def estimate_weekday_share(weekday: int) -> Column:
        weekday_orders = count_sum(F.when(F.weekday("day") == weekday, F.col("orders")))
        return (weekday_orders + _PRIOR_ORDERS * global_shares[weekday]) / (
            F.sum("orders") + _PRIOR_ORDERS
        )

    warehouse_stats = history.groupBy("warehouse_id").agg(
        (
            _sum_orders_in_age_range(1, LEVEL_DAYS)
            / F.least(F.max("age"), F.lit(LEVEL_DAYS))
        ).alias("level"),
        (_sum_orders_in_age_range(1, BASELINE_DAYS) / BASELINE_DAYS).alias("baseline"),
        F.array(*map(estimate_weekday_share, range(7))).alias("shares"),
    )
    horizon = F.explode(
        F.sequence(F.lit(first_day), F.lit(first_day + timedelta(days=days - 1)))
    )
    warehouse_days = warehouses.join(
        warehouse_stats, "warehouse_id", "left"
    ).withColumn("day", horizon)
    return warehouse_days.join(daily_orders, ["warehouse_id", "day"], "left").select(
        "warehouse_id",
        F.col("day").alias("forecast_date"),
        F.zeroifnull("orders").alias("actual_orders"),
        F.zeroifnull(
            F.col("level") * seasonal_factor * 7 * F.get("shares", F.weekday("day"))
        ).alias("forecast_orders"),
        F.zeroifnull("baseline").alias("baseline_orders"),
    )


def sum_squared_errors(forecasts: DataFrame) -> dict[str, float]:
    """Return the sum of squared errors for the forecast and baseline from ``forecast_demand``."""
    error_exprs = [
        f"sum(pow({kind}_orders - actual_orders, 2)) AS {kind}_error"
        for kind in ("forecast", "baseline")
    ]
    return forecasts.selectExpr(*error_exprs).first().asDict()
