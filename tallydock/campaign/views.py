"""SQL views for the offer reports. Republishing replaces the existing views.

``publish_funnel`` and ``publish_influence`` create session-scoped temporary views from any DataFrames.
``create_report_views`` creates persistent catalog views over registered tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallydock.campaign import attribution, funnel
from tallydock.campaign.tables import (
    COMPLETED,
    INFORMATIONAL,
    RECEIVED,
    TRANSACTION,
    VIEWED,
)
from tallydock.functions.numbers import ratio_sql
from tallydock.sources.catalog import define_view, quote_identifier

SUMMARY_VIEW = "vw_offer_summary"
LEADERBOARD_VIEW = "vw_top_offers"
PREVIEW_VIEW = "vw_top_offers_preview"
INFLUENCE_VIEW = "vw_informational_offer_influence"

# The unpartitioned window sorts only one row per offer, regardless of event volume.
_LEADERBOARD_QUERY = """
    SELECT bigint(row_number() OVER (ORDER BY completion_rate_pct DESC NULLS LAST, offer_id)) AS offer_rank,
           * EXCEPT (difficulty, reward, duration, total_viewed)
    FROM {summary}
"""

_SUMMARY_QUERY = f"""
    WITH steps AS (
        SELECT DISTINCT event_id, offer_id, event_type
        FROM {{namespace}}.events
        WHERE event_type IN ('{RECEIVED}', '{VIEWED}', '{COMPLETED}')
    ), counts AS (
        SELECT offer_id, count_if(event_type = '{RECEIVED}') AS received, count_if(event_type = '{VIEWED}') AS viewed,
               count_if(event_type = '{COMPLETED}') AS completed
        FROM steps
        GROUP BY offer_id
    )
    SELECT offer_id, offer_type, difficulty, reward, duration, zeroifnull(received) AS total_received,
           zeroifnull(viewed) AS total_viewed, zeroifnull(completed) AS total_completed,
           {ratio_sql("completed", "received", 100)} AS completion_rate_pct
    FROM {{namespace}}.offers LEFT JOIN counts USING (offer_id)
"""

# Both join sides are pre-aggregated by customer and hour, and each window ends before the next view of the same offer.
_INFLUENCE_QUERY = f"""
    WITH hours AS (
        SELECT event_type, if(event_type = '{VIEWED}', offer_id, NULL) AS offer_id, customer_id,
               bigint(time_hours) AS hour, count(DISTINCT event_id) AS events
        FROM {{namespace}}.events
        WHERE event_type IN ('{VIEWED}', '{TRANSACTION}')
        GROUP BY ALL
    ), windows AS (
        SELECT offer_id, offer_type, duration, customer_id, hour, events AS views,
               least(hour + duration, lead(hour) OVER (PARTITION BY offer_id, customer_id ORDER BY hour) - 1)
                   AS last_hour
        FROM hours JOIN {{namespace}}.offers USING (offer_id)
        WHERE event_type = '{VIEWED}' AND offer_type = '{INFORMATIONAL}'
    ), covered AS (
        SELECT w.offer_id, w.offer_type, w.duration, w.customer_id, w.hour, w.views, sum(p.events) AS purchases
        FROM windows w
        LEFT JOIN hours p ON p.event_type = '{TRANSACTION}' AND p.customer_id = w.customer_id
            AND w.duration IS NOT NULL AND p.hour BETWEEN w.hour AND w.last_hour
        GROUP BY ALL
    ), totals AS (
        SELECT offer_id, offer_type, duration AS offer_duration_hours, sum(views) AS total_viewed,
               zeroifnull(sum(purchases)) AS influenced_transactions
        FROM covered
        GROUP BY ALL
    )
    SELECT *, {ratio_sql("influenced_transactions", "total_viewed")} AS transactions_per_view FROM totals
"""


def create_report_views(spark: SparkSession, namespace: str) -> None:
    """Create the three report views over ``offers`` and ``events`` in ``namespace``. They are not materialized."""
    define_view(
        spark,
        namespace,
        SUMMARY_VIEW,
        _SUMMARY_QUERY.format(namespace=quote_identifier(namespace)),
    )
    define_view(
        spark,
        namespace,
        LEADERBOARD_VIEW,
        _LEADERBOARD_QUERY.format(summary=quote_identifier(namespace, SUMMARY_VIEW)),
    )
    define_view(
        spark,
        namespace,
        INFLUENCE_VIEW,
        _INFLUENCE_QUERY.format(namespace=quote_identifier(namespace)),
    )


def publish_funnel(offers: DataFrame, events: DataFrame) -> None:
    """Create temporary views for the offer summary, the leaderboard built on it, and a top-ten preview."""
    funnel.summary(offers, events).createOrReplaceTempView(SUMMARY_VIEW)
    leaderboard_query = _LEADERBOARD_QUERY.format(summary=SUMMARY_VIEW)
    offers.sparkSession.sql(
        f"CREATE OR REPLACE TEMPORARY VIEW {LEADERBOARD_VIEW} AS {leaderboard_query}"
    )
    preview_top_offers(offers.sparkSession).createOrReplaceTempView(PREVIEW_VIEW)


def publish_influence(offers: DataFrame, events: DataFrame) -> None:
    """Create a temporary view of influenced purchase counts per informational offer."""
    attribution.influence(offers, events).createOrReplaceTempView(INFLUENCE_VIEW)


def preview_top_offers(
    spark: SparkSession, view: str = LEADERBOARD_VIEW, limit: int = 10
) -> DataFrame:
    """Return the top ``limit`` offers by completion rate from the leaderboard or summary view."""
    df = spark.table(view)
    return df.orderBy(df["completion_rate_pct"].desc_nulls_last(), "offer_id").limit(
        limit
    )
