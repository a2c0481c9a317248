"""Recommend products based on the purchases of similar customers.

Customer embeddings are initialized randomly. In each of two iterations, product embeddings are averaged from their
buyers and customer embeddings from their products, so overlapping purchase histories yield similar embeddings (Chen et
al., "Fast and Accurate Network Embeddings via Very Sparse Random Projection", 2019). K-means clusters the customer
embeddings, and a product's score is its smoothed buyer count within the cluster.

Every step is linear in the number of customer-product pairs and uses all of them: purchase histories are never
self-joined or truncated, and customers are never cross-joined with the full catalogue.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallydock.freight.sales import get_sales_items
from tallydock.operators.joins import lookup_join, semi_join, union_all
from tallydock.operators.ordering import with_row_number, top_n_per_group
from tallydock.runtime import materialize, repartition_by_hash

_CUSTOMER_PRODUCT_KEY = ["customer_id", "product_id"]
_EMBEDDING_COLUMNS = [f"axis_{dim}" for dim in range(32)]
_GLOBAL_GROUP_ID = -1
_CUSTOMERS_PER_GROUP = 16
# Smooth each cluster's purchase rates toward the global rates, as if it had this many extra average customers.
_SMOOTHING_PRIOR_MEMBERS = 5
_RANKS_PER_ROW = 50_000


def _hint_shuffle_join(df: DataFrame) -> DataFrame:
    """Hint a sort-merge join to prevent a broadcast, since both sides grow with the customer or product count.

    Spark estimates size from the compressed files and does not account for the rows added by an explode.
    """
    return df.hint("merge")


def get_first_purchases(orders: DataFrame, order_items: DataFrame) -> DataFrame:
    """Return the first purchase date for each customer and product."""
    return (
        get_sales_items(order_items, _hint_shuffle_join(orders))
        .groupBy(*_CUSTOMER_PRODUCT_KEY)
        .agg(F.min("order_date").alias("first_day"))
    )


def compute_customer_embeddings(
    history: DataFrame, num_iterations: int = 2
) -> DataFrame:
    """Return each customer's ``owned`` product count and a unit-length embedding of their purchase history."""

    def propagate_embeddings(
        embeddings: DataFrame, source_key: str, target_key: str
    ) -> DataFrame:
        # Use fixed-point integers so the result does not depend on summation order.
        sum_exprs = [
            F.expr(f"sum(bigint({column} * 1e9)) / 1e9 AS {column}")
            for column in _EMBEDDING_COLUMNS
        ]
        joined = lookup_join(
            history, _hint_shuffle_join(embeddings), [source_key], "inner"
        )
        summed = joined.groupBy(target_key).agg(F.count("*").alias("owned"), *sum_exprs)
        norm_expr = f"greatest(sqrt({' + '.join(f'{column} * {column}' for column in _EMBEDDING_COLUMNS)}), 1e-9)"
        return summed.withColumn("length", F.expr(norm_expr)).selectExpr(
            target_key,
            "owned",
            *(f"{column} / length AS {column}" for column in _EMBEDDING_COLUMNS),
        )

    customers = history.groupBy("customer_id").agg(F.count("*").alias("owned"))
    customers = customers.selectExpr(
        "*",
        *(
            f"sign(xxhash64(customer_id, '{column}')) AS {column}"
            for column in _EMBEDDING_COLUMNS
        ),
    )
    for _ in range(num_iterations):
        # Mean-centre so the shared component does not dominate; down-weight long histories (less signal per product).
        means = customers.selectExpr(
            *(f"zeroifnull(round(avg({column}), 6))" for column in _EMBEDDING_COLUMNS)
        ).first()
        centred = [
            f"({column} - {mean}) / sqrt(owned) AS {column}"
            for column, mean in zip(_EMBEDDING_COLUMNS, means)
        ]
        products = propagate_embeddings(
            customers.selectExpr("customer_id", *centred), *_CUSTOMER_PRODUCT_KEY
        )
        customers = materialize(
            propagate_embeddings(products, *reversed(_CUSTOMER_PRODUCT_KEY)), "tastes"
        )
    return customers


@dataclass(frozen=True)
class Recommender:
    """A model fitted to ``history``, with each customer's cluster (``taste_group``) and per-cluster rankings."""

    history: DataFrame
    customers: DataFrame
    rankings: DataFrame

    @classmethod
    def fit(cls, history: DataFrame, num_clusters: int = 256) -> Recommender:
        """Fit up to ``num_clusters`` customer clusters, or fewer if there are not enough customers."""
        customers = compute_customer_embeddings(history)
        num_customers = customers.count()
        if (
            num_clusters := min(num_clusters, num_customers // _CUSTOMERS_PER_GROUP)
        ) > 1:
            features = customers.withColumn(
                "features", array_to_vector(F.array(*_EMBEDDING_COLUMNS))
            )
            kmeans = KMeans(
                k=num_clusters,
                initMode="random",
                maxIter=10,
                seed=0,
                predictionCol="taste_group",
            )
            clustered = kmeans.fit(
                repartition_by_hash(features, "customer_id").sortWithinPartitions(
                    "customer_id"
                )
            ).transform(features)
        else:
            clustered = customers.withColumn("taste_group", F.lit(0))
        customers = materialize(
            clustered.select("customer_id", "owned", "taste_group"), "taste-groups"
        )
        return cls(
            history, customers, _rank_products(history, customers, num_customers)
        )

    def suggest(self, top_n: int = 10) -> DataFrame:
        """Return up to ``top_n`` highest-scoring products per customer, excluding those already purchased."""
        return self._best(top_n, f"array(taste_group, {_GLOBAL_GROUP_ID})")

    def suggest_popular(self, top_n: int = 10) -> DataFrame:
        """Return the popularity baseline: products with the most buyers, excluding each customer's own purchases."""
        return self._best(top_n, f"array({_GLOBAL_GROUP_ID})")

    def _best(self, top_n: int, ranking_ids_expr: str) -> DataFrame:
        """Return each customer's ``top_n`` unpurchased products from the given rankings.

        Reading only the first ``owned + top_n`` ranks is exact, since at most ``owned`` of them are filtered out.
        """
        rank_chunks = self.customers.withColumn(
            "ranking", F.explode(F.expr(ranking_ids_expr))
        )
        rank_chunks = rank_chunks.selectExpr(
            "*", f"explode(sequence(1, owned + {top_n}, {_RANKS_PER_ROW})) AS start"
        )
        rank_expr = f"explode(sequence(start, least(start + {_RANKS_PER_ROW - 1}, owned + {top_n}))) AS rank"
        ranks = repartition_by_hash(rank_chunks, "customer_id", "start").selectExpr(
            "customer_id", "ranking", rank_expr
        )
        candidates = (
            lookup_join(
                ranks, _hint_shuffle_join(self.rankings), ["ranking", "rank"], "inner"
            )
            .unionByName(
                self.history.select(
                    *_CUSTOMER_PRODUCT_KEY, F.lit(True).alias("is_owned")
                ),
                allowMissingColumns=True,
            )
            .groupBy(*_CUSTOMER_PRODUCT_KEY)
            .agg(F.max("score").alias("score"), F.max("is_owned").alias("is_owned"))
            .filter(F.isnull("is_owned"))
        )
        top_products = top_n_per_group(
            candidates,
            ["customer_id"],
            [F.desc("score"), "product_id"],
            top_n,
            "list_position",
        )
        return top_products.select(
            "customer_id", "list_position", "product_id", "score"
        )


def _rank_products(
    history: DataFrame, customers: DataFrame, num_customers: int
) -> DataFrame:
    """Rank each cluster's products by smoothed buyer count, with a global ranking as the fallback for the rest."""
    priors = history.groupBy("product_id").agg(
        (F.count("*") * _SMOOTHING_PRIOR_MEMBERS / max(num_customers, 1)).alias(
            "expected"
        )
    )
    purchases = lookup_join(
        history, _hint_shuffle_join(customers), ["customer_id"], "inner"
    )
    buyer_counts = purchases.groupBy("taste_group", "product_id").count()
    scored = lookup_join(
        buyer_counts, _hint_shuffle_join(priors), ["product_id"], "inner"
    ).selectExpr(
        "taste_group AS ranking", "-(count + expected) AS shortfall", "product_id"
    )
    numbered = with_row_number(
        scored.union(
            priors.selectExpr(str(_GLOBAL_GROUP_ID), "-expected", "product_id")
        ),
        "number",
    )
    offsets = numbered.groupBy("ranking").agg(F.min("number").alias("first"))
    ranked = lookup_join(numbered, offsets, ["ranking"], "inner")
    return ranked.selectExpr(
        "ranking", "number - first + 1 AS rank", "product_id", "-shortfall AS score"
    )


def split_purchases(
    orders: DataFrame, order_items: DataFrame, cutoff: date
) -> tuple[DataFrame, DataFrame]:
    """Split first purchases at ``cutoff`` into training and test sets, excluding cold-start customers."""
    purchases = materialize(get_first_purchases(orders, order_items), "purchases")
    history = purchases.filter(F.col("first_day") < cutoff)
    return history, semi_join(
        purchases.filter(F.col("first_day") >= cutoff), history, ["customer_id"]
    )


def compute_hit_rates(
    test_df: DataFrame, **suggestions: DataFrame
) -> dict[str, float | None]:
    """Return, per named suggestion set, the fraction of customers in ``test_df`` who bought a suggested product."""
    all_suggestions = union_all(
        df.select(*_CUSTOMER_PRODUCT_KEY, F.lit(name).alias("source"))
        for name, df in suggestions.items()
    )
    hits = [
        F.bool_or(F.col("source").eqNullSafe(name)).alias(name) for name in suggestions
    ]
    customer_hits = (
        test_df.join(_hint_shuffle_join(all_suggestions), _CUSTOMER_PRODUCT_KEY, "left")
        .groupBy("customer_id")
        .agg(*hits)
    )
    hit_rates = [
        F.avg(F.col(name).cast("int")).alias(f"{name}_hit_rate") for name in suggestions
    ]
    return (
        customer_hits.agg(F.count("*").alias("customers"), *hit_rates).first().asDict()
    )
