from __future__ import annotations

from collections import Counter
from decimal import Decimal
from functools import partial
from itertools import groupby, pairwise
from unittest import mock

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallydock.campaign import attribution, integrity, migration, views
from tallydock.campaign.layout import stage_clustered
from tallydock.campaign.tables import (
    CUSTOMERS,
    EVENTS,
    OFFERS,
    TABLES,
    TRANSACTION,
    VIEWED,
    read_campaign,
    read_events,
)
from tallydock.operators.constraints import IntegrityError
from tallydock.operators.markov import removal_effects
from tallydock.plans.campaign_tables import campaign_migration
from tests.support import (
    assert_same_rows,
    to_multiset,
    dying_at_commit,
    make_df,
    open_duckdb,
    reopen_store,
)


def test_purchase_counts_once_per_offer_with_inclusive_window_bounds(spark):
    durations = [24, 48, 24, 24]
    offers_df = make_df(
        spark,
        [(n, "informational", 0, 0, hours) for n, hours in enumerate(durations)],
        OFFERS.schema,
    )
    offer_views = [
        (1, 0, VIEWED, 10),
        (1, 0, VIEWED, 20),
        (1, 1, VIEWED, 40),
        (3, 2, VIEWED, 719),
    ]
    purchases = [(1, None, TRANSACTION, hour) for hour in (9, 10, 30, 44, 45)] + [
        (2, None, TRANSACTION, 15)
    ]
    events_df = make_df(
        spark,
        [(n, *event) for n, event in enumerate(offer_views + purchases)] * 2,
        EVENTS.schema,
    )
    result_df = attribution.influence(offers_df, events_df).drop(
        "offer_type", "offer_duration_hours"
    )
    assert_same_rows(
        result_df,
        [(0, 2, 3, Decimal("1.50")), (1, 1, 2, Decimal(2)), (2, 1, 0, Decimal(0))],
    )


def test_migration_recovers_from_crash_and_is_idempotent(spark, folders, store):
    with dying_at_commit(1):
        migration.migrate(read_campaign(spark, folders["awkward"]), store)
    assert not reopen_store(store).versions

    migration.migrate(read_campaign(spark, folders["awkward"]), store)
    snapshot = {spec.name: to_multiset(store.read(spec.name)) for spec in TABLES}
    assert (
        dict(store.read(EVENTS.name).dtypes)["time_interval"]
        == "interval day to second"
    )
    assert (
        integrity.audit_constraints(read_campaign(spark, store.root))
        .filter("is_blocking AND violations > 0")
        .isEmpty()
    )
    assert [
        row.offer_rank for row in spark.table(views.PREVIEW_VIEW).collect()
    ] == list(range(1, 11))
    assert len(store.last_report("migration")["best_offers"]) == 10

    migration.migrate(read_campaign(spark, store.root), store)
    assert {
        spec.name: to_multiset(store.read(spec.name)) for spec in TABLES
    } == snapshot


def test_namespace_exposes_tables_and_views_to_other_sessions(spark, folders, store):
    metrics = dict(
        campaign_migration(
            spark, folders["small"], store.root, namespace="loyalty"
        ).collect()
    )
    other_session = spark.newSession()
    assert other_session.table("loyalty.events").count() == metrics["events"]
    for view in (views.SUMMARY_VIEW, views.LEADERBOARD_VIEW, views.INFLUENCE_VIEW):
        assert_same_rows(other_session.table(f"loyalty.{view}"), spark.table(view))


def test_primary_key_conflict_aborts_migration(spark, folders, store):
    customers_df = make_df(spark, [(1, 30, 100), (1, 31, 100)], CUSTOMERS.schema)
    with pytest.raises(IntegrityError, match="customers"):
        migration.migrate(
            {**read_campaign(spark, folders["small"]), CUSTOMERS.name: customers_df},
            store,
        )
    assert not reopen_store(store).versions


def test_referenced_row_blocks_entire_delete(spark, store):
    store.publish(
        CUSTOMERS.name,
        make_df(spark, [(1, 20, 0), (2, 30, 0), (3, None, 0)], CUSTOMERS.schema),
    )
    events_df = make_df(spark, [(1, 1, None, None, None)], EVENTS.schema)
    original_version = store.version(CUSTOMERS.name)

    assert (
        integrity.delete_if_unreferenced(
            store, CUSTOMERS, F.col("age") > 0, events_df
        ).deleted_rows
        == 0
    )
    assert store.version(CUSTOMERS.name) == original_version
    assert_same_rows(store.read("blocked_customers"), [(1,)])

    assert (
        integrity.delete_if_unreferenced(
            store, CUSTOMERS, F.col("age") > 25, events_df
        ).deleted_rows
        == 1
    )
    assert_same_rows(
        reopen_store(store).read(CUSTOMERS.name).select("customer_id"), [(1,), (3,)]
    )


def test_clustered_files_have_non_overlapping_ranges_and_bloom_filters(
    shuffling, folders, store
):
    staged = stage_clustered(store, EVENTS, read_events(shuffling, folders["large"]))
    files = [file.removeprefix("file://") for file in store.scan(staged).inputFiles()]
    metadata = open_duckdb(folders["empty"]).sql(f"FROM parquet_metadata({files})")
    event_type_stats = metadata.filter("path_in_schema = 'event_type'")
    ranges = sorted(
        event_type_stats.select("stats_min_value, stats_max_value").fetchall()
    )
    assert len(ranges) > 4 and all(
        prev[1] <= curr[0] for prev, curr in pairwise(ranges)
    )
    offsets = metadata.filter("path_in_schema = 'customer_id'").select(
        "bloom_filter_offset, dictionary_page_offset"
    )
    assert all(bloom or dictionary for bloom, dictionary in offsets.fetchall())


def count_journey_transitions(data_dir: str) -> Counter:
    events = open_duckdb(data_dir).sql(f"""
        SELECT DISTINCT customer_id, time_hours, event_id, if(event_type = '{VIEWED}', offer_id, NULL)
        FROM campaign_events
        WHERE customer_id IS NOT NULL AND time_hours IS NOT NULL
          AND (event_type = '{TRANSACTION}' OR event_type = '{VIEWED}' AND offer_id IS NOT NULL)
        ORDER BY ALL
        """)
    transitions = Counter()
    for _, history in groupby(events.fetchall(), key=lambda event: event[0]):
        journey = []
        for state in [
            *("converted" if event[3] is None else event[3] for event in history),
            "lost",
        ]:
            if isinstance(state, int):
                journey.append(state)
            elif journey:
                transitions.update(pairwise(["start", *journey, state]))
                journey = []
    return transitions


def compute_conversion_probability(
    transitions: Counter, removed_offer: int | None
) -> float:
    states = [
        "start",
        *{source for source, _ in transitions} - {"start", removed_offer},
    ]
    outgoing_counts = {
        state: sum(
            count for (source, _), count in transitions.items() if source == state
        )
        for state in states
    }
    targets = [*states, "converted"]
    transition_matrix = np.array(
        [
            [
                transitions[source, target] / outgoing_counts[source]
                for target in targets
            ]
            for source in states
        ]
    )
    return np.linalg.solve(
        np.eye(len(states)) - transition_matrix[:, :-1], transition_matrix[:, -1]
    )[0]


@pytest.mark.parametrize(
    ("data", "core_size"),
    [
        ("medium", 1_000),
        ("awkward", 1_000),
        ("awkward", 6),
        ("awkward", 0),
        ("empty", 1_000),
    ],
)
def test_removal_effects_match_solving_markov_chain_without_each_offer(
    shuffling, folders, data, core_size
):
    solver = partial(removal_effects, core_size=core_size)
    with mock.patch.object(attribution, "removal_effects", solver):
        actual = {
            row[0]: row[1:]
            for row in attribution.compute_removal_effects(
                read_events(shuffling, folders[data])
            ).collect()
        }
    transitions = count_journey_transitions(folders[data])
    assert set(actual) == {source for source, _ in transitions} - {"start"}
    for offer, values in actual.items():
        baseline_prob = compute_conversion_probability(transitions, None)
        removal_prob = compute_conversion_probability(transitions, offer)
        visits = sum(
            count for (source, _), count in transitions.items() if source == offer
        )
        assert values == pytest.approx(
            (visits, baseline_prob, removal_prob, 1 - removal_prob / baseline_prob),
            abs=1e-12,
        )


def test_removal_effect_is_null_without_conversions(spark):
    events_df = make_df(
        spark,
        [(1, 1, None, TRANSACTION, 0), (2, 1, 5, VIEWED, 0), (3, 1, 5, VIEWED, 1)],
        EVENTS.schema,
    )
    assert attribution.compute_removal_effects(events_df).collect() == [
        (5, 2, 0.0, 0.0, None)
    ]
