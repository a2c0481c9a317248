"""Tests for the JDBC jobs, using an embedded database."""

from __future__ import annotations

import pytest
from tallydock.freight.tables import CARRIERS, ORDERS, SHIPMENTS, TABLES
from tallydock.sources import jdbc


@pytest.fixture
def database(spark):
    with jdbc.database_or_stand_in(spark) as embedded_db:
        yield embedded_db


def test_database_repr_hides_credentials():
    # Dummy password, used only in this test.
    database = jdbc.Database(
        "jdbc:postgresql://db.example/freight?password=swordfish",
        {"password": "swordfish"},
    )
    assert "swordfish" not in repr(database)
