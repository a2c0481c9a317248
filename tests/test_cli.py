from __future__ import annotations

import csv
from pathlib import Path

import pytest

from tallydock.cli import main
from tallydock.freight.tables import EXPORT_COLUMNS
from tallydock.plans.registry import discover_jobs
from tallydock.streaming import campaign
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    make_export_row,
    reopen_store,
)


def write_csv_dir(directory: Path, *rows: dict) -> str:
    directory.mkdir()
    with (directory / "export.csv").open("w", newline="", encoding="utf-8") as file:
        writer = csv.DictWriter(file, EXPORT_COLUMNS, extrasaction="ignore")
        writer.writeheader()
        writer.writerows(rows)
    return str(directory)


def test_warehouse_load_upsert_validate_and_report(spark, store, tmp_path):
    initial_dir = write_csv_dir(
        tmp_path / "first", make_export_row(1, email=None, category="hand TOOLS")
    )
    assert (
        main(
            [
                "load",
                initial_dir,
                store.root,
                "--fill",
                "email=unknown",
                "--title-case",
                "category",
            ]
        )
        == 0
    )
    assert spark.table("logistics.customers").first().email == "unknown"
    assert spark.table("logistics.products").first().category == "Hand Tools"

    delayed_row = make_export_row(
        2, delivery_status="Delayed", actual_delivery_date=None
    )
    assert (
        main(
            [
                "load",
                write_csv_dir(tmp_path / "second", delayed_row),
                store.root,
                "--mode",
                "upsert",
            ]
        )
        == 0
    )
    assert spark.table("logistics.orders").count() == 2
    assert main(["validate", store.root, str(tmp_path / "gate")]) == 0
    assert main(["load", write_csv_dir(tmp_path / "nothing"), store.root]) == 1

    output_path = str(tmp_path / "overdue")
    assert (
        main(
            [
                "run",
                "overdue_shipments",
                store.root,
                "--report-day",
                "2025-03-08",
                "--output",
                output_path,
            ]
        )
        == 0
    )
    assert_same_rows(
        spark.read.parquet(output_path).select("shipment_id", "days_overdue"), [(2, 3)]
    )


def test_failed_checks_return_nonzero_exit_code(folders, store, tmp_path):
    assert main(["validate", folders["awkward"], str(tmp_path / "gate")]) == 1
    invalid_dir = write_csv_dir(
        tmp_path / "bad", make_export_row(1), make_export_row(2, quantity="two")
    )
    assert main(["load", invalid_dir, store.root, "--mode", "per-file"]) == 1
    assert main(["load", invalid_dir, store.root, "--strict"]) == 1
    assert "orders" not in reopen_store(store)


def test_stream_processes_landing_directory(spark, folders, store, tmp_path):
    landing_dir = str(tmp_path / "landing")
    spark.read.parquet(f"{folders['small']}/campaign_events.parquet").write.parquet(
        landing_dir
    )
    assert (
        main(
            [
                "stream",
                "offer-summary",
                landing_dir,
                store.root,
                "--campaign",
                folders["small"],
            ]
        )
        == 0
    )
    assert_matches_sql(
        reopen_store(store).read(campaign.OFFER_SUMMARY),
        "stream_offer_summary",
        folders["small"],
    )


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        main(["run", "--help"])
    assert set(discover_jobs()) <= set(capsys.readouterr().out.split())
