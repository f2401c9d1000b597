"""Test the jobs that write tables."""

from pyspark.sql.functions import expr

from quizcrate import ExportRules, load_snapshot
from quizcrate.jobs.cleaning import clean_snapshot
from quizcrate.jobs.publishing import (
    publish_delivery_list,
    publish_record_table,
    upsert_owner_profiles,
)
from quizcrate.sources.snapshot import SCHEMAS
from quizcrate.statements import build_statement
from tests.banks import Bank, small_rows
from tests.helpers import stat_files


def test_profiles_are_inserted_and_updated_but_never_deleted(
    spark, small_bank, tmp_path
):
    def upsert(bank, threshold):
        merged = upsert_owner_profiles(
            bank.snapshot, tmp_path / "profiles", ExportRules(threshold)
        )
        return sorted(merged.select("username", "email", "action").collect())

    rows = small_rows()
    rows["app_user"][0] = ("u1", "ada", None, None)
    rows["pool"] = [pool for pool in rows["pool"] if pool[1] != "u3"]
    updated_bank = Bank.of(spark, tmp_path / "newer", **rows)

    assert {action for *_, action in upsert(small_bank, 10)} == {"inserted"}
    assert upsert(updated_bank, 9) == [
        ("ada", None, "updated"),
        ("bo", None, "inserted"),
        ("cy", None, "unchanged"),
        ("ed", None, "unchanged"),
    ]
    assert [action for *_, action in upsert(updated_bank, 9)] == ["unchanged"] * 4


def test_refresh_overwrites_only_latest_month_partitions(dirty_bank, tmp_path):
    placements = dirty_bank.snapshot["challenge_item"]
    stale_df = placements.withColumn("createdAt", expr("TIMESTAMP_NTZ '2024-08-01'"))
    previous = dirty_bank.snapshot.with_members_where(
        expr("createdAt IS NULL OR createdAt <= '2024-01-15'")
    )
    publish_record_table(
        previous.with_tables(challenge_item=previous["challenge_item"].union(stale_df)),
        tmp_path,
    )
    assert (tmp_path / "records/month=2024-08").exists()
    retained_files = {
        name: stat
        for name, stat in stat_files(tmp_path / "records").items()
        if "month=2024" not in name
    }
    assert any("month=unknown" in name for name in retained_files)

    for _ in range(2):
        table = publish_record_table(
            dirty_bank.snapshot, tmp_path, from_month="2024-01"
        )
        month_expr = "coalesce(strftime(created_at, '%Y-%m'), 'unknown') AS month"
        dirty_bank.assert_matches(
            table, f"SELECT *, {month_expr} FROM ({build_statement('all_records')})"
        )
        assert retained_files.items() <= stat_files(tmp_path / "records").items()


def test_delivery_list_is_split_by_reachability(spark, small_bank, tmp_path):
    publish_delivery_list(small_bank.snapshot, tmp_path)
    for table, names in {
        "reachable_owners": {"ada"},
        "unreachable_owners": {"cy", "ed"},
    }.items():
        assert {
            row.username for row in spark.read.parquet(str(tmp_path / table)).collect()
        } == names


def test_cleaning_accounts_for_every_row_and_is_idempotent(spark, dirty_bank, tmp_path):
    outcomes = clean_snapshot(dirty_bank.snapshot, tmp_path / "once").collect()
    assert {row.outcome for row in outcomes} == {
        "repeated",
        "null_key",
        "conflict",
        "dangling",
        "clean",
    }
    cleaned = load_snapshot(spark, tmp_path / "once")
    for table in SCHEMAS:
        quarantine_df = spark.read.parquet(str(tmp_path / "once/quarantine" / table))
        rejected_df = quarantine_df.select(*cleaned[table].columns)
        dirty_bank.assert_matches(
            cleaned[table].union(rejected_df), f"SELECT * FROM {table}"
        )
    rerun_outcomes = clean_snapshot(cleaned, tmp_path / "twice").collect()
    assert sorted(rerun_outcomes) == sorted(
        row for row in outcomes if row.outcome == "clean"
    )
