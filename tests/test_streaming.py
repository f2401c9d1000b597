"""Test that each stream matches the batch result despite late rows, a restart, and a replayed micro-batch."""

import random
from collections import Counter, defaultdict
from datetime import timedelta

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import spark_partition_id

from quizcrate.runtime import shared_folder
from quizcrate.statements import build_statement
from quizcrate.streaming import placements
from quizcrate.streaming.assets import AssetArrivalStream
from quizcrate.streaming.base import FileStreamSources
from quizcrate.streaming.owners import (
    EditingSessionStream,
    OwnerProfileStream,
    QualifiedOwnerStream,
)
from quizcrate.streaming.placements import (
    ChallengeRecordStream,
    DailyPlacementStream,
    PlacementIntakeStream,
)
from tests.banks import as_multiset
from tests.helpers import LARGE_SCALE_SETTINGS, settings

MEMBERS = ("item", "challenge_item")


@pytest.fixture
def replay(spark, dirty_bank, tmp_path):
    """Provide a runner that streams tables in three shuffled micro-batches and returns the restarted job.

    The second batch's commit is removed to simulate a crash between writing output and committing.
    """

    def run_stream(job_class, *tables, redeliver_first=False):
        def write_batch(batch_index, file_stem):
            for table in tables:
                rows = dirty_bank.table(table)
                shuffled_indices = random.Random(0).sample(range(len(rows)), len(rows))
                (tmp_path / "feeds" / table).mkdir(parents=True, exist_ok=True)
                pq.write_table(
                    rows.take(shuffled_indices[batch_index::3]),
                    tmp_path / "feeds" / table / f"{file_stem}.parquet",
                )

        def process_available_batches():
            job = job_class(
                dirty_bank.snapshot,
                FileStreamSources(tmp_path / "feeds", files_per_batch=1),
                tmp_path / "out",
            )
            job.catch_up()
            return job

        write_batch(0, "first")
        write_batch(1, "second")
        process_available_batches()
        for commit_file in ("1", ".1.crc"):
            (tmp_path / "out/checkpoint/commits" / commit_file).rename(
                tmp_path / f"uncommitted{commit_file}"
            )
        write_batch(2, "third")
        if redeliver_first:
            write_batch(0, "first again")
        with settings(spark, LARGE_SCALE_SETTINGS):
            return process_available_batches()

    return run_stream


def known_owner_entries(bank):
    return bank.rows(
        f"{build_statement('entries')} SEMI JOIN app_user ON id = user_id ORDER BY created_at NULLS LAST"
    )


def test_owner_profiles(replay, dirty_bank):
    dirty_bank.assert_matches(
        replay(OwnerProfileStream, *MEMBERS).result(), build_statement("owner_profiles")
    )


def test_qualified_owners_are_queued_once(replay, dirty_bank):
    timestamps_by_owner = defaultdict(list)
    for entry in known_owner_entries(dirty_bank):
        timestamps_by_owner[entry["user_id"]].append(entry["created_at"])
    expected = {
        owner_id: timestamps[10]
        for owner_id, timestamps in timestamps_by_owner.items()
        if len(timestamps) > 10
    }

    job = replay(QualifiedOwnerStream, *MEMBERS)

    assert as_multiset(job.result().collect()) == as_multiset(expected.items())
    queued_rows = job.queue.read().collect()
    assert Counter(row.user_id for row in queued_rows) == dict.fromkeys(expected, 1)
    assert {row.batch for row in queued_rows} == {0, 1, 2}


def test_late_rows_extend_and_merge_sessions(replay, dirty_bank):
    sessions, latest_sessions = [], {}
    for owner_id, event_time in [
        (entry["user_id"], entry["created_at"])
        for entry in known_owner_entries(dirty_bank)
    ]:
        if event_time is None:
            continue
        if owner_id not in latest_sessions or event_time - latest_sessions[owner_id][
            "end"
        ] > timedelta(minutes=30):
            sessions.append(
                {
                    "owner": owner_id,
                    "start": event_time,
                    "end": event_time,
                    "entries": 0,
                }
            )
            latest_sessions[owner_id] = sessions[-1]
        latest_sessions[owner_id].update(
            end=event_time, entries=latest_sessions[owner_id]["entries"] + 1
        )
    assert as_multiset(
        replay(EditingSessionStream, *MEMBERS).result().collect()
    ) == as_multiset(sessions)


def test_challenge_records(replay, dirty_bank):
    expected_sql = f"SELECT * EXCLUDE (source) FROM ({build_statement('all_records')}) WHERE source = 'challenge'"
    dirty_bank.assert_matches(
        replay(ChallengeRecordStream, "challenge_item").result(), expected_sql
    )


def test_intake_deduplicates_and_quarantines_invalid_rows(replay, dirty_bank):
    challenge_ids, revision_ids = (
        dirty_bank.table(table)["id"].to_pylist()
        for table in ("challenge", "item_revision")
    )

    def get_expected_status(challenge_id, revision_id, created_at):
        failure_conditions = {
            "null_key": None in (challenge_id, revision_id),
            "unknown_challenge": challenge_id not in challenge_ids,
            "unknown_revision": revision_id not in revision_ids,
            "null_time": created_at is None,
        }
        return next(
            (reason for reason, failed in failure_conditions.items() if failed),
            "accepted",
        )

    expected = [
        (*row, get_expected_status(*row))
        for row in as_multiset(dirty_bank.rows("FROM challenge_item"))
    ]
    job = replay(PlacementIntakeStream, "challenge_item", redeliver_first=True)
    assert as_multiset(job.result().collect()) == as_multiset(expected)
    assert {row.status for row in job.accepted.read().collect()} == {"accepted"}
    assert (
        len({row.status for row in job.quarantine.read().collect()} - {"accepted"}) == 4
    )


def test_key_that_becomes_skewed_after_startup_is_split_across_partitions(
    spark, small_bank, tmp_path, monkeypatch
):
    original_enrich = placements.enrich
    partition_sizes = []
    initial_paths = set(shared_folder(spark).children())

    def enrich_spy(*args):
        joined_df = original_enrich(*args)
        partition_sizes.extend(
            count
            for _, count in joined_df.groupBy(spark_partition_id()).count().collect()
        )
        return joined_df

    monkeypatch.setattr(placements, "enrich", enrich_spy)
    (tmp_path / "feeds/challenge_item").mkdir(parents=True)
    spark.range(6_000, numPartitions=1).selectExpr(
        "'c' || id AS challengeId",
        "if(id % 3 = 0, 'r1', 'r' || id) AS itemRevisionId",
        "TIMESTAMP_NTZ '2024-01-01' + make_dt_interval(0, 0, int(id)) AS createdAt",
    ).write.parquet(str(tmp_path / "delivery"))
    job = PlacementIntakeStream(
        small_bank.snapshot, FileStreamSources(tmp_path / "feeds"), tmp_path / "out"
    )
    conf_overrides = {
        "spark.sql.shuffle.partitions": "12",
        "spark.quizcrate.join.rowsPerLane": "50",
    }
    with settings(spark, LARGE_SCALE_SETTINGS | conf_overrides), job.running(
        processingTime="0 seconds"
    ) as query:
        query.processAllAvailable()
        (tmp_path / "delivery").rename(tmp_path / "feeds/challenge_item/delivery")
        query.processAllAvailable()
    assert (
        sum(partition_sizes) == job.result().count() == 6_000
        and max(partition_sizes) < 1_000
    )
    assert set(shared_folder(spark).children()) == initial_paths


def test_daily_placements(replay, dirty_bank):
    expected_sql = f"""
        SELECT created_at::DATE AS day, kind, count(*) AS n_placements, count(DISTINCT user_id) AS n_owners
        FROM ({build_statement("entries")}) WHERE source = 'challenge' AND created_at IS NOT NULL GROUP BY ALL
    """
    dirty_bank.assert_matches(
        replay(DailyPlacementStream, "challenge_item").result(), expected_sql
    )


def test_duplicate_asset_arrivals_are_counted_once(replay, dirty_bank):
    expected_sql = f"""
        SELECT user_id, count(asset_name) AS n_linked, count(n_bytes) AS n_arrived, n_linked - n_arrived AS n_pending,
               coalesce(sum(n_bytes), 0)::BIGINT AS arrived_bytes, n_pending = 0 AS ready
        FROM ({build_statement("owner_profiles")}) LEFT JOIN ({build_statement("owner_asset_refs")}) USING (user_id)
        GROUP BY user_id
    """
    dirty_bank.assert_matches(
        replay(AssetArrivalStream, "asset", redeliver_first=True).result(), expected_sql
    )


def test_challenge_records_use_binary_join_keys_and_zstd_compression(
    small_bank, tmp_path, monkeypatch
):
    join_key_types = set()
    original_enrich = placements.enrich

    def enrich_spy(df, lookups):
        join_key_types.update(dtype for column, dtype in df.dtypes if column in lookups)
        return original_enrich(df, lookups)

    monkeypatch.setattr(placements, "enrich", enrich_spy)
    (tmp_path / "feeds/challenge_item").mkdir(parents=True)
    pq.write_table(
        small_bank.table("challenge_item"),
        tmp_path / "feeds/challenge_item/all.parquet",
    )
    records_df = ChallengeRecordStream(
        small_bank.snapshot, FileStreamSources(tmp_path / "feeds"), tmp_path / "out"
    ).catch_up()
    assert not records_df.isEmpty() and join_key_types == {"binary"}
    assert all(file.endswith(".zstd.parquet") for file in records_df.inputFiles())
