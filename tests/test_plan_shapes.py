"""Test physical plan properties that affect scalability."""

import re
import threading

import pytest

from quizcrate.catalog import collect_queries
from quizcrate.plans import assets, contents, profiles, queries, records, steps
from tests.helpers import LARGE_SCALE_SETTINGS, plan_of, submit_checks, settings

PLANS = collect_queries(queries)
# These queries end in a global aggregate over a few partially aggregated rows, or a window over calendar months.
SINGLE_PARTITION_ALLOWLIST = {
    "snapshot_key_audit",
    "approx_hot_keys",
    "approx_monthly_reach",
}
# These queries contract each graph partition with NumPy before every iteration.
ARROW_ALLOWLIST = {"linked_accounts", "image_sharing_groups"}


@pytest.fixture(scope="module")
def plans(request, spark, small_bank):
    """Capture the DataFrames each query checkpoints or writes, followed by its final DataFrame."""
    captured = threading.local()
    df_class = type(spark.range(0))
    checkpoint = df_class.checkpoint
    write = df_class.write.fget

    def capture_plan(df):
        captured.plans.append(df)
        return df

    def run_query(name):
        captured.plans = []
        capture_plan(PLANS[name](spark, str(small_bank.folder)))
        return captured.plans

    with pytest.MonkeyPatch.context() as monkeypatch:
        monkeypatch.setattr(
            df_class, "checkpoint", lambda df: checkpoint(capture_plan(df))
        )
        monkeypatch.setattr(
            df_class, "write", property(lambda df: write(capture_plan(df)))
        )
        return submit_checks(request, run_query)


@pytest.mark.parametrize("case", [(name,) for name in PLANS], ids="".join)
def test_plans_avoid_python_udfs_cross_joins_and_single_partitions(plans, case):
    plan = "".join(map(plan_of, plans[case].result()))
    assert not re.search("EvalPython|CartesianProduct|BroadcastNestedLoopJoin", plan)
    assert ("MapInArrow" in plan) == (case[0] in ARROW_ALLOWLIST)
    assert "SinglePartition" not in plan or case[0] in SINGLE_PARTITION_ALLOWLIST


@pytest.mark.parametrize(
    "query", [steps.pool_item_counts, steps.challenge_count_pivot, steps.bucket_by_type]
)
def test_single_source_counts_scan_only_two_tables(spark, small_bank, query):
    assert (
        len(re.findall("ReadSchema", plan_of(query(spark, str(small_bank.folder)))))
        == 2
    )


def test_owner_items_samples_once_and_avoids_redundant_shuffles(
    spark, small_bank, monkeypatch
):
    df_class, sample_calls = type(spark.range(0)), []
    sample = df_class.sample
    monkeypatch.setattr(
        df_class,
        "sample",
        lambda *args, **kwargs: sample_calls.append(args) or sample(*args, **kwargs),
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        plan = plan_of(records.owner_items(small_bank.snapshot))
    assert len(sample_calls) == 1 and len(re.findall(r"Exchange\nInput", plan)) <= 16


def test_profiles_do_not_scan_titles_or_revisions(small_bank):
    plan = plan_of(profiles.owner_profiles(small_bank.snapshot))
    assert len(re.findall("ReadSchema", plan)) == 5
    assert not re.search("ReadSchema.*(title|itemRevisionId)", plan)


def test_cutoff_and_owner_id_filters_are_pushed_down(small_bank):
    plan = plan_of(profiles.recent_counts(small_bank.snapshot))
    assert len(re.findall(r"PushedFilters.*GreaterThan\(createdAt", plan)) == 2
    plan = plan_of(records.cohort_containers(small_bank.snapshot, "u1"))
    assert len(re.findall(r"PushedFilters.*EqualTo\((id|ownerId),u1\)", plan)) == 3


@pytest.mark.parametrize(
    "report", [assets.owner_asset_refs, contents.bundle_size_forecast]
)
def test_bundle_reports_do_not_shuffle_documents_or_images(spark, small_bank, report):
    with settings(spark, LARGE_SCALE_SETTINGS):
        plan = plan_of(report(small_bank.snapshot, small_bank.assets))
    exchanges = re.findall(r"Exchange\nInput.*", plan)
    assert exchanges and not any(
        re.search(r"\b(item_doc|itemDoc|body_json|text|content)#", columns)
        for columns in exchanges
    )
