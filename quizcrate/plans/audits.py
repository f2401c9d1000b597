"""Data quality audits for a snapshot, and the rows that the export will drop or duplicate as a result."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr

from quizcrate.functions.bundle_json import is_json
from quizcrate.functions.scalars import is_after
from quizcrate.operators.joins import skew_join, union_all
from quizcrate.plans.delivery import validate_owners
from quizcrate.plans.entries import (
    CONTAINER_KEY,
    containers,
    entries,
    members,
    owner_ids,
    owners,
)
from quizcrate.plans.profiles import filter_above_threshold
from quizcrate.plans.records import (
    MEMBER_KEY,
    key_by_member,
    join_by_member,
    join_records,
    revisions,
)
from quizcrate.rules import DEFAULT_RULES, ExportRules
from quizcrate.runtime import create_literal_table
from quizcrate.sources.snapshot import COLUMNS, FOREIGN_KEYS, Snapshot

_DOCUMENT_COLUMNS = ("itemDoc", "explanationDoc")


def _sum_by_group(df: DataFrame, by: list[str], **sum_exprs: str) -> DataFrame:
    """Sum each named SQL expression per group, returning 0 instead of null."""
    return df.groupBy(*by).agg(
        *[expr(f"zeroifnull(sum({sql})) AS {name}") for name, sql in sum_exprs.items()]
    )


def column_statistics(snapshot: Snapshot) -> DataFrame:
    """Return row, null and exact distinct counts for every column that the export reads."""
    table_columns = [
        (table, column) for table, columns in COLUMNS.items() for column in columns
    ]

    def unpivot_table(table: str) -> DataFrame:
        stack_args = ", ".join(
            f"'{column}', string({_comparison_expr(column)})"
            for column in COLUMNS[table]
        )
        stack_expr = (
            f"stack({len(COLUMNS[table])}, {stack_args}) AS (column_name, value)"
        )
        return snapshot[table].selectExpr(f"'{table}' AS table_name", stack_expr)

    value_counts = (
        union_all(map(unpivot_table, COLUMNS))
        .groupBy("table_name", "column_name", "value")
        .count()
    )
    return _sum_by_group(
        _with_placeholder_rows(value_counts, table_columns),
        ["table_name", "column_name"],
        n_rows="count",
        n_null="if(value IS NULL, count, 0)",
        n_distinct="int(value IS NOT NULL)",
    )


def _comparison_expr(column: str) -> str:
    """Return SQL for comparing a column's values. Documents use their SHA-256, which is much cheaper to shuffle."""
    return f"sha2({column}, 256)" if column in _DOCUMENT_COLUMNS else column


def _with_placeholder_rows(df: DataFrame, columns: list[tuple[str, str]]) -> DataFrame:
    """Add a row of nulls per table and column, so that empty tables still appear in a report."""
    placeholders = create_literal_table(
        df.sparkSession, columns, "table_name string, column_name string"
    )
    return df.unionByName(placeholders, allowMissingColumns=True)


def snapshot_key_audit(snapshot: Snapshot) -> DataFrame:
    """Count null, duplicate and conflicting keys per table. A table without ``id`` is keyed by its foreign keys."""

    def audit_table(table: str) -> DataFrame:
        key_columns = ["id"] if "id" in COLUMNS[table] else list(FOREIGN_KEYS[table])
        key_counts = (
            snapshot[table]
            .selectExpr(
                *[
                    f"{_comparison_expr(column)} AS {column}"
                    for column in COLUMNS[table]
                ]
            )
            .groupBy(*COLUMNS[table])
            .count()
            .groupBy(*key_columns)
            .agg(expr("sum(count) AS copies"), expr("count(*) AS variants"))
        )
        key_not_null = " AND ".join(f"{column} IS NOT NULL" for column in key_columns)
        return _sum_by_group(
            key_counts,
            [],
            n_rows="copies",
            n_null_key=f"if({key_not_null}, 0, copies)",
            n_repeated_rows="copies - variants",
            n_repeated_keys=f"int({key_not_null} AND copies > 1)",
            n_conflicting_keys=f"int({key_not_null} AND variants > 1)",
        ).selectExpr(f"'{table}' AS table_name", "*")

    return union_all(map(audit_table, COLUMNS))


def dangling_key_audit(snapshot: Snapshot) -> DataFrame:
    """For each foreign key, count the rows that match zero, one or multiple parent rows.

    All foreign keys are unioned and pre-aggregated, so there is a single join, with one row per distinct value.
    """
    references = [
        (table, column, parent)
        for table, keys in FOREIGN_KEYS.items()
        for column, parent in keys.items()
    ]
    child_keys = union_all(
        snapshot[table].selectExpr(
            f"'{table}' AS table_name",
            f"'{column}' AS column_name",
            f"'{parent}' AS parent",
            f"{column} AS id",
        )
        for table, column, parent in references
    )
    parent_keys = union_all(
        snapshot[parent].selectExpr(f"'{parent}' AS parent", "id")
        for parent in sorted({ref[2] for ref in references})
    )
    match_counts = (
        child_keys.groupBy(*child_keys.columns)
        .count()
        .join(
            parent_keys.groupBy("parent", "id").agg(count("*").alias("parents")),
            ["parent", "id"],
            "left",
        )
        .selectExpr("*", "id IS NOT NULL AND parents IS NULL AS dangles")
    )
    return _sum_by_group(
        _with_placeholder_rows(match_counts, [ref[:2] for ref in references]),
        ["table_name", "column_name"],
        n_rows="count",
        n_null="if(id IS NULL, count, 0)",
        n_dangling="if(dangles, count, 0)",
        n_single="if(parents = 1, count, 0)",
        n_multiplied="if(parents > 1, count, 0)",
        n_dangling_keys="int(dangles)",
    )


def document_shape_audit(snapshot: Snapshot) -> DataFrame:
    """Count questions and explanations by format. Only valid JSON can be rendered as more than plain text.

    ``shape`` is ``null``; ``empty``, including whitespace-only text; ``json`` for exactly one object or array;
    ``broken_json`` for text that only starts like one, such as a truncated document; or ``plain_text``.
    """
    shape_expr = r"""CASE WHEN text IS NULL THEN 'null'
                     WHEN NOT text RLIKE r'\S' THEN 'empty'
                     WHEN NOT text RLIKE r'^\s*[\[{]' THEN 'plain_text'
                     WHEN is_json THEN 'json'
                     ELSE 'broken_json' END"""
    return (
        snapshot["item_revision"]
        .unpivot([], list(_DOCUMENT_COLUMNS), "field", "text")
        .withColumn("is_json", is_json("text"))
        .groupBy("field", expr(f"{shape_expr} AS shape"))
        .agg(
            count("*").alias("n_rows"),
            expr("zeroifnull(sum(octet_length(text))) AS n_bytes"),
        )
    )


def count_record_gap(
    snapshot: Snapshot, rules: ExportRules = DEFAULT_RULES
) -> DataFrame:
    """Reconcile each qualified owner's item count with their record count.

    Entries without a revision are counted but not exported, entries with multiple revisions are exported once
    per revision, and a duplicate account row duplicates all of the owner's records.
    """
    match_counts = (
        key_by_member(revisions(snapshot))
        .groupBy(*MEMBER_KEY)
        .agg(count("*").alias("matches"))
    )
    discrepancies = _sum_by_group(
        join_by_member(
            snapshot, entries(snapshot, containers(snapshot)), match_counts, "left"
        ),
        ["user_id"],
        all_items="1",
        no_draft="int(matches IS NULL AND source = 'pool')",
        no_revision="int(matches IS NULL AND source = 'challenge')",
        extra="matches - 1",
    )
    return (
        filter_above_threshold(discrepancies, rules)
        .join(owners(snapshot).select("user_id", "user_rows"), "user_id")
        .selectExpr(
            "*", "(all_items - no_draft - no_revision + extra) * user_rows AS n_records"
        )
    )


def unexported_revisions(
    snapshot: Snapshot, rules: ExportRules = DEFAULT_RULES
) -> DataFrame:
    """Return revisions excluded from every archive, with the reason from the furthest export stage each reached."""
    owner_status = (
        owner_ids(snapshot)
        .join(validate_owners(snapshot, rules), "user_id", "left")
        .selectExpr("user_id", "true AS known", "status")
    )
    containers_with_status = skew_join(
        containers(snapshot), owner_status, "user_id", "left"
    )
    revision_status = (
        join_records(snapshot, containers_with_status, revisions(snapshot))
        .select("item_id", "user_id", "known", "status")
        .distinct()
        .groupBy("item_id")
        .agg(
            expr("count(known) AS n_owners"), expr("bool_or(status = 'ok') AS exported")
        )
    )
    # ``exported`` is null if the revision has no qualified owner; ``n_owners`` is null if it has no container.
    reason_expr = """CASE WHEN exported IS NOT NULL THEN 'unusable_username'
                     WHEN n_owners > 0 THEN 'below_threshold'
                     WHEN n_owners = 0 THEN 'unknown_owner'
                     ELSE 'unattached' END"""
    return (
        revisions(snapshot)
        .select("item_id")
        .dropna()
        .distinct()
        .join(revision_status, "item_id", "left")
        .filter("exported IS NOT TRUE")
        .selectExpr(
            "item_id AS revision_id",
            f"{reason_expr} AS reason",
            "zeroifnull(n_owners) AS n_owners",
        )
    )


def orphaned_containers(
    snapshot: Snapshot, rules: ExportRules = DEFAULT_RULES
) -> DataFrame:
    """Count the pools and challenges whose ``ownerId`` is null or unknown, along with their entries."""
    orphans = skew_join(
        containers(snapshot), owner_ids(snapshot), "user_id", "left_anti"
    )
    member_stats = (
        members(snapshot)
        .groupBy(*CONTAINER_KEY)
        .agg(
            count("*").alias("n_entries"),
            count_if(is_after("created_at", rules.recent_after)).alias("n_recent"),
            F.max("created_at").alias("last_created"),
        )
    )
    return (
        skew_join(orphans, member_stats, CONTAINER_KEY, "left")
        .groupBy("source", col("user_id").alias("owner_id"))
        .agg(
            expr("count(*) AS n_containers"),
            expr("zeroifnull(sum(n_entries)) AS n_entries"),
            expr("zeroifnull(sum(n_recent)) AS n_recent"),
            expr("max(last_created) AS last_created"),
        )
    )
