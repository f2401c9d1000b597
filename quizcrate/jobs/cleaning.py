"""Clean a snapshot by enforcing unique ids and referential integrity."""

from functools import partial
from graphlib import TopologicalSorter

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, isnotnull, isnull, lit, struct, when

from quizcrate.operators.files import spread
from quizcrate.operators.joins import skew_join, union_all
from quizcrate.runtime import (
    Materializer,
    run_concurrently,
    scratch_tables,
    staged_job_settings,
)
from quizcrate.sinks.runs import Run
from quizcrate.sources.snapshot import COLUMNS, FOREIGN_KEYS, Snapshot, table_folder
from quizcrate.storage import Location

# A published revision is not a draft of any item, so this foreign key may be null.
_NULLABLE_KEYS = {"draftItemId"}
_COPIES_PER_CHUNK = 10_000


def clean_snapshot(snapshot: Snapshot, output: Location) -> DataFrame:
    """Write clean rows in the layout that ``load_snapshot`` reads, and rejected rows to ``quarantine/``.

    Each row is assigned the first matching outcome:

    * ``repeated``: it is an exact duplicate of a row, other than the first copy.
    * ``null_key``: its id or a required foreign key is null.
    * ``conflict``: another row with the same id sorts higher.
    * ``dangling``: a foreign key does not reference a clean row, so rejections cascade.
    * ``clean``.

    The quarantine holds every rejected row with its ``outcome``. Returns ``(table_name, outcome, n_rows)``, counted
    from the written output.
    """
    spark, run = snapshot.spark, Run.begin(output)
    sorter = TopologicalSorter(
        {table: keys.values() for table, keys in FOREIGN_KEYS.items()}
    )
    sorter.prepare()
    classified: dict[str, DataFrame] = {}
    with staged_job_settings(spark), scratch_tables(spark) as checkpoint:

        def classify(table: str) -> None:
            classified[table] = checkpoint(
                _with_outcome(table, snapshot[table], classified, checkpoint)
            )

        while ready_tables := sorter.get_ready():
            run_concurrently(
                spark, *[partial(classify, table) for table in ready_tables]
            )
            sorter.done(*ready_tables)
        write_tasks = [
            partial(write, run, table, df)
            for table, df in classified.items()
            for write in (_write_clean, _write_quarantine)
        ]
        written = union_all(run_concurrently(spark, *write_tasks))
    return written.groupBy("table_name", "outcome").agg(count("*").alias("n_rows"))


def _with_outcome(
    table: str,
    df: DataFrame,
    classified: dict[str, DataFrame],
    checkpoint: Materializer,
) -> DataFrame:
    """Return the table's distinct rows with their number of ``copies`` and the first copy's ``outcome``.

    Duplicate ids and dangling keys are computed from the key columns alone and materialized. Spark then knows these
    sets are small, so it flags rows during the table scan and shuffles only those that need a full-row comparison.
    """
    columns = df.columns
    foreign_keys = FOREIGN_KEYS[table]
    has_id = "id" in COLUMNS[table]
    keys = ["id", *foreign_keys] if has_id else list(foreign_keys)
    required_keys = [column for column in keys if column not in _NULLABLE_KEYS]
    has_null_key = expr(" OR ".join(f"{column} IS NULL" for column in required_keys))
    outcome = when(has_null_key, "null_key")

    if has_id:
        duplicate_ids = checkpoint(
            df.groupBy("id").count().filter("count > 1").select("id")
        )
        flagged = skew_join(
            df, duplicate_ids.withColumn("_repeated", lit(True)), "id", "left"
        )
        has_unique_id = isnotnull("id") & isnull("_repeated")
        candidates = checkpoint(
            flagged.filter(~has_unique_id)
            .groupBy(*columns)
            .agg(count("*").alias("copies"))
        )
        max_per_id = (
            candidates.filter(~has_null_key)
            .groupBy("id")
            .agg(F.max(struct(*columns)).alias("_winner"))
        )
        is_conflict = (col("_winner") != struct(*columns)).alias("_beaten")
        deduped = skew_join(candidates, max_per_id.hint("merge"), "id", "left").select(
            *columns, "copies", is_conflict
        )
        deduped = deduped.union(
            flagged.filter(has_unique_id).select(*columns, lit(1), lit(False))
        )
        outcome = outcome.when(col("_beaten"), "conflict")
    else:
        deduped = df.groupBy(*columns).agg(count("*").alias("copies"))

    for column, parent in foreign_keys.items():
        flag_col = f"_dangling_{column}"
        clean_ids = (
            classified[parent].filter("outcome = 'clean'").selectExpr(f"id AS {column}")
        )
        # An anti-join would be pushed below the deduplication and shuffle a key for every row.
        referenced_keys = (
            df.select(column)
            .dropna()
            .distinct()
            .join(clean_ids.withColumn("_found", lit(True)), column, "left")
        )
        dangling_keys = checkpoint(
            referenced_keys.filter("_found IS NULL").select(column)
        )
        deduped = skew_join(
            deduped, dangling_keys.withColumn(flag_col, lit(True)), column, "left"
        )
        outcome = outcome.when(col(flag_col), "dangling")
    return deduped.select(
        *columns, "copies", outcome.otherwise("clean").alias("outcome")
    )


def _write_clean(run: Run, table: str, classified: DataFrame) -> DataFrame:
    written = run.publish(
        table_folder(table),
        classified.filter("outcome = 'clean'").drop("copies", "outcome"),
    )
    return written.selectExpr(f"'{table}' AS table_name", "'clean' AS outcome")


def _write_quarantine(run: Run, table: str, classified: DataFrame) -> DataFrame:
    """Write rejected rows, expanding duplicates in chunks to spread a heavily duplicated row across tasks."""
    columns = classified.drop("copies", "outcome").columns
    rejected = (
        classified.select(
            *columns,
            expr("stack(2, outcome, 1L, 'repeated', copies - 1) AS (outcome, _copies)"),
        )
        .filter("outcome != 'clean' AND _copies > 0")
        .withColumn(
            "_left", expr(f"explode(sequence(_copies, 1, -{_COPIES_PER_CHUNK}))")
        )
    )
    chunks = spread(rejected, columns[0], "_left")
    expanded = chunks.withColumn(
        "_copy", expr(f"explode(sequence(1, least(_left, {_COPIES_PER_CHUNK})))")
    )
    written = run.publish(f"quarantine/{table}", expanded.select(*columns, "outcome"))
    return written.selectExpr(f"'{table}' AS table_name", "outcome")
