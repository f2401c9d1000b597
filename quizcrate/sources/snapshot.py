"""Read the question bank's tables from Parquet.

Snapshots enforce no constraints: any column may be null, rows and ids may be duplicated, and foreign keys may
reference missing rows. No cleaning is applied on read.
"""

from collections.abc import Callable, Iterator, Mapping
from functools import partial
from urllib.parse import unquote

import pyarrow.parquet as pq
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession

from quizcrate.runtime import run_concurrently
from quizcrate.storage import Folder, Location

# Tables and columns required by the export.
SCHEMAS = {
    "app_user": "id string, username string, email string, googleEmail string",
    "pool": "id string, ownerId string, title string",
    "item": "id string, poolId string, createdAt timestamp_ntz",
    "challenge": "id string, ownerId string, title string, renderType string",
    "challenge_item": "challengeId string, itemRevisionId string, createdAt timestamp_ntz",
    "item_revision": "id string, draftItemId string, title string, itemDoc string, explanationDoc string",
    "item_tag": "id string, normalizedName string, poolId string",
    "item_tag_mapping": "itemRevisionId string, itemTagId string",
}
COLUMNS = {
    table: [field.split()[0] for field in schema.split(",")]
    for table, schema in SCHEMAS.items()
}

# Tables whose rows are created individually and have a creation timestamp.
MEMBER_TABLES = ("item", "challenge_item")

# Other tables in a database export. They are loaded when present, but no job requires them.
OPTIONAL_TABLES = (
    "challenge_attempt",
    "challenge_item_attempt",
    "challenge_list",
    "item_attempt",
    "live_challenge",
    "live_session",
)

# Each table's foreign key columns, mapped to the table whose id they reference.
FOREIGN_KEYS = {
    "app_user": {},
    "pool": {"ownerId": "app_user"},
    "item": {"poolId": "pool"},
    "challenge": {"ownerId": "app_user"},
    "challenge_item": {"challengeId": "challenge", "itemRevisionId": "item_revision"},
    "item_revision": {"draftItemId": "item"},
    "item_tag": {"poolId": "pool"},
    "item_tag_mapping": {"itemRevisionId": "item_revision", "itemTagId": "item_tag"},
}

LazyTable = DataFrame | Callable[[], DataFrame]


class SnapshotError(ValueError):
    """Raised when a required table or column is missing."""


def require_columns(
    table: str, actual_columns: list[str], required_columns: list[str]
) -> None:
    available = {column.lower() for column in actual_columns}
    missing = [column for column in required_columns if column.lower() not in available]
    if missing:
        raise SnapshotError(
            f"Table {table} lacks the required column(s) {', '.join(missing)}"
        )


class Snapshot(Mapping[str, DataFrame]):
    """A mapping of table names to DataFrames. Tables given as callables are loaded on first access."""

    def __init__(self, spark: SparkSession, tables: Mapping[str, LazyTable]) -> None:
        self.spark = spark
        self._tables = dict(tables)

    def __getitem__(self, name: str) -> DataFrame:
        if not isinstance(self._tables[name], DataFrame):
            self._tables[name] = self._tables[name]()
        return self._tables[name]

    def __iter__(self) -> Iterator[str]:
        return iter(self._tables)

    def __len__(self) -> int:
        return len(self._tables)

    def with_tables(self, **tables: LazyTable) -> "Snapshot":
        """Return a copy in which the given tables replace those of the same name."""
        return Snapshot(self.spark, self._tables | tables)

    def with_members_where(self, condition: Column) -> "Snapshot":
        """Return a copy with items and placements filtered by ``condition``, e.g. a predicate on ``createdAt``."""
        return self.with_tables(
            **{name: self[name].filter(condition) for name in MEMBER_TABLES}
        )

    def check(self) -> None:
        """Raise ``SnapshotError`` if a table or column required by the export is missing."""
        for table, columns in COLUMNS.items():
            if table not in self._tables:
                raise SnapshotError(f"The snapshot lacks the required table {table}")
            require_columns(table, self[table].columns, columns)

    def create_views(self) -> None:
        """Register each table as a temporary view of the same name, replacing any existing view."""
        for name, df in self.items():
            df.createOrReplaceTempView(name)


def table_folder(table: str) -> str:
    """Return a table's relative path in a database export. ``app_user`` is named ``user`` in the database."""
    return f"public.{'user' if table == 'app_user' else table}/1"


def load_snapshot(spark: SparkSession, root: Location) -> Snapshot:
    """Load and validate a database export (``public.<table>/1/*.parquet``) and register its tables as views.

    Column types are inferred from the files and extra columns are kept. Non-Parquet files are ignored.
    """
    names = [*SCHEMAS, *OPTIONAL_TABLES]
    dfs = run_concurrently(
        spark, *[partial(read_exported_table, spark, root, name) for name in names]
    )
    snapshot = Snapshot(
        spark, {name: df for name, df in zip(names, dfs) if df is not None}
    )
    snapshot.check()
    snapshot.create_views()
    for stale_view in set(OPTIONAL_TABLES).difference(snapshot):
        spark.catalog.dropTempView(stale_view)
    return snapshot


def read_exported_table(
    spark: SparkSession, root: Location, table: str
) -> DataFrame | None:
    """Read a table's ``*.parquet`` files from a database export, or return None if there are none."""
    folder = Folder(root) / table_folder(table)
    if not any(name.endswith(".parquet") for name, _ in folder.children()):
        return None
    return spark.read.parquet(folder.uri, pathGlobFilter="*.parquet")


def read_tables(spark: SparkSession, data_dir: Location) -> Snapshot:
    """Read a snapshot from ``<table>.parquet`` files or folders, using the column types in ``SCHEMAS``.

    Each table is loaded and validated lazily, when a plan first uses it.
    """
    load_table = partial(read_table, spark, data_dir)
    return Snapshot(
        spark,
        {
            table: partial(load_table, table, schema)
            for table, schema in SCHEMAS.items()
        },
    )


def read_table(
    spark: SparkSession, data_dir: Location, table: str, schema: str
) -> DataFrame:
    """Read ``<table>.parquet`` with an explicit schema.

    Spark silently fills missing columns with nulls, so the columns are validated against one file's footer.
    """
    try:
        df = spark.read.schema(schema).parquet(
            (Folder(data_dir) / f"{table}.parquet").uri
        )
    except AnalysisException as error:
        raise SnapshotError(
            f"Cannot read the required table {table} in {data_dir}"
        ) from error
    for uri in df.inputFiles()[:1]:
        with Folder(unquote(uri)).open() as file:
            require_columns(table, pq.read_schema(file).names, df.columns)
    return df
