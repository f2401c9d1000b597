"""Question bank test data. All names, addresses and texts are synthetic, and many are intentionally malformed."""

import random
from collections import Counter
from dataclasses import dataclass
from datetime import datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from quizcrate import Snapshot, read_tables
from quizcrate.sources.images import ASSET_SCHEMA, read_assets
from quizcrate.sources.snapshot import SCHEMAS, table_folder

HOST = "https://assets.example.com/"
TABLES = SCHEMAS | {"asset": ASSET_SCHEMA}
PNG = b"\x89PNG\r\n\x1a\n"
OLD = datetime(2023, 1, 1)
CUTOFF = datetime(2023, 10, 1)
NEW = datetime(2024, 1, 1)
_ARROW_TYPES = {
    "string": pa.string(),
    "binary": pa.binary(),
    "timestamp_ntz": pa.timestamp("us"),
}


def to_arrow_table(table: str, rows: list[tuple]) -> pa.Table:
    fields = [field.split() for field in TABLES[table].split(",")]
    schema = pa.schema([(name, _ARROW_TYPES[data_type]) for name, data_type in fields])
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )


def as_multiset(rows: list) -> Counter:
    """Convert rows to a multiset of plain tuples for order-insensitive comparison."""

    def normalize(value: object) -> object:
        if isinstance(value, dict | list | tuple):
            return tuple(
                map(normalize, value.values() if isinstance(value, dict) else value)
            )
        return round(value, 9) if isinstance(value, float) else value

    return Counter(map(normalize, rows))


@dataclass(frozen=True)
class Bank:
    """A folder of Parquet tables that both Spark and DuckDB can read."""

    spark: SparkSession
    folder: Path

    @classmethod
    def of(cls, spark: SparkSession, folder: Path, **rows: list[tuple]) -> "Bank":
        """Create a bank by writing the given rows for each table. Omitted tables are written empty."""
        folder.mkdir(exist_ok=True)
        for table in TABLES:
            pq.write_table(
                to_arrow_table(table, rows.get(table, [])), folder / f"{table}.parquet"
            )
        return cls(spark, folder)

    @property
    def snapshot(self) -> Snapshot:
        return read_tables(self.spark, self.folder)

    @property
    def assets(self) -> DataFrame:
        return read_assets(self.spark, self.folder)

    def table(self, name: str) -> pa.Table:
        return pq.read_table(self.folder / f"{name}.parquet")

    def lay_out(self, root: Path, **overrides: pa.Table | None) -> None:
        """Write the tables in the database export layout: two part files and one non-data file per table."""
        for name in SCHEMAS:
            if (rows := overrides.get(name, self.table(name))) is not None:
                (folder := root / table_folder(name)).mkdir(parents=True)
                pq.write_table(rows[:2], folder / "part-0.gz.parquet")
                pq.write_table(rows[2:], folder / "part-1.gz.parquet")
                (folder / "export_info.txt").write_text("not data")

    def sql(self, query: str) -> pa.Table:
        with duckdb.connect() as connection:
            for table in TABLES:
                connection.read_parquet(
                    str(self.folder / f"{table}.parquet")
                ).create_view(table)
            return pa.table(connection.sql(query))

    def rows(self, query: str) -> list[dict]:
        return self.sql(query).to_pylist()

    def assert_matches(self, result: DataFrame, query: str) -> None:
        reference = self.sql(query)
        assert result.columns == reference.column_names, result.columns
        actual = as_multiset(result.collect())
        expected = as_multiset(reference.to_pylist())
        assert (
            actual == expected
        ), f"unexpected: {list(actual - expected)[:3]}\nlacking: {list(expected - actual)[:3]}"


def small_rows() -> dict[str, list[tuple]]:
    """Return a dataset with three eligible owners that is small enough to verify by hand.

    ``ada`` has 11 entries covering every kind, ``cy`` has 12 items without drafts, and ``ed`` placed one revision 13
    times. ``bo`` has exactly 10 recent items, ``di`` has no entries, and the owner of pool ``p9`` has no account.
    """
    ada_timestamps = [CUTOFF, CUTOFF + timedelta(microseconds=1), None, OLD, OLD, OLD]
    return {
        "app_user": [
            ("u1", "ada", "ada@example.org", None),
            *[
                (f"u{n}", name, None, None)
                for n, name in enumerate(["bo", "cy", "di", "ed"], 2)
            ],
        ],
        "pool": [
            ("p1", "u1", "Pool one"),
            ("p2", "u2", "Pool two"),
            ("p3", "u3", None),
            ("p9", "u404", "Lost"),
        ],
        "item": [
            *[
                (f"i{n}", "p1", timestamp)
                for n, timestamp in enumerate(ada_timestamps, 1)
            ],
            *[(f"bo{n}", "p2", NEW) for n in range(10)],
            *[(f"cy{n}", "p3", OLD) for n in range(12)],
            *[(f"lost{n}", "p9", OLD) for n in range(11)],
        ],
        "challenge": [
            ("c1", "u1", "Quiz", "ASSESSMENT"),
            ("c2", "u1", "Lecture", "LIVE"),
            ("c3", "u1", "Clip", "VIDEO"),
            ("c4", "u1", "Odd", None),
            ("c5", "u5", "Drill", "LIVE"),
        ],
        "challenge_item": [
            *[("c1", "r1", OLD)] * 2,
            ("c2", "r2", NEW),
            ("c3", "r404", OLD),
            ("c4", "d1", OLD),
            *[("c5", "r1", OLD)] * 13,
        ],
        "item_revision": [
            ("r1", None, "First", f'{{"src":"{HOST}fig-1.png"}}', None),
            ("r2", None, f"See {HOST}gone-2.png", "Second", ""),
            ("d1", "i1", "Draft", f"{HOST}_x-3.png?w=2", None),
            ("d2", "i2", "Draft", f"{HOST}empty-4.png {HOST}locked-6.png", None),
            *[
                (name, f"i{name[1]}", "Draft", "Plain", None)
                for name in ("d3", "d4", "d5a", "d5b")
            ],
            ("b1", "bo1", "By bo", "Plain", None),
        ],
        "item_tag": [
            ("t1", "algebra", "p1"),
            ("t2", "geometry", "p1"),
            ("t3", None, "p1"),
        ],
        "item_tag_mapping": [
            ("r1", "t1"),
            ("r1", "t2"),
            ("r1", "t1"),
            ("d1", "t3"),
            ("r2", "t404"),
        ],
        "asset": [
            ("fig-1.png", PNG + b"figure"),
            ("_x-3.png", PNG + b"hidden"),
            ("empty-4.png", b""),
            ("spare-5.png", PNG + b"spare"),
            ("locked-6.png", None),
        ],
    }


_USERNAMES = [
    *[
        "plain",
        "Plain",
        "_under",
        ".dot",
        "two words ",
        "100%25",
        "naïve 図形",
        "a[1]*{b}:c",
        "x.zip",
    ],
    "é" * 125 + "x",
    *[
        "quote\"'",
        "line\u2028",
        "twin",
        "twin",
        None,
        "",
        "..",
        "../x",
        "back\\slash",
        "tab\t",
        "é" * 126,
    ],
]
_ADDRESSES = [
    *[None, "", " ", "no-at", "a@@b", "@b", "a@", "a b@c", "a@b\n", "\ta@b"],
    *[" Mixed@Example.ORG ", "mixed@example.org", "É@example.org", "é@example.org"],
    *[f"chain{n}@example.org" for n in range(12)],
]
_TEXTS = [
    *[
        None,
        "",
        " padded ",
        "plain words",
        'say "why"\\',
        "one\r\ntwo\t\b\f\x00\x1f\x7f",
    ],
    *["\u2028é図🙂", "\uffff", "\U00010000"],
    *[
        '},{"user_id":"x"}',
        "ends like a record},{",
        "<&>$1 %s",
        '{"blocks":[{"kind":"text","text":"cut of',
    ],
    *[f"{HOST}fig-{n}.png" for n in range(6)],
    f"{HOST}fig-1.png{HOST}fig-2.png {HOST}fig-1.png?w=2 {HOST}fig-1.png",
    f"{HOST}clip-1.mp4, {HOST}data-1.tar.gz and {HOST}fig-1.PNG.",
    f"{HOST}_x-3.png\n{HOST}empty-4.png\n{HOST}locked-6.png",
    f"{HOST}dir/fig-3.png {HOST}my.fig-1.png {HOST}-1.png {HOST} {HOST}dir/ {HOST}...",
    "http://assets.example.com/fig-2.png HTTPS://ASSETS.EXAMPLE.COM/spare-5.png https://assetsXexample.com/fig-1.png",
    "https:\\/\\/assets.example.com\\/fig-4.png",
    "https://Other.Example:8080/x http://other.example./ https:// httpſ://a",
]
_TAGS = [
    None,
    "",
    "algebra",
    "Algebra",
    "algebra ",
    "geometry",
    "\uffff",
    "🧮",
    "a|b, c",
    f"{HOST}tag-7.png",
]
_ASSETS = [
    *[(f"fig-{n}.png", PNG + bytes([n]) * 50 * n) for n in range(1, 5)],
    *[
        ("FIG-5.gif", b"GIF89a"),
        ("fig-5.jpeg", b"\xff\xd8\xff\xe0"),
        ("clip-1.mp4", b"film"),
        ("_x-3.png", b"GIF89a"),
    ],
    *[
        ("empty-4.png", b""),
        ("also-empty", b""),
        ("locked-6.png", None),
        ("spare-5.png", PNG),
        ("tag-7.png", PNG),
    ],
    *[("id-8.png", b"<svg/>"), (".hidden", b"\x89P"), ("a b[1]%20é.SVG", b"<svg/>")],
    *[("x.tar.gz", b"x"), ("a/b", b"x")],
]


def dirty_rows(seed: int) -> dict[str, list[tuple]]:
    """Generate a random bank with many nulls, duplicates, conflicts, orphaned keys, hot keys and edge-case strings."""
    choice = (rng := random.Random(seed)).choice
    dst_gap_timestamp = datetime(2024, 3, 10, 2, 30)
    boundaries = [
        datetime(1970, 1, 1),
        datetime(2023, 3, 1),
        CUTOFF,
        NEW,
        datetime(2024, 1, 15),
        dst_gap_timestamp,
    ]
    offsets = [
        timedelta(minutes=30 * n, microseconds=m)
        for n in (-1, 0, 0, 1, 2, 3)
        for m in (-1, 0, 0, 1)
    ]

    def sample_timestamp() -> datetime | None:
        return None if rng.random() < 0.1 else choice(boundaries) + choice(offsets)

    def make_ids(prefix: str, count: int) -> list[str]:
        return [
            *[f"{prefix}{n}" for n in range(count)],
            "",
            f"{prefix}'\"{HOST}id-8.png",
        ]

    def sample_key(keys: list[str]) -> str | None:
        return rng.choices([None, "unknown", keys[0], choice(keys)], [1, 1, 4, 14])[0]

    def add_duplicates(values: list) -> list:
        return [*values, *rng.choices(values, k=len(values) // 6)]

    def add_dirty_keys(keys: list[str]) -> list[str | None]:
        return [*add_duplicates(keys), None, None]

    # Pool ids overlap with challenge ids, and item ids with revision ids. This must not cause false join matches.
    users = make_ids("u", len(_USERNAMES) + 20)
    pools = make_ids("c", 40)
    challenges = make_ids("c", 70)
    items = make_ids("m", 120)
    revisions = make_ids("m", 110)
    tags = make_ids("t", 25)
    usernames = dict(zip(users, _USERNAMES))
    kinds = ["ASSESSMENT", "LIVE", "VIDEO", "ASSESSMENT", "live", "VIDEO ", "", None]
    accounts = [
        (user, usernames.get(user, f"user{n}"))
        for n, user in enumerate(add_dirty_keys(users))
    ]
    tables = {
        "app_user": [
            (*account, choice(_ADDRESSES), choice(_ADDRESSES)) for account in accounts
        ],
        "pool": [
            (key, sample_key(users), choice(_TEXTS)) for key in add_dirty_keys(pools)
        ],
        "item": [
            (key, sample_key(pools), sample_timestamp())
            for key in add_dirty_keys(items)
        ],
        "challenge": [
            (key, sample_key(users), choice(_TEXTS), choice(kinds))
            for key in add_dirty_keys(challenges)
        ],
        "challenge_item": [
            (sample_key(challenges), sample_key(revisions[:80]), sample_timestamp())
            for _ in range(450)
        ],
        "item_revision": [
            (key, sample_key(items), *rng.choices(_TEXTS, k=3))
            for key in add_dirty_keys(revisions)
        ],
        "item_tag": [
            (key, choice(_TAGS), sample_key(pools)) for key in add_dirty_keys(tags)
        ],
        "item_tag_mapping": [
            (sample_key(revisions), sample_key(tags)) for _ in range(160)
        ],
    }
    # Every edge-case username must be exported, so give each of those users a pool that alone exceeds the threshold.
    tables["pool"] += [(f"filler-{user}", user, None) for user in usernames]
    tables["item"] += [
        (choice(items), f"filler-{user}", sample_timestamp())
        for user in usernames
        for _ in range(11)
    ]
    return {table: add_duplicates(rows) for table, rows in tables.items()} | {
        "asset": _ASSETS
    }
