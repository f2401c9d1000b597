"""Small test corpora and brute-force helpers. All texts are synthetic, and some are intentionally malformed."""

import random
from collections.abc import Callable, Iterable
from itertools import combinations
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from quizcrate.runtime import create_literal_table
from quizcrate.statements import build_statement

SCHEMA = "doc_id long, text string, lang string, source string"
# Names that collide with the operators' output or intermediate columns, plus one that needs quoting.
CLASHING_COLUMNS = [
    "score",
    "size",
    "id",
    "row",
    "key",
    "count",
    "version",
    "kept",
    "copies",
    "n_words",
    "_rank",
    "a.b",
]


def generate_text(n_words: int, seed: int) -> str:
    rng = random.Random(seed)
    words = (
        "".join(rng.choices("aeioulmnrst", k=rng.randint(3, 7))) for _ in range(n_words)
    )
    return " ".join(word + "." * (i % 9 == 8) for i, word in enumerate(words)) + "."


EDGE_CASE_ROWS = [
    (1, None, "en", "a"),
    (2, "", None, "a"),
    (3, " \t\r\n\x0b\x0c", "en", None),
    (4, "1234 ?!", "en", "b"),
    (5, "Ünï cödé   漢字 🙂 \x00 <|endoftext|>  it's\n\n a ", "de", "b"),
    (6, generate_text(30_000, 6), "en", "b"),
    (7, generate_text(40, 7), "en", "c"),
    (7, generate_text(40, 7), "en", "c"),
    (8, generate_text(40, 7), "en", None),
    (None, generate_text(30, 9), "en", "c"),
    (-(2**63), "one", None, None),
]


def create_documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a documents DataFrame, padding missing trailing fields with nulls and adding ``CLASHING_COLUMNS``."""
    return with_clashing_columns(
        create_literal_table(spark, [(*row, None, None)[:4] for row in rows], SCHEMA)
    )


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *[lit("extra").alias(name) for name in CLASHING_COLUMNS])


def links_by_brute_force(
    items: dict, are_linked: Callable
) -> dict[int, tuple[int, int]]:
    """Compare all pairs and return each id's link count and the minimum id in its connected component."""
    n_links, components = dict.fromkeys(items, 0), {key: {key} for key in items}
    for left, right in combinations(items, 2):
        if are_linked(items[left], items[right]):
            n_links[left], n_links[right] = n_links[left] + 1, n_links[right] + 1
            merged = components[left] | components[right]
            components |= dict.fromkeys(merged, merged)
    return {key: (n_links[key], min(components[key])) for key in items}


def run_statement(name: str, data_dir: Path, table: str) -> list[tuple]:
    with duckdb.connect() as connection:
        connection.read_parquet(str(data_dir / f"{table}.parquet")).create_view(table)
        return sorted(connection.sql(build_statement(name)).fetchall())
