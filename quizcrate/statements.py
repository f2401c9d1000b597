"""Reference SQL statements for the Spark queries, in DuckDB's dialect.

Each ``sql/<name>.sql`` in a package defines one expected result, written for clarity rather than
scale. The tests compare the Spark results against them. A statement may select from another by name.
"""

import re
from graphlib import TopologicalSorter
from pathlib import Path

_TABLE_REFERENCE_PATTERN = re.compile(r"\b(?:FROM|JOIN)\s+(\w+)")


def find_statement_files(*extra_roots: Path) -> dict[str, Path]:
    roots = (Path(__file__).parent, *extra_roots)
    return {
        file.stem: file for root in roots for file in sorted(root.glob("*/sql/*.sql"))
    }


def build_statement(name: str, *extra_roots: Path) -> str:
    """Build a single query for the statement ``name``, with its transitive dependencies as CTEs."""
    files = find_statement_files(*extra_roots)
    dependencies, pending = {}, [name]
    while pending:
        current = pending.pop()
        dependencies[current] = sorted(
            files.keys() & _TABLE_REFERENCE_PATTERN.findall(files[current].read_text())
        )
        pending += [dep for dep in dependencies[current] if dep not in dependencies]
    ctes = [
        f"{dep} AS (\n{files[dep].read_text()})"
        for dep in TopologicalSorter(dependencies).static_order()
    ]
    return "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM {name}"
