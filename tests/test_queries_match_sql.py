"""Test that each named query with a SQL statement returns the same rows as that SQL on sample, dirty and empty data."""

from itertools import product

import pytest

from quizcrate.catalog import get_named_queries
from quizcrate.statements import build_statement, find_statement_files
from tests.helpers import LARGE_SCALE_SETTINGS, submit_checks, settings

QUERIES = get_named_queries()
QUERIES_WITH_SQL = sorted(QUERIES.keys() & find_statement_files().keys())
QUERIES_WITHOUT_SQL = sorted(QUERIES.keys() - find_statement_files().keys())


@pytest.fixture(scope="module")
def comparisons(request, spark, sample_bank, dirty_bank, empty_bank):
    banks = {"sample": sample_bank, "dirty": dirty_bank, "empty": empty_bank}
    sessions = {"sample": spark, "empty": spark, "dirty": spark.newSession()}

    def check_query(query_name, bank_name):
        result = QUERIES[query_name](sessions[bank_name], str(banks[bank_name].folder))
        if query_name in QUERIES_WITH_SQL:
            banks[bank_name].assert_matches(result, build_statement(query_name))
        else:
            assert result.collect() == []

    with settings(sessions["dirty"], LARGE_SCALE_SETTINGS):
        return submit_checks(request, check_query)


@pytest.mark.parametrize(
    "case", list(product(QUERIES_WITH_SQL, ["sample", "dirty", "empty"])), ids="-".join
)
def test_query_matches_sql(comparisons, case):
    comparisons[case].result()


@pytest.mark.parametrize(
    "case", list(product(QUERIES_WITHOUT_SQL, ["empty"])), ids="-".join
)
def test_query_without_sql_returns_no_rows_for_empty_input(comparisons, case):
    comparisons[case].result()
