"""Compare queries that can be expressed in SQL against their reference SQL."""

import pytest

from gridtally.llm import queries
from gridtally.llm.tables import CORPUS_TABLES
from tests.comparing import assert_matches_sql


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (queries.find_near_duplicate_groups, queries.NEAR_DUPLICATE_GROUPS_SQL),
        (queries.evaluate_page_urls, queries.URL_VERDICTS_SQL),
        (queries.find_exact_duplicate_groups, queries.EXACT_DUPLICATE_GROUPS_SQL),
    ],
    ids=["near duplicates", "urls", "exact duplicates"],
)
def test_query_matches_reference_sql(spark, sample_tables, query, sql):
    assert_matches_sql(query(spark, sample_tables), sql, sample_tables, CORPUS_TABLES)
