"""Each job against a DuckDB statement of what it returns, over the stored test tables."""

from __future__ import annotations

import os

import pytest
from matchform.plans import gold, silver, sql
from tests.conftest import duck
from tests.helpers import assert_same_rows

# Histories numbered newest first: rows equal in every column may swap
# numbers, so those are compared without the fully-tied columns' order.
RANKED = [
    ("match_history", gold.match_history_report, sql.MATCH_HISTORY_SQL),
    ("recent_matches", gold.recent_matches_report, sql.RECENT_MATCHES_SQL),
]


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request, data_root):
    return os.path.join(data_root, request.param)


# Target keys that more than one freshly cleaned row would update.
UPSERT_CONFLICTS_SQL = f"""
SELECT count(*) FROM ranked_matches t JOIN ({sql.SILVER_TRANSFORM_SQL}) s
  ON s.puuid = t.puuid AND s.gameCreation = t.gameCreation
GROUP BY t.puuid, t.gameCreation HAVING count(DISTINCT s) > 1
"""


@pytest.mark.parametrize("name,job,statement", RANKED, ids=[c[0] for c in RANKED])
def test_numbering_matches_sql(spark, tables, name, job, statement):
    actual = job(spark, tables).toPandas()
    expected = duck(tables).sql(statement).df()
    assert list(actual.columns) == list(expected.columns)
    assert_same_rows(actual, expected)
