"""Each report against its plain-SQL statement, run independently in DuckDB.

The SQL states the metrics as the literal many-to-many join followed by
``GROUP BY``, so it also checks that the pre-aggregated plans return the same
numbers as the join they replace.
"""

from __future__ import annotations

import pytest
from buyerlens.plans import quality as Q
from buyerlens.plans import streams as S
from buyerlens.plans import text as T

from .conftest import bag, data_dir, duck

# Streams keep one delivery of each landed line; when deliveries agree (as in
# sf0.01) the result is fixed.
FIXED_DELIVERY_CASES = [
    (S.stream_purchase_file_ingest, S.STREAM_PURCHASE_FILE_INGEST_SQL),
    (S.stream_daily_amount, S.STREAM_DAILY_AMOUNT_SQL),
    (Q.purchase_file_dedupe, Q.PURCHASE_FILE_DEDUPE_SQL),
]


def _check(spark, folder, fn, sql):
    got = fn(spark, folder)
    want = duck(folder).execute(sql)
    assert [c.lower() for c in got.columns] == [d[0].lower() for d in want.description]
    assert bag(got.collect()) == bag(want.fetchall())


@pytest.mark.parametrize("fn,sql", FIXED_DELIVERY_CASES, ids=[f.__name__ for f, _ in FIXED_DELIVERY_CASES])
def test_query_matches_sql_when_deliveries_agree(spark, fn, sql):
    _check(spark, data_dir("sf0.01"), fn, sql)
