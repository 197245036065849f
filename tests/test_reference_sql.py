"""Every query with reference SQL agrees with DuckDB over the same tables.

Run on the small table copy with nulls, repeated rows and repeated keys,
which exercises the dirty-data rules of each query.
"""

import pytest

from tests.cases import CASES
from tests.keys import KEYS, rounded_for
from tests.oracle import compare


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, odd, name):
    fn, sql = CASES[name]
    problems = compare(fn(spark, odd), sql, odd, KEYS[name], rounded=rounded_for(name))
    assert not problems, problems
