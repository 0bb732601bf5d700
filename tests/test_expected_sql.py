"""Each job with expected-result SQL returns the same rows as DuckDB over the same feeds."""

import pytest

from showroom.plans import oracle
from tests.compare import duck, rows_of_duck, rows_of_spark, same_rows
from tests.conftest import sample
from tests.jobs import JOBS

CASES = sorted(oracle.ORACLE_SQL)


CONNECTIONS = {}


def con_for(folder):
    if folder not in CONNECTIONS:
        CONNECTIONS[folder] = duck(sample(folder))
    return CONNECTIONS[folder]


# sf0.01 is the regular sample; "odd" holds nulls, repeated rows and repeated keys.
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", CASES)
def test_matches_expected_sql(spark, name, folder):
    df = JOBS[name](spark, sample(folder))
    ok, why = same_rows(rows_of_spark(df), rows_of_duck(con_for(folder), oracle.ORACLE_SQL[name], df.columns))
    assert ok, f"{name} on {folder}: {why}"
