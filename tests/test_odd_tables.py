"""Jobs on the small tables with nulls, repeated rows and repeated keys."""

from __future__ import annotations

import inspect

import pytest

from tests.helpers import duck, rows_of, sql_rows
from tests.test_reference_sql import CASES
from windrose.plans import behavior, dumps, marketing, risk, traffic, trades

KNOWN = {job for job, _ in CASES}
OTHERS = [
    f
    for m in (behavior, traffic, marketing, risk, trades, dumps)
    for name, f in inspect.getmembers(m, inspect.isfunction)
    if f.__module__ == m.__name__ and not name.startswith("_") and f not in KNOWN
]


@pytest.mark.parametrize("job, sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_equals_reference_sql_on_odd_tables(spark, odd_dir, job, sql):
    assert rows_of(job(spark, odd_dir)) == sql_rows(duck(odd_dir), sql)[1]


@pytest.mark.parametrize("job", OTHERS, ids=[f"{j.__module__.rsplit('.', 1)[1]}.{j.__name__}" for j in OTHERS])
def test_job_gives_the_same_rows_again(spark, odd_dir, job):
    first = rows_of(job(spark, odd_dir))
    assert first == rows_of(job(spark, odd_dir))
