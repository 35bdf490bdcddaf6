"""Every query with a SQL statement returns exactly the statement's rows.

The statements restate each definition independently in DuckDB SQL; the
comparison runs on the small folder and on the folder of odd rows (nulls,
repeated rows, repeated keys).
"""

from __future__ import annotations

import pytest

from basketlab.plans import QUERIES
from basketlab.plans.compare import duckdb_frame, frames_differ
from basketlab.plans.reference_sql import STATEMENTS

NAMES = sorted(STATEMENTS)


@pytest.mark.parametrize("name", NAMES)
def test_matches_statement_small(spark, small_dir, name):
    problems = frames_differ(QUERIES[name](spark, small_dir), duckdb_frame(STATEMENTS[name], small_dir))
    assert not problems, problems


@pytest.mark.parametrize("name", NAMES)
def test_matches_statement_odd_rows(spark, odd_dir, name):
    problems = frames_differ(QUERIES[name](spark, odd_dir), duckdb_frame(STATEMENTS[name], odd_dir))
    assert not problems, problems
