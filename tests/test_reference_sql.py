"""Each read-only job equals its plain-SQL statement, on the small tables and
on the copy with nulls, repeated rows and repeated keys."""

from __future__ import annotations

import os

import pytest

from scantrail.jobs import pipelines, queries
from scantrail.jobs.reference_sql import REFERENCE_SQL
from tests.compare import assert_same, duck

READ_ONLY = sorted(n for n in REFERENCE_SQL if hasattr(queries, n))
WRITING = sorted(n for n in REFERENCE_SQL if not hasattr(queries, n) and hasattr(pipelines, n))


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def tables(request, data_root):
    path = os.path.join(data_root, request.param)
    return path, duck(path)


@pytest.mark.parametrize("name", READ_ONLY)
def test_read_only_job_matches_reference(spark, tables, name):
    path, con = tables
    assert_same(getattr(queries, name)(spark, path), con, REFERENCE_SQL[name])


@pytest.mark.parametrize("name", WRITING)
def test_writing_job_matches_reference(spark, sf_small, name):
    assert_same(getattr(pipelines, name)(spark, sf_small), duck(sf_small), REFERENCE_SQL[name])
