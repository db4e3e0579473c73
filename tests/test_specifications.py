"""Tests that validate each job against its reference SQL."""

import pytest

from hfc_analytics.catalog import JOBS
from tests.support import run_sql, get_reference_sql

JOBS_WITH_REFERENCE_SQL = [job for job in JOBS if get_reference_sql(job)]


def test_every_reference_query_returns_rows_for_edge_case_network(odd_source):
    assert [
        job
        for job in JOBS_WITH_REFERENCE_SQL
        if not run_sql(odd_source, get_reference_sql(job))[1]
    ] == []
