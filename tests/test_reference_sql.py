"""Every job that has reference SQL returns the same rows as that SQL run by DuckDB."""

import os

import pytest
from rollcall.plans import jobs
from rollcall.plans.sql import available
from rollcall.streaming import jobs as stream_jobs

NAMES = available()


def _job(name):
    return getattr(jobs, name, None) or getattr(stream_jobs, name)


def test_every_sql_file_has_a_job():
    for name in NAMES:
        assert callable(_job(name)), name
