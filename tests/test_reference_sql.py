"""Every job that has reference SQL beside it returns exactly what the SQL
returns (run in DuckDB over the same Parquet tables)."""

import glob
import os

import pytest

from compare import diff
from streamgraph.plans import graph_jobs, keyed_jobs, reference_sql, text_jobs, topic_jobs

PLANS_DIR = os.path.dirname(reference_sql.__code__.co_filename)
NAMES = sorted(os.path.basename(p)[:-4] for p in glob.glob(os.path.join(PLANS_DIR, "*.sql")))


def job(name):
    for module in (text_jobs, topic_jobs, keyed_jobs, graph_jobs):
        if hasattr(module, name):
            return getattr(module, name)
    raise KeyError(name)


def test_every_sql_has_a_job():
    assert len(NAMES) >= 30
    for name in NAMES:
        assert callable(job(name))


@pytest.mark.parametrize("name", NAMES)
@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_job_matches_sql(spark, data_root, name, which):
    data_dir = os.path.join(data_root, which)
    problem = diff(job(name)(spark, data_dir), reference_sql(name), data_dir)
    assert problem is None, problem
