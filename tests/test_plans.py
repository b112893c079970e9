"""Physical plans: no cartesian products, no Python in the batch jobs,
filters and column pruning reach the Parquet scan."""

import inspect
import os

import pytest
from pyspark.sql import DataFrame

from streamgraph.plans import graph_jobs, keyed_jobs, text_jobs, topic_jobs


#: The one job that runs a reducer written by its user, and the node that does.
USER_CODE = ("smoothed_sensor_level", "MapInPandas")


def _jobs():
    out = []
    for module in (text_jobs, topic_jobs, keyed_jobs, graph_jobs):
        for name, fn in vars(module).items():
            if name.startswith("_") or name.startswith("run_") or not inspect.isfunction(fn):
                continue
            if fn.__module__ != module.__name__:
                continue
            params = list(inspect.signature(fn).parameters)
            returns = inspect.signature(fn).return_annotation
            if params[:2] == ["spark", "data_dir"] and returns in ("DataFrame", DataFrame):
                out.append((name, fn))
    return out


JOBS = _jobs()


def plan_text(df):
    spark = df.sparkSession
    old = spark.conf.get("spark.sql.maxMetadataStringLength")
    spark.conf.set("spark.sql.maxMetadataStringLength", "100000")
    try:
        return df._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.maxMetadataStringLength", old)


def test_jobs_found():
    assert len(JOBS) >= 40


@pytest.mark.parametrize("name,fn", JOBS, ids=[n for n, _ in JOBS])
def test_no_cartesian_or_python(spark, data_root, name, fn):
    plan = plan_text(fn(spark, os.path.join(data_root, "sf0.001")))
    for bad in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython",
                "MapInPandas", "FlatMapGroupsInPandas"):
        if (name, bad) != USER_CODE:
            assert bad not in plan, f"{name}: {bad}"


def test_grep_pushes_contains_and_prunes(spark, sf001):
    plan = plan_text(text_jobs.grep_lines(spark, sf001))
    assert "StringContains(value,dog)" in plan
    plan = plan_text(text_jobs.word_count_text_files(spark, sf001))
    assert "ReadSchema: struct<value:string>" in plan


def test_offset_range_pushes_range(spark, sf001):
    plan = plan_text(topic_jobs.offset_range_read(spark, sf001))
    for f in ("EqualTo(topic,ops.metrics)", "EqualTo(partition,0)", "GreaterThanOrEqual(offset,14813580)",
              "LessThan(offset,14813610)"):
        assert f in plan


def test_counts_read_only_needed_columns(spark, sf001):
    plan = plan_text(topic_jobs.record_count_by_key(spark, sf001))
    assert "ReadSchema: struct<key:string,topic:string,partition:int,offset:bigint>" in plan
    plan = plan_text(graph_jobs.graph_total_triangles(spark, sf001))
    assert "attr" not in plan.split("ReadSchema")[1].split("\n")[0]
