import os

from streamgraph.__main__ import job_names, main


def test_job_names_cover_the_plans():
    names = job_names()
    assert {"word_count_text_files", "graph_triangle_count", "latest_value_snapshots"} <= set(names)
    assert len(names) >= 45


def test_main_writes_result_once(spark, sf001, scratch, capsys):
    out = os.path.join(scratch, "counts")
    assert main(["term_line_counts", sf001, out], spark=spark) == 0
    got = {r.term: r.lines for r in spark.read.parquet(out).collect()}
    assert set(got) == {"dog", "good"}
    try:
        main(["term_line_counts", sf001, out], spark=spark)
        raise AssertionError("an existing output folder must not be overwritten")
    except Exception as exc:
        assert "already exists" in str(exc) or "PATH_ALREADY_EXISTS" in str(exc)
    assert main(["--list"], spark=spark) == 0
    assert "grep_lines" in capsys.readouterr().out
    assert main(["no_such_job", sf001, out], spark=spark) == 2
