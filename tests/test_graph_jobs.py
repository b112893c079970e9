import itertools
from collections import Counter
import os

import pyspark
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from streamgraph.operators import graph as G
from streamgraph.plans import graph_jobs
from streamgraph.sources.graph_files import parse_edge_lines, parse_user_lines

VERTICES = [(3, "rxin", "student"), (7, "jgonzal", "postdoc"), (5, "franklin", "prof"), (2, "istoica", "prof")]
EDGES = [(3, 7, "collab"), (5, 3, "advisor"), (2, 5, "colleague"), (5, 7, "pi")]


def sample_graph(spark, extra_edges=()):
    v = spark.createDataFrame(VERTICES, "id long, name string, position string")
    e = spark.createDataFrame(EDGES + list(extra_edges), "src long, dst long, attr string")
    return G.PropertyGraph(v, e)


def test_sample_facts(spark):
    facts = {r.fact for r in graph_jobs.triplet_facts(sample_graph(spark).triplets()).collect()}
    assert facts == {"rxin is the collab of jgonzal", "franklin is the advisor of rxin",
                     "istoica is the colleague of franklin", "franklin is the pi of jgonzal"}
    with_default = sample_graph(spark, [(5, 99, "host")])
    facts = {r.fact for r in graph_jobs.triplet_facts(with_default.triplets()).collect()}
    assert "franklin is the host of John Doe" in facts


def test_sample_neighbourhoods(spark):
    g = sample_graph(spark)
    either = {r.id: [n.id for n in r.neighbors] for r in g.neighbors("either").collect()}
    assert either == {2: [5], 3: [5, 7], 5: [2, 3, 7], 7: [3, 5]}
    ins = {r.id: r.ids for r in g.neighbor_ids("in").collect()}
    assert ins == {2: [], 3: [5], 5: [2], 7: [3, 5]}
    tri = {r.id: r.triangles for r in g.triangle_counts().collect()}
    assert tri == {2: 0, 3: 1, 5: 1, 7: 1}
    assert graph_jobs.role_count(g.vertex_set, "postdoc").first().vertices == 1
    assert graph_jobs.role_count(g.vertex_set, "Postdoc").first().vertices == 0


def test_vertex_choice_and_defaults(spark):
    v = spark.createDataFrame(
        [(1, "b", "x"), (1, "a", "z"), (1, "a", None), (2, None, "p"), (2, "c", "q"), (4, "solo", None)],
        "id long, name string, position string",
    )
    e = spark.createDataFrame([(1, 3, None), (3, 3, "loop")], "src long, dst long, attr string")
    got = {r.id: (r.name, r.position, r.is_default) for r in G.build_vertices(v, e).collect()}
    assert got == {1: ("a", None, False), 2: (None, "p", False), 3: ("John Doe", "Missing", True),
                   4: ("solo", None, False)}
    deg = {r.id: (r.in_degree, r.out_degree, r.degree) for r in G.degrees(G.build_vertices(v, e), e).collect()}
    assert deg == {1: (0, 1, 1), 2: (0, 0, 0), 3: (2, 1, 3), 4: (0, 0, 0)}
    either = {r.id: [n.id for n in r.neighbors] for r in G.neighbors(G.build_vertices(v, e).drop("is_default"), e).collect()}
    assert either[3] == [1, 3, 3] and either[2] == []


def test_awkward_edge_file(spark):
    lines = ["# c", "", "1 2", "2 1", "2\t3", "3 1 99", "3 3", "4 1", "9 9", " 5 6", "7", "x 1", "+8 -9"]
    df = spark.createDataFrame([(x,) for x in lines], "value string")
    edges, rejected = parse_edge_lines(df)
    assert sorted(r.line for r in rejected.collect()) == sorted([" 5 6", "7", "x 1"])
    assert edges.count() == 8
    tri = {r.id: r.triangles for r in graph_jobs.edge_list_triangle_counts(edges.where(F.col("src") != 8)).collect()}
    assert tri == {1: 1, 2: 1, 3: 1, 4: 0, 9: 0}


def test_user_lines(spark):
    # Made-up user lines for the test.
    lines = ["7,ann,x", '8,"Quoted, Name"', "9,", "10", "", "x,bob", "11, spaced ", "+12,plus"]
    users, rejected = parse_user_lines(spark.createDataFrame([(x,) for x in lines], "value string"))
    assert sorted(users.collect()) == sorted([(7, "ann"), (8, '"Quoted'), (11, " spaced "), (12, "plus")])
    assert sorted(r.line for r in rejected.collect()) == sorted(["9,", "10", "", "x,bob"])


def test_bundled_follower_files(spark, scratch):
    data = os.path.join(os.path.dirname(pyspark.__file__), "data", "graphx")
    result = graph_jobs.run_triangle_count_by_user_name(
        spark, os.path.join(data, "followers.txt"), os.path.join(data, "users.txt"), os.path.join(scratch, "q")
    )
    got = {r.user_id: r.triangles for r in result.collect()}
    assert got == {1: 0, 2: 0, 3: 1, 4: 0, 6: 1, 7: 1}
    assert spark.read.parquet(os.path.join(scratch, "q")).count() == 0


def brute_triangles(edges):
    adj = {}
    for s, d in edges:
        if s != d:
            adj.setdefault(s, set()).add(d)
            adj.setdefault(d, set()).add(s)
    counts = {v: 0 for e in edges for v in e}
    for a, b, c in itertools.combinations(sorted(adj), 3):
        if b in adj[a] and c in adj[a] and c in adj[b]:
            for x in (a, b, c):
                counts[x] += 1
    return counts


@settings(max_examples=6, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 9), st.integers(0, 9)), min_size=1, max_size=40))
def test_triangles_match_brute_force(spark, edges):
    df = spark.createDataFrame(edges, "src long, dst long")
    ids = G.endpoint_ids(df)
    want = brute_triangles(edges)
    got = {r.id: r.triangles for r in G.triangle_counts(ids, df).collect()}
    assert got == want
    total = G.total_triangles(df).first().triangles
    assert total * 3 == sum(want.values())


def test_hot_lookup_key_is_split(spark, scratch):
    """With low thresholds, adaptive execution splits a hub's edges."""
    low = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.2",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    }
    before = {k: spark.conf.get(k, None) for k in low}
    try:
        for k, v in low.items():
            spark.conf.set(k, v)
        spread = spark.range(40_000).repartition(8).select(F.when(F.col("id") % 2 == 0, 7).otherwise(F.col("id")).alias("src"), F.col("id").alias("dst"), F.lit("x").alias("attr"))
        people = spark.range(40_000).select("id", F.lit("n").alias("name"), F.lit("p").alias("position"))
        out = G.triplets(people, spread)
        out.collect()
        assert "SortMergeJoin(skew=true)" in out._jdf.queryExecution().executedPlan().toString()
    finally:
        for k, v in before.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)


def test_families_of_labelled_links(spark):
    rows = [(1, 2, "supervisor"), (3, 2, "supervisor"), (9, 9, "supervisor"), (4, 1, "Supervisor"), (5, 6, None), (8, 7, "supervisor"), (7, 8, "supervisor")]
    got = G.families(spark.createDataFrame(rows, "src long, dst long, attr string"), "supervisor")
    assert sorted(map(tuple, got.collect())) == [(1, 1, 3), (2, 1, 3), (3, 1, 3), (7, 7, 2), (8, 7, 2), (9, 9, 1)]


def test_run_functions_print_and_quarantine(spark, sf001, scratch, capsys):
    facts = graph_jobs.run_graph_facts(spark, sf001)
    assert facts.count() > 20 and capsys.readouterr().out.count(" is the ") >= facts.count()
    role = graph_jobs.run_graph_role_count(spark, sf001)
    assert role.first().position == "postdoc" and "postdoc" in capsys.readouterr().out
    lines = os.path.join(scratch, "edges.txt")
    with open(lines, "w", encoding="utf-8") as fh:
        fh.write("# header\n1 2\nbroken line\n2\t3\n")
    edges = graph_jobs.run_parse_edge_list(spark, lines, os.path.join(scratch, "q_edges"))
    assert sorted(edges.collect()) == [(1, 2), (2, 3)]
    assert [r.line for r in spark.read.parquet(os.path.join(scratch, "q_edges")).collect()] == ["broken line"]
    users_path = os.path.join(scratch, "users.txt")
    with open(users_path, "w", encoding="utf-8") as fh:
        # Made-up user lines for the test.
        fh.write("1,ann\n2,\nx,bob\n")
    users = graph_jobs.run_parse_user_file(spark, users_path, os.path.join(scratch, "q_users"))
    assert users.collect() == [(1, "ann")]
    assert sorted(r.line for r in spark.read.parquet(os.path.join(scratch, "q_users")).collect()) == ["2,", "x,bob"]


def test_distances_match_a_search_in_memory(spark):
    # a long chain, a loop, repeated links both ways, and a part out of reach
    links = [(i, i + 1) for i in range(1, 9)] + [(9, 4), (4, 9), (2, 2), (20, 21)]
    near = {}
    for a, b in links + [(b, a) for a, b in links]:
        near.setdefault(a, set()).add(b)
    want, last = {3: 0}, {3}
    while last:
        last = {b for a in last for b in near[a]} - set(want)
        want |= dict.fromkeys(last, max(want.values()) + 1)
    edges = spark.createDataFrame(links, "src long, dst long")
    assert {r.id: r.distance for r in G.distances(edges, 3).collect()} == want


def test_coauthor_distance_covers_every_vertex(spark, sf001):
    found = {r.id: r.distance for r in graph_jobs.coauthor_distance(spark, sf001).collect()}
    graph = graph_jobs.property_graph(spark, sf001)
    assert found.keys() == {r.id for r in graph.vertex_set.select("id").collect()}
    assert found.get(1000) in (0, None)
    for link in graph.edges.where("attr = 'coauthor'").collect():
        a, b = found[link.src], found[link.dst]
        assert a == b or abs(a - b) == 1
    assert set(graph_jobs.coauthor_distance(spark, sf001, start=-5).select("distance").distinct().collect()) == {(None,)}


def test_page_ranks_solve_their_equations(spark, sf001):
    edges = graph_jobs.parse_edge_list_file(spark, sf001)
    pairs = [tuple(r) for r in edges.collect()] + [(-1, -1), (-1, -2), (-1, -2)]
    found = {r.id: r.rank for r in G.page_ranks(spark.createDataFrame(pairs, "src long, dst long")).collect()}
    out, ranks = Counter(a for a, _ in pairs), dict.fromkeys(itertools.chain(*pairs), 1.0)
    for _ in range(200):
        new = dict.fromkeys(ranks, 0.15)
        for a, b in pairs:
            new[b] += 0.85 * ranks[a] / out[a]
        ranks = new
    assert found.keys() == ranks.keys()
    assert all(abs(found[i] - r) <= 1e-3 * r for i, r in ranks.items())


def test_page_ranks_of_no_edges(spark):
    assert G.page_ranks(spark.createDataFrame([], "src long, dst long")).count() == 0
