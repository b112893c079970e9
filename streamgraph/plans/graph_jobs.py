"""Graph jobs over the ``persons`` (vertices) and ``relations`` (edges) tables,
and over edge-list and user text files (``follow_lines``, ``user_lines``).

The property graph: vertices are the distinct person ids plus every relation
endpoint; a duplicated id keeps its smallest ``(name, position)``; an
endpoint with no person row is ``('John Doe', 'Missing')``. Every relation
row is one directed edge.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamgraph.functions import concat_text
from streamgraph.operators import graph as G
from streamgraph.operators.communities import communities
from streamgraph.operators.reach import audience_sizes, core_numbers, mutual_reach
from streamgraph.operators.suggestions import follow_suggestions as suggest_follows
from streamgraph.session import materialize
from streamgraph.sinks.files import write_quarantine
from streamgraph.sinks.topics import print_rows
from streamgraph.sources.graph_files import parse_edge_lines, parse_user_lines
from streamgraph.sources.tables import read_table


def property_graph(spark: SparkSession, data_dir: str) -> G.PropertyGraph:
    persons = read_table(spark, data_dir, "persons").select("id", "name", "position")
    relations = read_table(spark, data_dir, "relations").select("src", "dst", "attr")
    return G.PropertyGraph(persons, relations)


def graph_build_vertices(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per graph vertex: ``id, name, position, is_default``."""
    return property_graph(spark, data_dir).vertex_set


def graph_canonical_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every edge oriented from its smaller to its larger endpoint."""
    return G.canonical_edges(read_table(spark, data_dir, "relations").select("src", "dst", "attr"))


def graph_triplets(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per edge with both endpoints' name and position."""
    return property_graph(spark, data_dir).triplets()


def triplet_facts(triplets: DataFrame) -> DataFrame:
    """``<source name> is the <label> of <destination name>`` per edge; NULLs read ``null``."""
    fact = concat_text(F.col("src_name"), " is the ", F.col("attr"), " of ", F.col("dst_name"))
    return triplets.select("src", "dst", "attr", fact.alias("fact"))


def graph_triplet_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """One sentence per edge."""
    return triplet_facts(graph_triplets(spark, data_dir))


def graph_neighbors_either(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per vertex, its neighbours in either direction as ``(id, name, position)`` structs."""
    return property_graph(spark, data_dir).neighbors("either")


def graph_in_neighbor_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per vertex, the sorted sources of its incoming edges."""
    return property_graph(spark, data_dir).neighbor_ids("in", "in_ids")


def graph_out_neighbor_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per vertex, the sorted destinations of its outgoing edges."""
    return property_graph(spark, data_dir).neighbor_ids("out", "out_ids")


def graph_neighbor_ids_either(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per vertex, the sorted ids of its neighbours in either direction (a
    parallel edge repeats an id, a self-loop lists the vertex twice)."""
    return property_graph(spark, data_dir).neighbor_ids("either", "ids")


def graph_neighbor_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two rows per edge, one for each end: ``id, neighbor_id, direction, attr``."""
    return G.neighbor_pairs(read_table(spark, data_dir, "relations").select("src", "dst", "attr"))


def graph_vertex_degrees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per vertex, in-, out- and total degree."""
    return property_graph(spark, data_dir).degrees()


def graph_position_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of graph vertices per exact position value (NULL is its own row)."""
    v = property_graph(spark, data_dir).vertex_set
    return v.groupBy("position").agg(F.count(F.lit(1)).alias("vertices"))


def role_count(vertices: DataFrame, position: str) -> DataFrame:
    """One row: ``position`` and the number of vertices whose position equals it exactly."""
    return vertices.agg(F.count_if(F.col("position") == F.lit(position)).alias("vertices")).select(
        F.lit(position).alias("position"), "vertices"
    )


def graph_role_count(spark: SparkSession, data_dir: str, position: str = "postdoc") -> DataFrame:
    """Number of graph vertices whose position is ``postdoc``."""
    return role_count(property_graph(spark, data_dir).vertex_set, position)


def graph_triangle_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per graph vertex, the triangles through it, ignoring direction."""
    return property_graph(spark, data_dir).triangle_counts()


def graph_total_triangles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total number of triangles, ignoring direction."""
    return G.total_triangles(read_table(spark, data_dir, "relations").select("src", "dst"))


def parse_edge_list_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Edges of the edge-list lines: ``src, dst`` per accepted line."""
    edges, _ = parse_edge_lines(read_table(spark, data_dir, "follow_lines").select("value"))
    return edges


def edge_list_rejected_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The edge-list lines the parser rejects (``line``): the quarantine of
    :func:`parse_edge_list_file`, so broken input can be counted and fixed."""
    _, rejected = parse_edge_lines(read_table(spark, data_dir, "follow_lines").select("value"))
    return rejected


def user_file_rejected_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The user-file lines the parser rejects (``line``): the quarantine of
    :func:`parse_user_file`."""
    _, rejected = parse_user_lines(read_table(spark, data_dir, "user_lines").select("value"))
    return rejected


def parse_user_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """``user_id, name`` per accepted user line."""
    users, _ = parse_user_lines(read_table(spark, data_dir, "user_lines").select("value"))
    return users


def edge_list_triangle_counts(edges: DataFrame) -> DataFrame:
    """Per vertex of an edge list (every id on an accepted line), its triangles."""
    ids = G.endpoint_ids(edges)
    return G.triangle_counts(ids, edges)


def edge_file_triangle_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per vertex of the edge-list lines, the triangles through it."""
    return edge_list_triangle_counts(parse_edge_list_file(spark, data_dir))


def triangles_by_user(users: DataFrame, counts: DataFrame) -> DataFrame:
    """Inner join of user lines with per-vertex triangle counts: ``user_id, name, triangles``.

    Names are not unique and are never merged: every accepted user line whose
    id is a vertex gives one row.
    """
    known = materialize(counts.withColumnRenamed("id", "user_id"), "triangle_counts")
    return users.join(known, "user_id").select("user_id", "name", "triangles")


def triangle_count_by_user_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Triangle count per user line, labelled with the user's name."""
    counts = edge_file_triangle_count(spark, data_dir)
    return triangles_by_user(parse_user_file(spark, data_dir), counts)


def run_triangle_count_by_user_name(
    spark: SparkSession, edge_paths, user_paths, quarantine_path: str
) -> DataFrame:
    """From an edge-list file and a user file: quarantine rejected lines of both
    (with the file they came from), print ``(name, triangles)`` pairs and return them."""
    edges, bad_edges = parse_edge_lines(spark.read.text(edge_paths))
    users, bad_users = parse_user_lines(spark.read.text(user_paths))
    write_quarantine(
        bad_edges.withColumn("source", F.lit("edges")).unionByName(bad_users.withColumn("source", F.lit("users"))),
        quarantine_path,
    )
    result = triangles_by_user(users, edge_list_triangle_counts(edges))
    print_rows(result.select("name", "triangles"))
    return result


def run_edge_file_triangle_count(spark: SparkSession, paths, quarantine_path: str) -> DataFrame:
    """From an edge-list file: quarantine rejected lines and return the
    triangles through each vertex."""
    return edge_list_triangle_counts(run_parse_edge_list(spark, paths, quarantine_path))


def run_parse_edge_list(spark: SparkSession, paths, quarantine_path: str) -> DataFrame:
    """Read an edge-list file as lines, quarantine rejected lines, return the edges."""
    edges, rejected = parse_edge_lines(spark.read.text(paths))
    write_quarantine(rejected, quarantine_path)
    return edges


def run_parse_user_file(spark: SparkSession, paths, quarantine_path: str) -> DataFrame:
    """Read a user file as lines, quarantine rejected lines, return ``(user_id, name)``."""
    users, rejected = parse_user_lines(spark.read.text(paths))
    write_quarantine(rejected, quarantine_path)
    return users


def run_graph_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Print the triplet facts and return them."""
    facts = graph_triplet_facts(spark, data_dir)
    print_rows(facts.select("fact"))
    return facts


def run_graph_role_count(spark: SparkSession, data_dir: str, position: str = "postdoc") -> DataFrame:
    """Print the number of vertices with a position and return it."""
    result = graph_role_count(spark, data_dir, position)
    result.show(truncate=False)
    return result


def supervisor_families(spark: SparkSession, data_dir: str, label: str = "supervisor") -> DataFrame:
    """Academic families: per person on a supervisor relation, the smallest id
    linked to them by such relations and the number of people so linked."""
    return G.families(read_table(spark, data_dir, "relations"), label)


def coauthor_distance(spark: SparkSession, data_dir: str, start: int = 1000, label: str = "coauthor") -> DataFrame:
    """Per graph vertex, the fewest co-author links from person ``start``:
    ``id, distance``; NULL where no chain of links leads."""
    graph = property_graph(spark, data_dir)
    ids = graph.vertices.select("id").unionByName(G.endpoint_ids(graph.edges)).where("id is not null").distinct()
    found = G.distances(graph.edges.where(F.col("attr") == label).select("src", "dst"), start)
    return ids.join(found, "id", "left")


def page_rank_by_user_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Influence (PageRank) in the follower lines per user line whose id is in
    them: ``user_id, name, rank``."""
    ranks = G.page_ranks(parse_edge_list_file(spark, data_dir))
    return parse_user_file(spark, data_dir).join(ranks.withColumnRenamed("id", "user_id"), "user_id").select("user_id", "name", "rank")


def follower_cores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user of the follower lines, how deep they sit in its densely linked
    core: ``id, core``."""
    return core_numbers(parse_edge_list_file(spark, data_dir))


def mutual_reach_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users of the follower lines who can all reach each other: ``id, group_id,
    members``."""
    return mutual_reach(parse_edge_list_file(spark, data_dir))


def audience_within_three_steps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user of the follower lines, about how many others a post reaches when
    followers pass it on twice: ``id, audience``."""
    return audience_sizes(parse_edge_list_file(spark, data_dir), 3)


def follow_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Up to ten others for each user of the follower lines to follow, because
    those they follow do: ``user_id, place, suggested_id, via``."""
    return suggest_follows(parse_edge_list_file(spark, data_dir))


def collaboration_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """People of the relations graph in communities with many links inside and few
    between them: ``id, community_id, members``."""
    return communities(read_table(spark, data_dir, "relations"))
