"""Property-graph operators as DataFrame plans.

A graph is two DataFrames: ``vertices (id, <attributes>)`` and directed
``edges (src, dst, <attributes>)``. Parallel edges and self-loops are allowed.
Every operator but :func:`distances`, :func:`page_ranks` and :func:`families` is
a fixed number of joins and aggregations. Sides that are looked up by vertex are written once and read
back, which lets adaptive execution split a hub's rows over several tasks.
"""

from __future__ import annotations

import itertools
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streamgraph.operators.components import connected_components
from streamgraph.session import materialize, new_folder

#: Attributes given to an edge endpoint that has no vertex row.
DEFAULT_VERTEX = {"name": "John Doe", "position": "Missing"}
#: Steps of a page rank between two written tables.
STEPS_WRITTEN = 8


def choose_vertex_rows(vertices: DataFrame, attrs: list[str]) -> DataFrame:
    """One row per id: of duplicated ids, the row with the smallest attributes
    in order (code-point order, NULL first)."""
    best = vertices.groupBy("id").agg(F.min(F.struct(*attrs)).alias("_a"))
    return best.select("id", *[F.col(f"_a.{a}").alias(a) for a in attrs])


def endpoint_ids(edges: DataFrame) -> DataFrame:
    """Distinct ids appearing as an edge source or destination."""
    return edges.select(F.explode(F.array("src", "dst")).alias("id")).distinct()


def build_vertices(vertices: DataFrame, edges: DataFrame, defaults: dict | None = None) -> DataFrame:
    """The graph's vertex set: every vertex row (one per id) plus every edge
    endpoint without one, which gets the default attributes.

    Adds ``is_default``. Both inputs are reduced to one row per id first, and
    the two aggregates are already hash-partitioned by id, so the full outer
    join between them needs no further exchange. Real NULL attributes stay
    NULL; only missing vertices take defaults.
    """
    defaults = dict(DEFAULT_VERTEX if defaults is None else defaults)
    attrs = [c for c in vertices.columns if c != "id"]
    chosen = choose_vertex_rows(vertices, attrs).withColumn("_known", F.lit(True))
    ends = endpoint_ids(edges)
    joined = chosen.join(ends, "id", "full_outer")
    is_default = F.col("_known").isNull()
    cols = [
        F.when(is_default, F.lit(defaults.get(a))).otherwise(F.col(a)).cast(vertices.schema[a].dataType).alias(a)
        for a in attrs
    ]
    return joined.select("id", *cols, is_default.alias("is_default"))


def filter_vertices(vertices: DataFrame, attr: str, value) -> DataFrame:
    """Vertices whose attribute equals ``value`` exactly (NULL never matches)."""
    return vertices.where(F.col(attr) == F.lit(value))


def canonical_edges(edges: DataFrame) -> DataFrame:
    """Orient every edge from its smaller to its larger endpoint; keep everything else."""
    rest = [c for c in edges.columns if c not in ("src", "dst")]
    return edges.select(F.least("src", "dst").alias("src"), F.greatest("src", "dst").alias("dst"), *rest)


def neighbor_pairs(edges: DataFrame) -> DataFrame:
    """Two rows per edge: ``(src, dst, 'out', attr)`` and ``(dst, src, 'in', attr)``.

    One pass over the edges, no shuffle.
    """
    attr = F.col("attr") if "attr" in edges.columns else F.lit(None).cast("string")
    pair = F.array(
        F.struct(F.col("src").alias("id"), F.col("dst").alias("neighbor_id"), F.lit("out").alias("direction"), attr.alias("attr")),
        F.struct(F.col("dst").alias("id"), F.col("src").alias("neighbor_id"), F.lit("in").alias("direction"), attr.alias("attr")),
    )
    return edges.select(F.inline(pair))


def degrees(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """Per vertex, ``in_degree``, ``out_degree`` and ``degree``; zeros when isolated.

    Counted from both edge ends in one pass and combined on the map side.
    The vertices are the ids of ``vertices`` plus every edge endpoint (the
    counts already hold one row per endpoint, so a full outer join adds
    them without another pass over the edges).
    """
    ends = edges.select(
        F.inline(
            F.array(
                F.struct(F.col("src").alias("id"), F.lit(0).alias("i"), F.lit(1).alias("o")),
                F.struct(F.col("dst").alias("id"), F.lit(1).alias("i"), F.lit(0).alias("o")),
            )
        )
    )
    counts = ends.groupBy("id").agg(F.sum("i").cast("long").alias("in_degree"), F.sum("o").cast("long").alias("out_degree"))
    out = vertices.select("id").distinct().join(counts, "id", "full_outer")
    ind = F.coalesce(F.col("in_degree"), F.lit(0).cast("long"))
    outd = F.coalesce(F.col("out_degree"), F.lit(0).cast("long"))
    return out.select("id", ind.alias("in_degree"), outd.alias("out_degree"), (ind + outd).alias("degree"))


def _prefixed(vertices: DataFrame, prefix: str, attrs: list[str]) -> DataFrame:
    return vertices.select(
        F.col("id").alias(f"{prefix}_vid"),
        *[F.col(a).alias(f"{prefix}_{a}") for a in attrs],
        F.lit(True).alias(f"{prefix}__known"),
    )


def _with_defaults(prefix: str, attrs: list[str], defaults: dict) -> list:
    """Attribute columns of a looked-up endpoint; an id with no vertex row
    takes the defaults (a real NULL attribute stays NULL)."""
    known = F.col(f"{prefix}__known").isNotNull()
    return [
        F.when(known, F.col(f"{prefix}_{a}")).otherwise(F.lit(defaults.get(a))).alias(f"{prefix}_{a}")
        for a in attrs
    ]


def triplets(
    vertex_rows: DataFrame,
    edges: DataFrame,
    defaults: dict | None = None,
) -> DataFrame:
    """One row per edge with both endpoints' attributes: ``src, src_<a>...,
    <edge attrs>, dst, dst_<a>...``.

    ``vertex_rows`` may repeat ids (the smallest attributes win) and miss
    endpoints (they take ``defaults``). Each endpoint is looked up in the
    chosen vertex rows, one row per id, so the edges are never scanned to
    build a vertex set first.
    """
    defaults = dict(DEFAULT_VERTEX if defaults is None else defaults)
    attrs = [c for c in vertex_rows.columns if c != "id"]
    chosen = materialize(choose_vertex_rows(vertex_rows, attrs), "vertex_rows")
    with_src = edges.join(_prefixed(chosen, "src", attrs), F.col("src") == F.col("src_vid"), "left")
    with_dst = with_src.join(_prefixed(chosen, "dst", attrs), F.col("dst") == F.col("dst_vid"), "left")
    edge_attrs = [c for c in edges.columns if c not in ("src", "dst")]
    return with_dst.select(
        "src", *_with_defaults("src", attrs, defaults), *edge_attrs, "dst", *_with_defaults("dst", attrs, defaults)
    )


def neighbors(
    vertex_rows: DataFrame,
    edges: DataFrame,
    direction: str = "either",
    defaults: dict | None = None,
) -> DataFrame:
    """Per graph vertex, its neighbours with their attributes, sorted, as an
    array of structs ``(id, <attrs>...)``; empty for a vertex with none.

    ``direction`` is ``in`` (sources of incoming edges), ``out`` or ``either``.
    A parallel edge repeats a neighbour, and with ``either`` a self-loop lists
    the vertex twice. Neighbour attributes come from the chosen vertex rows
    (defaults for ids without one); the list of all vertices is the vertex
    rows' ids plus the edge endpoints.
    """
    defaults = dict(DEFAULT_VERTEX if defaults is None else defaults)
    attrs = [c for c in vertex_rows.columns if c != "id"]
    chosen = materialize(choose_vertex_rows(vertex_rows, attrs), "vertex_rows")
    pairs = _directed_pairs(edges, direction)
    nb = pairs.join(_prefixed(chosen, "n", attrs), F.col("neighbor_id") == F.col("n_vid"), "left")
    item = F.struct(F.col("neighbor_id").alias("id"), *[c.alias(a) for c, a in zip(_with_defaults("n", attrs, defaults), attrs)])
    lists = nb.groupBy("id").agg(F.sort_array(F.collect_list(item)).alias("neighbors"))
    # With "either" every endpoint has a list already; otherwise the other
    # side's endpoints must be added.
    ids = chosen.select("id") if direction == "either" else chosen.select("id").unionByName(endpoint_ids(edges)).distinct()
    empty = F.array().cast(lists.schema["neighbors"].dataType)
    return ids.join(lists, "id", "full_outer").select("id", F.coalesce(F.col("neighbors"), empty).alias("neighbors"))


def neighbor_ids(vertices: DataFrame, edges: DataFrame, direction: str = "in", out_col: str = "ids") -> DataFrame:
    """Per vertex, the sorted ids of its neighbours (repeats kept); empty if none."""
    pairs = _directed_pairs(edges, direction)
    lists = pairs.groupBy("id").agg(F.sort_array(F.collect_list("neighbor_id")).alias(out_col))
    return vertices.select("id").join(lists, "id", "left").select(
        "id", F.coalesce(F.col(out_col), F.array().cast("array<bigint>")).alias(out_col)
    )


def _directed_pairs(edges: DataFrame, direction: str) -> DataFrame:
    if direction == "in":
        return edges.select(F.col("dst").alias("id"), F.col("src").alias("neighbor_id"))
    if direction == "out":
        return edges.select(F.col("src").alias("id"), F.col("dst").alias("neighbor_id"))
    if direction == "either":
        return neighbor_pairs(edges).select("id", "neighbor_id")
    raise ValueError("direction must be 'in', 'out' or 'either'")


def simple_undirected_edges(edges: DataFrame) -> DataFrame:
    """Distinct unordered pairs ``(u, v)`` with ``u < v``: direction, parallel
    edges, repeated rows and self-loops removed."""
    e = canonical_edges(edges.select("src", "dst"))
    return e.where(F.col("src") != F.col("dst")).select(F.col("src").alias("u"), F.col("dst").alias("v")).distinct()


def _triangle_corners(edges: DataFrame) -> DataFrame:
    """``a, b, corners``: for each simple edge, the third corners of its
    triangles, so that each triangle is found once.

    Each simple edge points from the endpoint with the lower ``(degree, id)``
    to the higher. A vertex then has at most ``sqrt(2m)`` out-neighbours,
    whatever the hubs (Suri and Vassilvitskii, WWW 2011). An edge ``a -> b``
    carries only those of ``a`` that rank above ``b``; the ones that are also
    out-neighbours of ``b`` are the corners.
    """
    simple = materialize(simple_undirected_edges(edges), "simple_edges")
    degree = simple.select(F.explode(F.array("u", "v")).alias("vid")).groupBy("vid").agg(F.count(F.lit(1)).alias("count"))
    rank = materialize(degree.select("vid", F.struct("count", "vid").alias("rank")), "vertex_ranks")
    ranked = simple.join(rank.select(F.col("vid").alias("u"), F.col("rank").alias("ru")), "u").join(
        rank.select(F.col("vid").alias("v"), F.col("rank").alias("rv")), "v"
    )
    out = ranked.groupBy(F.least("ru", "rv")["vid"].alias("a")).agg(F.sort_array(F.collect_list(F.greatest("ru", "rv"))).alias("out"))
    out = materialize(out.select("a", F.transform("out", lambda r: r["vid"]).alias("out")), "out_neighbors")
    edge = out.select("a", "out", F.posexplode("out").alias("i", "b")).select("a", "b", F.slice("out", F.col("i") + 2, F.size("out")).alias("above"))
    met = edge.where(F.size("above") > 0).join(out.select(F.col("a").alias("b"), F.col("out").alias("out_b")), "b")
    return met.select("a", "b", F.array_intersect("above", "out_b").alias("corners")).where(F.size("corners") > 0)


def triangles(edges: DataFrame) -> DataFrame:
    """Every triangle once, as ``(a, b, c)``, ignoring direction, parallel edges and loops."""
    return _triangle_corners(edges).select("a", "b", F.explode("corners").alias("c"))


def triangle_counts(vertex_ids: DataFrame, edges: DataFrame) -> DataFrame:
    """Per vertex of ``vertex_ids``, the triangles through it (``triangles``), 0 if none."""
    found = F.size("corners").cast("long")
    ends = F.array(F.struct(F.col("a").alias("id"), found.alias("n")), F.struct(F.col("b").alias("id"), found.alias("n")))
    thirds = F.transform("corners", lambda c: F.struct(c.alias("id"), F.lit(1).cast("long").alias("n")))
    per_vertex = _triangle_corners(edges).select(F.inline(F.concat(ends, thirds))).groupBy("id").agg(F.sum("n").alias("triangles"))
    return vertex_ids.select("id").join(per_vertex, "id", "left").select(
        "id", F.coalesce(F.col("triangles"), F.lit(0).cast("long")).alias("triangles")
    )


def total_triangles(edges: DataFrame) -> DataFrame:
    """One row: the number of distinct triangles."""
    found = _triangle_corners(edges).agg(F.sum(F.size("corners")).alias("n"))
    return found.select(F.coalesce("n", F.lit(0)).cast("long").alias("triangles"))


def families(edges: DataFrame, label: str) -> DataFrame:
    """``id, family_id, members``: the ids on edges labelled ``label``, grouped
    by being linked however remotely; an id on self-loops alone is a family."""
    links = edges.where(F.col("attr") == label).select("src", "dst")
    classes = connected_components(links)
    named = endpoint_ids(links).join(classes.withColumnRenamed("node", "id"), "id", "left")
    named = materialize(named.select("id", F.coalesce("component", "id").alias("family_id")), "families")
    sizes = named.groupBy("family_id").agg(F.count(F.lit(1)).alias("members"))
    return named.join(sizes, "family_id").select("id", "family_id", "members")


def distances(links: DataFrame, start: int) -> DataFrame:
    """``id, distance``: the fewest links from ``start`` to each id that can be
    reached; ``links`` (``src, dst``) are used in both directions.

    Each round writes the ids one link further out. They are next to the
    last round's ids, so only those of the last two rounds need be left out,
    and a round costs what its own ids and their links cost.
    """
    spark = links.sparkSession
    both = links.unionByName(links.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    both = materialize(both.where("src != dst").distinct(), "links")
    folder = new_folder(spark, "distances")
    step = lambda n: f"{folder}/distance={n}"
    spark.range(1).select(F.lit(start).cast("long").alias("id")).write.parquet(step(0))
    for n in itertools.count(1):
        last = spark.read.schema("id long").parquet(*[step(i) for i in range(max(0, n - 2), n)])
        reached = spark.read.schema("id long").parquet(step(n - 1))
        further = both.join(reached.withColumnRenamed("id", "src"), "src").select(F.col("dst").alias("id")).distinct()
        further.join(last, "id", "left_anti").write.parquet(step(n))
        if spark.read.schema("id long").parquet(step(n)).isEmpty():
            return spark.read.schema("id long, distance long").parquet(folder)


def page_ranks(edges: DataFrame, damping: float = 0.85, tolerance: float = 5e-4) -> DataFrame:
    """``id, rank`` per edge endpoint: ``1 - damping`` plus ``damping`` times what
    its sources pass on, each its rank divided by its outgoing edges.

    Repeated edges and self-loops count. Each step raises every rank towards the
    solution. If no rise is more than ``high`` and less than ``low`` times the
    one before it, this holds for all later rises too, so what they add up to
    lies between two known multiples of the last one. The middle is returned
    once it is within ``tolerance`` of each rank.
    """
    base = 1 - damping
    out = edges.groupBy("src").agg(F.count(F.lit(1)).alias("out"))
    parallel = edges.groupBy("src", "dst").agg(F.count(F.lit(1)).alias("n"))
    shares = parallel.join(out, "src").select("src", "dst", (F.col("n") / F.col("out")).alias("share"), F.lit(False).alias("own"))
    # a row from each id to itself carries its earlier ranks along
    ids = endpoint_ids(edges).select(F.col("id").alias("src"), F.col("id").alias("dst"), F.lit(0.0).alias("share"), F.lit(True).alias("own"))
    shares = materialize(shares.unionByName(ids), "rank-shares")
    ranks = shares.where("own").select(F.col("src").alias("id"), F.lit(base).alias("rank"), F.lit(0.0).alias("before"))

    def step(ranks: DataFrame) -> DataFrame:
        return shares.join(ranks.withColumnRenamed("id", "src"), "src").groupBy(F.col("dst").alias("id")).agg(
            (base + damping * F.sum(F.col("share") * F.col("rank"))).alias("rank"),
            F.max(F.when(F.col("own"), F.col("rank"))).alias("before"),
            F.max(F.when(F.col("own"), F.col("before"))).alias("earlier"),
        )

    rise, risen = F.col("rank") - F.col("before"), F.col("before") - F.col("earlier")
    ratio = F.when(risen > 1e-12 * F.col("rank"), rise / risen)  # less is rounding
    while True:
        for _ in range(STEPS_WRITTEN):
            ranks = step(ranks)
        ranks = materialize(ranks, "ranks")
        low, high, part = ranks.agg(F.min(ratio), F.max(ratio), F.max(rise / F.col("rank"))).first()
        if high is None:
            return ranks.select("id", "rank")
        if high < 1:
            least, most = (r / (1 - r) for r in (max(0.0, low), high))
            if part * (most - least) / 2 <= tolerance:
                return ranks.select("id", (F.col("rank") + rise * (least + most) / 2).alias("rank"))


@dataclass
class PropertyGraph:
    """A directed multigraph with vertex and edge attributes.

    ``vertices`` may repeat an id and may miss edge endpoints; :attr:`vertex_set`
    resolves both (one row per id, defaults for missing endpoints).
    """

    vertices: DataFrame
    edges: DataFrame
    defaults: dict = field(default_factory=lambda: dict(DEFAULT_VERTEX))

    @property
    def vertex_set(self) -> DataFrame:
        return build_vertices(self.vertices, self.edges, self.defaults)

    def triplets(self) -> DataFrame:
        return triplets(self.vertices, self.edges, self.defaults)

    def neighbors(self, direction: str = "either") -> DataFrame:
        return neighbors(self.vertices, self.edges, direction, self.defaults)

    def neighbor_ids(self, direction: str = "in", out_col: str = "ids") -> DataFrame:
        return neighbor_ids(self.vertex_set, self.edges, direction, out_col)

    def degrees(self) -> DataFrame:
        return degrees(self.vertices.select("id"), self.edges)

    def triangle_counts(self) -> DataFrame:
        return triangle_counts(self.vertex_set, self.edges)
