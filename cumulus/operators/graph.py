"""A property graph of vertices (identifier, type, properties) and edges
(subject, object, edge type, properties), with JSON text properties.

Vertices and edges are plain DataFrames; the only traversal is one hop (a
join of a vertex to its outgoing edges), so no graph library is involved.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cumulus.functions.props import json_props

VERTEX_COLUMNS = ["identifier", "type", "properties"]
EDGE_COLUMNS = ["subject_identifier", "subject_type", "object_identifier", "object_type", "edge_type", "properties"]


def row_vertices(df: DataFrame, id_col: str, vtype: str, props: Mapping[str, Column]) -> DataFrame:
    """One vertex per row: identifier as text, a constant type, JSON properties."""
    return df.select(
        F.col(id_col).cast("string").alias("identifier"),
        F.lit(vtype).alias("type"),
        json_props(**props).alias("properties"),
    )


def aggregate_vertices(df: DataFrame, id_col: str, vtype: str, aggs: Mapping[str, Column]) -> DataFrame:
    """One vertex per key, with aggregated properties (NULL keys are skipped)."""
    per = df.where(F.col(id_col).isNotNull()).groupBy(id_col).agg(*[c.alias(n) for n, c in aggs.items()])
    return row_vertices(per, id_col, vtype, {n: F.col(n) for n in aggs})


def membership_edges(
    df: DataFrame, subject: str, subject_type: str, obj: str, object_type: str, edge_type: str, props: Mapping[str, Column]
) -> DataFrame:
    """One edge per row from a member to the group it belongs to."""
    return df.select(
        F.col(subject).cast("string").alias("subject_identifier"),
        F.lit(subject_type).alias("subject_type"),
        F.col(obj).cast("string").alias("object_identifier"),
        F.lit(object_type).alias("object_type"),
        F.lit(edge_type).alias("edge_type"),
        json_props(**props).alias("properties"),
    )


def cooccurrence_pairs(df: DataFrame, event: str, member: str, side: str, measure: str) -> DataFrame:
    """Pairs of distinct members of one event, the larger id as subject, aggregated per pair and type.

    ``df`` must hold one row per (member, event).  Pairs come from an equi-join
    on the event with the residual ``a.member > b.member``, so each unordered
    pair appears once; the work is proportional to the pairs emitted, which
    is the size of the answer before aggregation.  Type is ``shares_team``
    when both sides are equal and non-NULL, else ``plays_against``.
    """
    a = df.select(F.col(event).alias("e"), F.col(member).alias("s"), F.col(side).alias("s_side"), F.col(measure).alias("s_m"))
    b = df.select(F.col(event).alias("e"), F.col(member).alias("o"), F.col(side).alias("o_side"), F.col(measure).alias("o_m"))
    pairs = a.join(b, (a["e"] == b["e"]) & (a["s"] > b["o"]))
    etype = F.when(F.col("s_side") == F.col("o_side"), F.lit("shares_team")).otherwise(F.lit("plays_against"))
    return pairs.groupBy("s", "o", etype.alias("edge_type")).agg(
        F.count(F.lit(1)).alias("num_games"),
        F.sum("s_m").alias("subject_points"),
        F.sum("o_m").alias("object_points"),
    )


def pair_edges(pairs: DataFrame, vtype: str) -> DataFrame:
    """Edges from aggregated pairs (see :func:`cooccurrence_pairs`)."""
    return pairs.select(
        F.col("s").cast("string").alias("subject_identifier"),
        F.lit(vtype).alias("subject_type"),
        F.col("o").cast("string").alias("object_identifier"),
        F.lit(vtype).alias("object_type"),
        "edge_type",
        json_props(
            num_games=F.col("num_games"), subject_points=F.col("subject_points"), object_points=F.col("object_points")
        ).alias("properties"),
    )


def union_all(parts: Sequence[DataFrame]) -> DataFrame:
    """All vertices, or all edges, as one table."""
    return reduce(DataFrame.unionByName, parts)


def size_report(vertices: DataFrame, edges: DataFrame, vertex_types: Sequence[str], edge_types: Sequence[str]) -> DataFrame:
    """Rows per vertex and edge type, zeros included, and the edges with an end that is no vertex."""
    ends = vertices.select("identifier", "type").distinct().withColumn("found", F.lit(True))
    linked = edges.select("subject_identifier", "subject_type", "object_identifier", "object_type", "edge_type")
    for end in ("subject", "object"):
        named = ends.toDF(f"{end}_identifier", f"{end}_type", f"{end}_found")
        linked = linked.join(named, [f"{end}_identifier", f"{end}_type"], "left")
    dangling = F.col("subject_found").isNull() | F.col("object_found").isNull()
    counts = vertices.groupBy(F.lit("vertex").alias("element"), "type").agg(
        F.count(F.lit(1)).alias("num_rows"), F.lit(0).cast("bigint").alias("num_dangling")
    ).unionByName(
        linked.groupBy(F.lit("edge").alias("element"), F.col("edge_type").alias("type")).agg(
            F.count(F.lit(1)).alias("num_rows"), F.count_if(dangling).alias("num_dangling")
        )
    )
    declared = [("vertex", t) for t in vertex_types] + [("edge", t) for t in edge_types]
    types = vertices.sparkSession.createDataFrame(declared, "element string, type string")
    return types.join(counts, ["element", "type"], "left").fillna(0)


def degrees_of_separation(spark: SparkSession, links: DataFrame, member: str, group: str, start, path: str) -> DataFrame:
    """Fewest shared groups that lead from ``start`` to each member it can reach, as (member, degrees).

    ``links`` has one row per member and group.  Each degree is written under
    ``path`` and the next one starts from those files, so long chains build no
    deep plan.  A group is expanded at most twice, and never into pairs.
    """
    found = links.where(F.col(member) == F.lit(start)).select(member).distinct()
    degree = 0
    while True:
        found.write.parquet(f"{path}/degrees={degree}")
        newest = spark.read.parquet(f"{path}/degrees={degree}")
        reached = spark.read.parquet(path)
        if newest.isEmpty():
            return reached
        groups = links.join(newest, member, "left_semi").select(group).distinct()
        found = links.join(groups, group, "left_semi").select(member).distinct().join(reached, member, "left_anti")
        degree += 1


def vertex_edge_report(vertices: DataFrame, edges: DataFrame, vertex_type: str) -> DataFrame:
    """Join each vertex to its outgoing edges and read properties of both.

    ``games_per_point`` keeps the original ratio: games of the subject divided
    by its total points, a total of 0 read as 1.
    """
    v = vertices.where(F.col("type") == vertex_type).select(
        F.col("identifier").alias("subject_identifier"),
        F.col("type").alias("subject_type"),
        F.get_json_object("properties", "$.player_name").alias("player_name"),
        F.get_json_object("properties", "$.number_of_games").cast("double").alias("_games"),
        F.get_json_object("properties", "$.total_points").cast("double").alias("_points"),
    )
    e = edges.select(
        "subject_identifier",
        "subject_type",
        "object_identifier",
        "edge_type",
        F.get_json_object("properties", "$.subject_points").cast("double").alias("subject_points"),
        F.get_json_object("properties", "$.num_games").cast("bigint").alias("num_games"),
    )
    total = F.when(F.col("_points") == 0, F.lit(1.0)).otherwise(F.col("_points"))
    return v.join(e, ["subject_identifier", "subject_type"]).select(
        "subject_identifier",
        "player_name",
        "object_identifier",
        "edge_type",
        (F.col("_games") / total).cast("double").alias("games_per_point"),
        "subject_points",
        "num_games",
    )
