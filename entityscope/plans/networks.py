"""The store as a graph: who is tied to whom, and which networks hold sanctioned members."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from entityscope.operators.components import connected_components
from entityscope.params import DEFAULT_PARAMS, ReportParams
from entityscope.plans.facts import scoped
from entityscope.plans.profiling import member_entries, objects
from entityscope.functions.json import string_items
from entityscope.session import source_key, work_path
from entityscope.sources.sinks import publish_table
from entityscope.sources.tables import read_store
from entityscope.sources.typed_documents import read_documents

# Kind of document -> the two properties whose values it ties together.
TIES = {
    "Ownership": ("owner", "asset"),
    "Directorship": ("director", "organization"),
    "Family": ("person", "relative"),
    "Representation": ("agent", "client"),
}


def ties(docs: DataFrame) -> DataFrame:
    """``a, b``: the ids that each ownership, directorship, family or representation document ties together."""

    def side(n: int):
        value = F.lit(None).cast("array<string>")
        for kind, pair in TIES.items():
            value = F.when(F.col("schema") == kind, F.col(pair[n])).otherwise(value)
        return value

    sides = docs.where(F.col("schema").isin(*TIES)).select(side(0).alias("a"), side(1).alias("b"))
    return sides.select(F.explode("a").alias("a"), "b").select("a", F.explode("b").alias("b")).where("a != b")


def entity_networks(spark: SparkSession, tables_dir: str, params: ReportParams = DEFAULT_PARAMS) -> DataFrame:
    """Every tied entity with its network, the network's size and how many of it are scoped targets.

    A network is named after its smallest id.  Ids that no document describes
    count as members too.
    """
    docs = read_documents(spark, tables_dir)
    found = connected_components(ties(docs)).withColumnRenamed("node", "id").withColumnRenamed("component", "network")
    listed = scoped(docs, params).select(F.col("entity_id").alias("id")).distinct().withColumn("listed", F.lit(1))
    sizes = found.join(listed, "id", "left").groupBy("network").agg(F.count(F.lit(1)).alias("members"), F.count("listed").alias("targets"))
    return found.join(sizes, "network").select("id", "network", "members", "targets")


def reference_edges(store: DataFrame, known: DataFrame) -> DataFrame:
    """``source, property, target, datasets``: the property values that equal an ``id`` of ``known``.

    Most values are names, dates or texts.  They are left out before the rows of
    an edge are brought together, so only references are sorted and grouped.
    """
    values = member_entries(objects(store), "id", "dataset").select(
        F.col("id").alias("source"), F.col("property"), F.explode(string_items(F.col("value"))).alias("target"), "dataset"
    )
    # A task holds its share of the distinct ids and streams the values past them; a merge join would sort every value.
    references = values.join(known.select(F.col("id").alias("target")).hint("shuffle_hash"), "target", "left_semi")
    # Dealt by the whole edge: by target alone, all references to a much-named entity would be grouped in one task.
    # With the number given, Spark does not merge partitions: sets of datasets take far more memory than the rows they come from.
    edge, tasks = ("source", "property", "target"), int(store.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    edges = references.repartition(tasks, *edge).groupBy(*edge)
    return edges.agg(F.array_sort(F.collect_set("dataset")).alias("datasets"))


def export_entity_graph(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the store as a table of nodes and a table of edges, and return the edges.

    An edge is a property value that equals the id of a store row, with the
    datasets that state it.
    """
    out = out_dir or work_path(spark, "graph", source_key(tables_dir))
    store = read_store(spark, tables_dir)
    nodes = store.groupBy("id").agg(F.array_sort(F.collect_set("dataset")).alias("datasets"))
    publish_table(nodes, os.path.join(out, "nodes"))
    known = spark.read.parquet(os.path.join(out, "nodes")).select("id")
    publish_table(reference_edges(store, known), os.path.join(out, "edges"))
    return spark.read.parquet(os.path.join(out, "edges"))
