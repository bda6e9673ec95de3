"""Jobs over small invented stores whose results can be worked out by hand."""

import datetime as dt
import glob
import json
import os
import re

import pytest

from entityscope.operators.documents import SLICES, frequent_references
from entityscope.plans import analytics, changes, checks, networks, reports
from entityscope.plans.facts import scoped
from entityscope.sources import typed_documents
from tests.made_up import change, document, sanction, write_tables


def at(text):
    return dt.datetime.fromisoformat(text)


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


# ---------------------------------------------------------------- networks

def test_networks_of_chains_cycles_and_repeats(spark, tmp_path):
    tie = lambda i, kind, **ends: document(f"t{i}", kind, **ends)
    store = [
        tie(1, "Ownership", owner="a", asset="b"), tie(1, "Ownership", owner="a", asset="b"), tie(2, "Directorship", director="c", organization=["b", "d"]),
        tie(3, "Family", person="d", relative="a"), tie(4, "Representation", agent="x", client="y"), tie(5, "Ownership", owner="z", asset="z"),
        tie(6, "Ownership", owner="q"), tie(7, "Family", owner="a", asset="x"),
        document("b", country="ru"), document("y", country="ru"), document("c", country="fr"), sanction("s1", "b"), sanction("s2", "b"), sanction("s3", "c"),
    ]
    chain = [tie(100 + i, "Ownership", owner=f"n{i:02}", asset=f"n{i + 1:02}") for i in range(20)]
    got = rows(networks.entity_networks(spark, write_tables(spark, tmp_path, store + chain)))
    assert got == sorted([(i, "a", 4, 1) for i in "abcd"] + [(i, "x", 2, 0) for i in "xy"] + [(f"n{i:02}", "n00", 21, 0) for i in range(21)], key=repr)


def test_graph_of_all_references(spark, tmp_path):
    store = [sanction("s", ["p", "gone", "p"]), document("p", name="s", address=["p", 5]), ("p", "no document"), ("q", None), document("r", owner=["q"])]
    tables = write_tables(spark, tmp_path, store)
    got = rows(networks.export_entity_graph(spark, tables, str(tmp_path / "graph")))
    assert got == sorted([("s", "entity", "p", ["list_a"]), ("p", "name", "s", ["list_a"]), ("p", "address", "p", ["list_a"]), ("r", "owner", "q", ["list_a"])], key=repr)
    assert rows(spark.read.parquet(str(tmp_path / "graph" / "nodes")).select("id")) == [("p",), ("q",), ("r",), ("s",)]


def test_graph_keeps_datasets_and_drops_other_values_before_grouping(spark):
    a, b = document("a", entity=["hub", "a note"], country="ru"), document("b", entity="hub", owner=["b", "hub"])
    one, two = map(json.dumps, (a, b))
    stored = [("a", "z", one), ("a", "y", one), ("a", "y", one), ("a", None, one), ("b", None, two), (None, "y", two), ("hub", "y", None), ("gone", "y", "{")]
    store = spark.createDataFrame(stored, "id string, dataset string, entity string")
    edges = networks.reference_edges(store, store.select("id").distinct())
    assert rows(edges) == sorted(
        [("a", "entity", "hub", ["y", "z"])] + [(i, p, t, d) for i, d in (("b", []), (None, ["y"])) for p, t in (("entity", "hub"), ("owner", "b"), ("owner", "hub"))], key=repr
    )
    plan = edges._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("Aggregate [source") < plan.index("Join LeftSemi") and "Aggregate [source" not in plan[plan.index("Join LeftSemi"):]


# ---------------------------------------------------------------- targets

def test_response_times(spark, tmp_path):
    people = [document(i, country="ru") for i in "abcde"]
    listed = [
        ("a", "us", "2022-03-01"), ("a", "gb", "2022-03-03"), ("a", "gb", "2022-09-01"), ("b", "us", "2022-03-01"), ("b", "gb", "2022-03-01T23:00"),
        ("c", "us", "2022-03-01"), ("c", "gb", "2022-03-08"), ("d", "us", "2022-03-01"), ("d", "gb", "2022-03-11"), ("e", "ch", "2022-03-01"),
        ("c", "eu", "2022-03-04"), ("d", "eu", "2022-03-03"),
    ]
    store = people + [sanction(f"s{n}", *x[:1], start=x[2], issuer=x[1]) for n, x in enumerate(listed)]
    got = rows(analytics.issuer_response_times(spark, write_tables(spark, tmp_path, store)))
    assert got == [("eu", 2, 0, 2.5), ("gb", 4, 1, 7.0), ("us", 4, 4, None)]


def test_periods_under_sanction(spark, tmp_path):
    store = [document("p"), document("q")]
    spans = [("p", "2020-01-01", "2020-06-01", "us"), ("p", "2020-06-01", "2020-07-01", "eu"), ("p", "2020-02-01", "2020-03-01", "us"), ("p", "2021-01-01", None, "gb"),
             ("p", "2022-01-01", "2022-02-01", "us"), ("q", "2020-01-01", "2019-01-01", "us"), ("q", "unknown", None, "us")]
    store += [sanction(f"s{n}", t, start=a, issuer=i, **({"endDate": b} if b else {})) for n, (t, a, b, i) in enumerate(spans)]
    got = rows(analytics.sanctioned_periods(spark, write_tables(spark, tmp_path, store)))
    assert got == [("p", at("2020-01-01"), at("2020-07-01"), 3, ["eu", "us"]), ("p", at("2021-01-01"), None, 2, ["gb", "us"])]


def test_countries_spelled_otherwise(spark, tmp_path):
    store = [
        document("a", country=[" RU ", "fr"]), document("b", country="fr", flag=["rus", "ru"]), document("c", country=["ru", "RU"]), document("d", flag="RUSSIA"),
        document("e", country="Rus", flag="ru"), *(sanction(f"s{i}", i) for i in "aabcde"),
    ]
    got = rows(analytics.country_scope_misses(spark, write_tables(spark, tmp_path, store)))
    assert got == [("a", "spelling", [" RU "], 2), ("b", "flag", ["ru", "rus"], 1), ("e", "spelling", ["Rus"], 1)]


def test_hot_target_is_joined_in_slices(spark, tmp_path):
    """One target named by most records: its records are spread over tasks, and none is lost or doubled."""
    store = [document("hot", country="ru"), document("hot", country="ru", name="again"), document("b", country="ru")]
    store += [sanction(f"s{i}", "hot" if i % 10 else "b") for i in range(2000)]
    joined = scoped(typed_documents.read_documents(spark, write_tables(spark, tmp_path, store)))
    assert dict(rows(joined.groupBy("entity_id").count())) == {"hot": 3600, "b": 200}
    assert joined.select("sanction_id", "entity_id").distinct().count() == 2000
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        in_tasks = joined.selectExpr("spark_partition_id() as task", "entity_id").where("entity_id = 'hot'").groupBy("task").count().collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert SLICES >= 100 and len(in_tasks) == 8 and max(r["count"] for r in in_tasks) < 900


def test_frequent_references_are_found_from_bucket_counts(spark):
    refs = [None] * 300 + [["hot", "other"]] * 600 + [["warm"]] * 10 + [["rare"]] * 9 + [[f"r{i}"] for i in range(1081)]
    records = spark.createDataFrame([(r,) for r in refs], "ref array<string>")
    found = frequent_references(records)
    assert dict(rows(found.where("_ref is not null"))) == {"hot": 60, "warm": 1}
    assert "Aggregate [_bucket" in found._jdf.queryExecution().optimizedPlan().toString()
    assert rows(frequent_references(records.limit(0))) == []


def test_code_of_scoped_facts_is_short_enough_to_be_compiled(spark, tmp_path, capsys):
    """The JVM only interprets methods of more than 8000 bytes."""
    docs = typed_documents.read_documents(spark, write_tables(spark, tmp_path, [document("a", country="ru"), sanction("s", "a")]))
    spark.conf.set("spark.sql.adaptive.enabled", "false")  # else the code is only made while the job runs
    try:
        scoped(docs).select("entity_id", "origin", "start").explain("codegen")
    finally:
        spark.conf.unset("spark.sql.adaptive.enabled")
    sizes = [int(n) for n in re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)]
    assert sizes and max(sizes) < 8000


# ---------------------------------------------------------------- runs


# ---------------------------------------------------------------- written outputs

def test_summary_is_written_as_one_object(spark, tmp_path):
    store = [document("p", "Company", country="ru"), sanction("s1", "p"), sanction("s2", "p", start="2020-01-01", issuer="eu")]
    tables = write_tables(spark, tmp_path, store)
    row = reports.summary_document(spark, tables, out_dir=str(tmp_path / "summary")).first()
    (part,) = glob.glob(str(tmp_path / "summary" / "part-*"))
    written = json.load(open(part))
    assert written == row.asDict() and written["all"] == {"sanctions": 2, "entities": 1, "us": 1, "eu": 1, "Company": 2}
    figures = dict(r[:2] for r in reports.headline_figures(spark, tables).collect())
    assert len(figures) == 15
    assert {k: v for k, v in figures.items() if v} == {"recent.sanctions": 1, "all.sanctions": 2, "recent.Company": 1, "recent.us": 1}


def test_headline_sum_needs_both_kinds(spark, tmp_path):
    for n, kinds in enumerate((("Organization",), ("Organization", "LegalEntity"))):
        store = [x for k in kinds for x in (document(k, k, country="ru"), sanction("s" + k, k))]
        figures = dict(r[:2] for r in reports.headline_figures(spark, write_tables(spark, tmp_path / str(n), store)).collect())
        assert figures["recent.Organization+LegalEntity"] == (0, 2)[n]


def test_checks_read_the_published_files(spark, small, scratch):
    assert all(r.passed for r in checks.report_consistency_checks(spark, small, out_dir=scratch + "/out").collect())
    (part,) = glob.glob(scratch + "/out/by_type_de/part-*")
    lines = open(part).read().splitlines()
    with open(part, "w") as f:  # one row of the German table goes missing
        f.write("\n".join(lines[:-1]) + "\n")
    for crc in glob.glob(scratch + "/out/by_type_de/.*.crc"):
        os.remove(crc)
    result = checks.check_outputs(spark, scratch + "/out", reports.period_summary(spark, small))
    assert [r["check"] for r in result.where("not passed").collect()] == ["de_header"]


def test_end_dates_that_are_new(spark, tmp_path):
    ended = lambda i, **more: sanction(i, "p", endDate="2023-06-01", **more)
    store = [sanction("a", "p"), ended("b"), sanction("d", "p"), document("e")]
    feed = [
        change(1, ended("a"), "2023-07-02"), change(2, ended("b"), "2023-07-02"), change(3, ended("c"), "2023-07-02"), change(4, sanction("d", "p"), "2023-07-01"),
        change(5, ended("d"), "2023-07-03"), change(6, ended("d", reason="again"), "2023-07-04"), change(7, None, "2023-07-01", entity_id="f"), change(8, ended("f"), "2023-07-02"),
    ]
    got = changes.delisting_events(spark, write_tables(spark, tmp_path, store, feed))
    assert rows(got.select("seq", "sanction_id")) == [(1, "a"), (5, "d")]


def test_daily_deltas_rebuild_the_store(spark, tmp_path):
    a, b = document("a"), document("a", name="New")
    store = [a, a, ("b", "old"), ("b", None), ("c", None), document("d")]
    feed = [
        change(1, a, "2023-07-01"), change(2, b, "2023-07-02T05:00", "2023-07-03"), change(3, a, "2023-07-02T04:00", "2023-07-04"), change(4, document("b"), "2023-07-01"),
        change(5, None, "2023-07-02", entity_id="c"), change(6, None, "2023-07-02", entity_id="nobody"), change(7, document("x"), "2023-07-02"), change(8, None, "2023-07-05", entity_id="x"),
        change(9, document("d", name="Brief"), "2023-07-02T01:00"), change(10, document("d"), "2023-07-02T02:00"), change(8, None, "2023-07-05", entity_id="x"),
    ]
    tables = write_tables(spark, tmp_path, store, feed)
    for _ in range(2):
        got = changes.daily_store_deltas(spark, tables, str(tmp_path / "deltas")).collect()
    found = sorted((r.day.day, r.id, r.op) for r in got)
    assert found == [(1, "b", "change"), (2, "c", "delete"), (2, "x", "add"), (3, "a", "change"), (5, "x", "delete")]
    copy = {}
    for entity_id, _, text, *_ in spark.read.parquet(os.path.join(tables, "entity_store.parquet")).collect():
        copy.setdefault(entity_id, set()).add(text)
    for r in sorted(got):
        copy[r.id] = set() if r.op == "delete" else {r.entity}
    merged = {}
    for r in changes.apply_changes(spark, tables).collect():
        merged.setdefault(r.id, set()).add(r.entity)
    assert {k: v for k, v in copy.items() if v} == merged


def test_changed_names(spark, tmp_path):
    named = lambda i, name, kind="Person": document(i, kind, name)
    store = [named("a", "Old  NAME"), named("a", "Second"), named("b", "Éva"), named("c", "X"), named("d", None), named("g", "Same")]
    feed = [
        change(1, named("a", "old name"), "2023-07-01"), change(2, named("a", "Third"), "2023-07-02"), change(3, named("b", "E\u0301VA"), "2023-07-01"),
        change(4, None, "2023-07-01", entity_id="c"), change(5, named("c", "Y"), "2023-07-02"), change(6, named("d", "Found"), "2023-07-01"),
        change(7, named("e", "New"), "2023-07-01"), change(8, named("f", "Tie", "Ownership"), "2023-07-01"), change(9, named("g", "Other"), "2023-07-01"), change(9, named("g", "Other"), "2023-07-01"),
    ]
    got = changes.name_change_events(spark, write_tables(spark, tmp_path, store, feed))
    assert rows(got.drop("changed_at")) == [(2, "a", "Old Name", "Third"), (6, "d", None, "Found"), (9, "g", "Same", "Other")]


def test_names_are_cleaned_for_targets_and_not_for_each_of_their_facts(spark, tmp_path, capsys):
    folder = write_tables(spark, tmp_path, [document("p", caption="ANNA-b", country="ru"), sanction("s", "p"), sanction("t", "p", issuer="gb")])
    table = reports.detail_table(spark, folder)
    assert {r["name"] for r in table.collect()} == {"Anna B"}
    table.explain(True)
    plan = capsys.readouterr().out.partition("== Optimized Logical Plan ==")[2].partition("== Physical Plan ==")[0]
    assert 0 < plan.index("Join Inner") < plan.index("translate(")
