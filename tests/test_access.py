"""Access to shared tables over chains of aliases, on made-up stores and people."""

from __future__ import annotations

from vigilo.plans import sharing


def _readable(spark, grants, aliases):
    people = sorted({who for who, _ in grants})
    found = sharing.effective_access(
        spark.createDataFrame([(who, who) for who in people], "principal string, role string"),
        spark.createDataFrame(grants, "role string, table_name string"), spark.createDataFrame(aliases, "alias string, source string"))
    return {(r["principal"], r["table_name"], r["depth"]) for r in found.collect()}


def test_an_alias_needs_every_source_down_the_chain(spark):
    chain = [("a", "b"), ("b", "c"), ("c", "d")]
    grants = [("all", t) for t in "abcd"] + [("gap", t) for t in "abd"] + [("top", "a"), ("top", "b")]
    assert _readable(spark, grants, chain) == {("all", t, k) for k, t in enumerate("dcba")} | {("gap", "d", 0)}


def test_circles_and_lost_sources_are_denied(spark):
    grants = [("p", t) for t in ("a", "b", "self", "lost", "own")]
    assert _readable(spark, grants, [("a", "b"), ("b", "a"), ("self", "self"), ("lost", "dropped")]) == {("p", "own", 0)}


def test_stores_with_roles_and_rules(spark):
    rule = lambda actions, *tables, effect="Permit": (effect, actions, [f"Tables/{t}" for t in tables])
    rows = [("s1", [("t1", None, None), ("t2", None, None)], [("R", [rule(["Read"], "t1", "gone"), rule(["Write"], "t2")], ["A@x.com", "a@x.com ", ""])]),
            ("s2", [("al", "s1", "t1"), ("al2", "s1", "t2")], [("R", [rule(["Write", "READ"], "al", "al2")], ["a@x.com", "b@x.com"])])]
    stores = spark.createDataFrame(rows, "store string, tables array<struct<table_name string, source_store string, source_table string>>, roles "
                                   "array<struct<role_name string, rules array<struct<effect string, actions array<string>, paths array<string>>>, members array<string>>>")
    assert {(r["principal"], r["table_name"]) for r in sharing.store_access(stores).collect()} == {("a@x.com", "s1/t1"), ("a@x.com", "s2/al")}
