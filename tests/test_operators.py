"""Small operators on rows built here: key checks, inserts, projections, unions, rollups."""

from __future__ import annotations

from pyspark.sql import functions as F

from starweave.operators.joins import insert_if_absent, join_role
from starweave.operators.olap import attribute_members, drill_down, hierarchy_rollup
from starweave.operators.quality import duplicate_keys, orphan_rows
from starweave.operators.relational import project_mapped, top_k, union_all


def test_key_checks(spark):
    dim = spark.createDataFrame([(1, "A"), (2, "A"), (3, "B")], "sk int, bk string")
    assert [tuple(r) for r in duplicate_keys(dim, "bk").collect()] == [("A", 2)]
    fact = spark.createDataFrame([(1,), (4,), (None,)], "sk int")
    assert sorted((r.sk for r in orphan_rows(fact, dim, "sk", "sk").collect()), key=str) == [4, None]


def test_insert_only_absent_keys(spark):
    target = spark.createDataFrame([(1,), (2,)], "k int")
    new = spark.createDataFrame([(2,), (3,), (3,)], "k int")
    assert sorted(r.k for r in insert_if_absent(new, target, ["k"]).collect()) == [3, 3]


def test_mapped_projection_and_union_keep_every_row(spark):
    db = spark.createDataFrame([(1, "x", "9.5")], "TransaccionId long, Cliente string, Total string")
    wb = spark.createDataFrame([("y", 2.25), ("y", 2.25)], "Cliente string, Importe double")
    a = project_mapped(db, [("TransaccionId", "transaction_id", "string"), ("Cliente", "customer", None),
                            ("Total", "amount", "double")])
    b = project_mapped(wb, [("Cliente", "customer", None), ("Importe", "amount", None)])
    rows = sorted((tuple(r) for r in union_all([a, b]).select("transaction_id", "customer", "amount").collect()), key=str)
    assert rows == sorted([("1", "x", 9.5), (None, "y", 2.25), (None, "y", 2.25)], key=str)


def test_role_join_and_rollup_with_null_member(spark):
    airports = spark.createDataFrame([(1, "AAA"), (2, "BBB")], "sk int, code string")
    fact = spark.createDataFrame([(1, 2), (2, 1)], "o int, d int")
    coded = join_role(join_role(fact, airports, "sk", "code", "o", "origin"), airports, "sk", "code", "d", "dest")
    assert sorted((r.origin, r.dest) for r in coded.collect()) == [("AAA", "BBB"), ("BBB", "AAA")]
    sales = spark.createDataFrame([("C1", None, 2), ("C1", "B1", 3), ("C2", "B2", 5)], "cat string, brand string, q int")
    rolled = {(r.cat, r.brand, r.g): r.total for r in hierarchy_rollup(
        sales, [("cat",), ("brand",)], [F.sum("q").alias("total")], "g").collect()}
    assert rolled[("C1", None, 0)] == 2 and rolled[("C1", None, 1)] == 5 and rolled[(None, None, 3)] == 10
    assert [r.total for r in drill_down(sales, {"cat": "C1"}, "brand", [F.sum("q").alias("total")])
            .orderBy(F.col("brand").asc_nulls_first()).collect()] == [2, 3]
    members = {(r.attribute, r.member) for r in attribute_members([(sales, ["cat", "brand"])]).collect()}
    assert ("brand", None) in members and ("cat", "C2") in members


def test_top_k_breaks_ties_by_key(spark):
    df = spark.createDataFrame([("b", 5), ("a", 5), ("c", 7), ("d", 1)], "k string, n int")
    got = [(r["rank"], r.k) for r in top_k(df, 3, [F.col("n").desc(), F.col("k").asc()]).collect()]
    assert got == [(1, "c"), (2, "a"), (3, "b")]
