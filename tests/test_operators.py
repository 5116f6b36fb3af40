"""Table operators against brute-force versions on small inputs built here."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from sluice.operators import connected_components, latest_by, merge_latest, render_html_pages, with_row_index, with_stripes


@pytest.mark.parametrize("partitions", [1, 3, 7])
def test_row_index_is_gapless_and_ordered(spark, partitions):
    rnd = random.Random(partitions)
    rows = [(i, rnd.choice([None, "a", "b", "B", "é"]), rnd.choice([None, "x", "y"])) for i in range(300)]
    # One hot key holding a third of the rows.
    rows += [(1000 + i, "hot", "z") for i in range(150)]
    df = spark.createDataFrame(rows, "id long, k1 string, k2 string").repartition(partitions)
    order = [F.col("k1").asc_nulls_last(), F.col("k2").desc_nulls_last(), F.col("id").asc()]
    got = {r.id: r.row_idx for r in with_row_index(df, order, num_partitions=partitions + 2).collect()}

    # Brute force with stable sorts, least significant key first: id, then k2
    # descending with nulls last, then k1 ascending with nulls last (binary order).
    by_id = sorted(rows, key=lambda r: r[0])
    by_k2 = sorted(by_id, key=lambda r: (r[2] or "").encode(), reverse=True)
    by_k2 = sorted(by_k2, key=lambda r: r[2] is None)
    expected_order = sorted(by_k2, key=lambda r: (r[1] is None, (r[1] or "").encode()))
    expected = {r[0]: i for i, r in enumerate(expected_order)}
    assert sorted(got.values()) == list(range(len(rows)))
    assert got == expected


def union_find(nodes, edges):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_key = {}
    for n, k in edges:
        by_key.setdefault(k, []).append(n)
    for members in by_key.values():
        for m in members[1:]:
            a, b = find(members[0]), find(m)
            if a != b:
                parent[max(a, b)] = min(a, b)
    comp = {}
    for n in nodes:
        comp.setdefault(find(n), []).append(n)
    return {n: min(ms) for ms in comp.values() for n in ms}


@pytest.mark.parametrize("seed", [1, 2])
def test_connected_components_match_union_find(spark, seed):
    rnd = random.Random(seed)
    nodes = [f"u{i:03d}" for i in range(120)]
    edges = [(rnd.choice(nodes), f"k{rnd.randrange(90)}") for _ in range(140)]
    # A long chain u000 - u001 - ... to exercise many rounds.
    edges += [(f"u{i:03d}", f"chain{i}") for i in range(30)] + [(f"u{i + 1:03d}", f"chain{i}") for i in range(30)]
    # One key shared by many nodes.
    edges += [(n, "hot") for n in nodes[60:100]]
    nodes_df = spark.createDataFrame([(n,) for n in nodes], "node string")
    edges_df = spark.createDataFrame(edges, "node string, key string")
    got = {r.node: r.component for r in connected_components(nodes_df, edges_df).collect()}
    assert got == union_find(nodes, edges)


def test_latest_by_and_merge(spark):
    rows = [("a", 1, 1, "old"), ("a", 2, 0, "new"), ("a", 2, 1, "newest"), ("b", 1, 0, "only"), ("c", None, 0, "nul")]
    df = spark.createDataFrame(rows, "k string, t int, p int, v string")
    latest = latest_by(df, ["k"], ["t", "p"], ["v"])
    assert {r.k: r.v for r in latest.collect()} == {"a": "newest", "b": "only", "c": "nul"}
    updates = latest_by(spark.createDataFrame([("b", 5, 0, "b2"), ("d", 1, 0, "d1")], df.schema), ["k"], ["t", "p"], ["v"])
    merged = merge_latest(latest, updates, ["k"], ["t", "p"], ["v"])
    assert {r.k: r.v for r in merged.collect()} == {"a": "newest", "b": "b2", "c": "nul", "d": "d1"}
    again = merge_latest(merged, updates, ["k"], ["t", "p"], ["v"])
    assert sorted(again.collect()) == sorted(merged.collect())


def test_stripes_and_pages(spark):
    # Made-up report rows with characters that need escaping.
    rows = [(i, f"Bank <{i}> & Co", "City" if i % 3 else None) for i in range(7)]
    df = with_stripes(spark.createDataFrame(rows, "row_idx long, bank_nm string, city string"))
    styles = {r.row_idx: r.style for r in df.collect()}
    assert styles[0] == "background-color:#ccc" and styles[1] == "background-color:#fff" and styles[2] == "background-color:#ccc"
    pages = {r.page_no: r for r in render_html_pages(df, ["bank_nm", "city"], page_size=3).collect()}
    assert sorted(pages) == [0, 1, 2]
    assert [(p.first_row_idx, p.last_row_idx, p.n_rows) for _, p in sorted(pages.items())] == [(0, 2, 3), (3, 5, 3), (6, 6, 1)]
    html = pages[0].html
    assert "Bank &lt;0&gt; &amp; Co" in html and "<0>" not in html
    assert html.index("Bank &lt;0&gt;") < html.index("Bank &lt;1&gt;") < html.index("Bank &lt;2&gt;")
    assert html.count("</td></tr>") == 3


def test_column_operators(spark, tmp_path):
    from sluice.operators import (
        drop_columns,
        drop_positions,
        drop_where_equal,
        exclude_values,
        first_columns,
        flatten_fields,
        nan_to_null,
        null_unless_matches,
        rename_columns,
        require_not_null,
        select_positions,
    )
    from sluice.sources import read_records

    df = spark.createDataFrame(
        [("NE", "a", 1.0), ("TX", None, float("nan")), ("ne", "6ab", 2.0), (None, "x/1", None)],
        "state string, t string, v double",
    )
    assert sorted((r.state or "") for r in exclude_values(df, "state", ["NE", "KS", "FL"]).collect()) == ["", "TX", "ne"]
    assert sorted((r.t or "") for r in drop_where_equal(df, "t", "6ab").collect()) == ["", "a", "x/1"]
    assert require_not_null(df, ["t"]).count() == 3
    assert [r.t for r in null_unless_matches(df, "t", "/").orderBy("state").collect()].count(None) == 3
    assert [r.v for r in nan_to_null(df).collect()].count(None) == 2
    assert drop_positions(df, [1]).columns == ["state", "v"]
    assert select_positions(df, [2, 0]).columns == ["v", "state"]
    assert first_columns(df, 2).columns == ["state", "t"]
    assert rename_columns(df, {"state": "st", "nope": "x"}).columns == ["st", "t", "v"]
    with pytest.raises(KeyError):
        drop_columns(df, ["state", "missing"])
    path = tmp_path / "records.json"
    # A made-up user record with a quoted number in an integer field.
    path.write_text('{"user": {"name": {"last": "L"}, "location": {"city": "c"}, "dob": "12"}}\n', encoding="utf-8")
    recs = read_records(spark, str(path), "user struct<name: struct<last: string>, location: struct<city: string>, dob: bigint>")
    flat = flatten_fields(recs, ["user.name.last", "user.location.city", "user.dob"]).collect()[0]
    assert (flat.last, flat.city, flat.dob) == ("L", "c", None)


def test_row_index_with_adaptive_coalescing(spark):
    rows = [(i, f"k{(i * 7919) % 97:03d}") for i in range(2000)]
    df = spark.createDataFrame(rows, "id long, k string").repartition(5)
    previous = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "64")
    try:
        got = {r.id: r.row_idx for r in with_row_index(df, [F.col("k").asc(), F.col("id").asc()]).collect()}
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", previous)
    expected = {r[0]: i for i, r in enumerate(sorted(rows, key=lambda r: (r[1], r[0])))}
    assert got == expected
