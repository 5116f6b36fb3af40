"""Writers: file counts, headers, partition folders, explicit nulls and overwrite."""

from __future__ import annotations

import glob
import json
import os

from sluice.sinks import write_csv, write_html_pages, write_json_lines, write_partitioned


def test_csv_single_file_with_header(spark, tmp_path):
    df = spark.createDataFrame([("female", " a.org", 2), (None, "", 1), ("male", None, 3)], "gender string, email_provider string, count long")
    out = str(tmp_path / "csv")
    write_csv(df.repartition(3), out)
    write_csv(df.repartition(3), out)
    files = glob.glob(os.path.join(out, "part-*.csv"))
    assert len(files) == 1
    lines = open(files[0], encoding="utf-8").read().splitlines()
    assert lines[0] == "gender,email_provider,count"
    assert sorted(lines[1:]) == sorted(["female, a.org,2", ',"",1', "male,,3"])


def test_partitioned_parquet_one_file_per_folder(spark, tmp_path):
    rows = [("female", "s1", i) for i in range(5)] + [("male", "s1", 9), ("male", "", 7), ("male", None, 8), ("", "s2", 1)]
    df = spark.createDataFrame(rows, "gender string, state string, n int").repartition(4)
    out = str(tmp_path / "parquet")
    write_partitioned(df, out, ["gender", "state"])
    leaves = {}
    for f in glob.glob(os.path.join(out, "*", "*", "*.parquet")):
        leaves.setdefault(os.path.dirname(f), []).append(f)
    assert all(len(v) == 1 for v in leaves.values())
    names = {os.path.relpath(k, out) for k in leaves}
    assert names == {
        "gender=female/state=s1",
        "gender=male/state=s1",
        "gender=male/state=__HIVE_DEFAULT_PARTITION__",
        "gender=__HIVE_DEFAULT_PARTITION__/state=s2",
    }
    assert spark.read.parquet(out).count() == len(rows)


def test_json_lines_write_nulls(spark, tmp_path):
    df = spark.createDataFrame([(1, None, 3), (2, "x", None)], "line_id long, a string, b int")
    out = str(tmp_path / "json")
    write_json_lines(df, out)
    write_json_lines(df, out)
    records = [json.loads(line) for f in glob.glob(os.path.join(out, "*.json")) for line in open(f, encoding="utf-8")]
    assert sorted(records, key=lambda r: r["line_id"]) == [{"line_id": 1, "a": None, "b": 3}, {"line_id": 2, "a": "x", "b": None}]
    assert all(list(r) == ["line_id", "a", "b"] for r in records)


def test_html_pages_one_file_per_page(spark, tmp_path):
    pages = spark.createDataFrame([(0, "<html>0</html>"), (1, "<html>1</html>")], "page_no long, html string")
    out = str(tmp_path / "html")
    write_html_pages(pages, out)
    for n in (0, 1):
        files = glob.glob(os.path.join(out, f"page_no={n}", "part-*"))
        assert len(files) == 1
        assert open(files[0], encoding="utf-8").read().strip() == f"<html>{n}</html>"
