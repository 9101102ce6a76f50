"""Readers: CSV bound by header name, optional tables, tabular results and landed pages."""

from __future__ import annotations

import datetime as dt
import json
import os
import uuid

from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, LongType, StringType, StructField, StructType, TimestampType

from vigilo.plans import api_calls, directory
from vigilo.session import shared_dir
from vigilo.sources.files import read_optional, read_typed_csv, write_csv
from vigilo.sources.pages import landed_records, record_copies
from vigilo.sources.tables import read_table
from vigilo.sources.tabular import read_tabular, small_documents

SCHEMA = StructType([StructField("id", StringType()), StructField("creation_time", TimestampType()),
                     StructField("is_success", BooleanType()), StructField("count", LongType())])


def _folder(spark):
    path = f"{shared_dir(spark)}/test-files-{uuid.uuid4().hex}"
    os.makedirs(path, exist_ok=True)
    return path


def test_csv_binds_by_header_name(spark):
    folder = _folder(spark)
    # Made-up export: BOM, reordered and extra columns, doubled quotes, a line break, bad cells.
    text = ('﻿"note";"count";"is_success";"creation_time";"id"\n'
            '"x";"3";"True";"2026-11-01T10:00:00.000001Z";"a""b"\n'
            '"y";"n/a";"False";"not a time";"line\nbreak"\n'
            '"z";"";"";"";""\n')
    with open(os.path.join(folder, "export.csv"), "w", encoding="utf-8") as fh:
        fh.write(text)
    rows = read_typed_csv(spark, folder, SCHEMA, sep=";").collect()
    assert [tuple(r) for r in rows] == [
        ('a"b', dt.datetime(2026, 11, 1, 10, 0, 0, 1), True, 3),
        ("line\nbreak", None, False, None),
        (None, None, None, None),
    ]


def test_missing_and_header_only_files_give_empty_tables(spark):
    folder = _folder(spark)
    missing = read_typed_csv(spark, folder + "/absent", SCHEMA)
    assert missing.count() == 0 and missing.schema == SCHEMA
    with open(os.path.join(folder, "h.csv"), "w") as fh:
        fh.write('"id","creation_time"\n')
    header_only = read_typed_csv(spark, folder, SCHEMA)
    assert header_only.count() == 0 and [f.name for f in header_only.schema] == [f.name for f in SCHEMA]
    assert read_optional(spark, folder + "/absent", SCHEMA).count() == 0


def test_csv_round_trip_of_the_activity_window(spark, small_root):
    from vigilo.plans import activity

    rows = activity.activity_window_export(spark, small_root)
    out = f"{shared_dir(spark)}/test-window-{uuid.uuid4().hex}"
    write_csv(rows, out)
    schema = rows.schema
    back = read_typed_csv(spark, out, schema)
    norm = [F.when(F.col(f.name) != "", F.col(f.name)) if isinstance(f.dataType, StringType) else F.col(f.name)
            for f in schema.fields]
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, rows.select(*norm).collect()))


def test_tabular_result_round_trip(spark, small_root):
    raw = read_table(spark, small_root, "api_calls")
    cols = ["duration_ms", "request_id", "time_generated", "app_id", "user_id", "request_uri", "request_method",
            "response_status_code", "ip_address", "user_agent", "resource_tenant_id", "operation_id"]
    text = [F.date_format(c, "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'") if c == "time_generated" else F.col(c) for c in cols]
    doc = raw.groupBy(F.to_date("time_generated")).agg(F.collect_list(F.array(*text)).alias("rows")).select(
        F.array(F.struct(F.array(*[F.struct(F.lit(c).alias("name")) for c in cols]).alias("columns"),
                         "rows")).alias("tables"))
    out = f"{shared_dir(spark)}/test-tabular-{uuid.uuid4().hex}"
    doc.write.json(out)
    got = api_calls.calls_from_tabular(read_tabular(spark, out))
    want = api_calls.typed_calls(raw.drop("ingested_at"))
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))


def test_tabular_result_with_a_long_document(spark):
    # Made-up calls: one document of 16 MB, whose rows would fill the memory if each carried the whole of it.
    folder, n = _folder(spark), 8000
    rows = [[str(i), "agent " * 330] for i in range(n)]
    with open(f"{folder}/day.json", "w") as fh:
        fh.write(json.dumps({"tables": [{"columns": [{"name": "request_id"}, {"name": "user_agent"}], "rows": rows}]}))
    got = read_tabular(spark, folder).agg(F.count_distinct(F.col("m")["request_id"]), F.sum(F.length(F.col("m")["user_agent"])))
    assert tuple(got.first()) == (n, n * 1980)


def test_long_documents_are_cut_between_rows():
    # Made-up results: brackets, quotes and line ends inside texts, a second table, columns after the rows,
    # a broken line, a list of documents.
    names = [{"name": "a", "type": "x[]"}, {"name": "b"}]
    rows = [["],[", None], ['"rows":[["', "\\"], ["]" * 5000, '\\"]}'], ["\n", 7], ["é{", "}"], []]
    docs = [{"tables": [{"name": "rows", "columns": names, "rows": rows}, {"columns": names, "rows": [["no", "no"]]}], "rows": [["no"]]},
            {"tables": [{"rows": rows[:3], "columns": names}]}, {"tables": [{"columns": names, "rows": []}]}, {"tables": []}]
    for indent in (None, (",", ":")):
        lines = [json.dumps(d, separators=indent) for d in docs]
        text = "\n".join([lines[0], lines[0][:lines[0].index('"rows": [[' if indent is None else '"rows":[[') + 25], f"[{lines[1]}, {lines[2]}]", lines[3]])
        got = [json.loads(d)["tables"][0] for d in small_documents(text.split("]"), n_rows=2)]
        assert all(t["columns"] == names for t in got)
        assert [r for t in got for r in t["rows"]] == rows + [rows[0]] + rows[:3]
        assert max(len(t["rows"]) for t in got[:3]) == 2


def test_page_records_keep_the_latest_copy(spark):
    # Made-up pages: the same user on two pages fetched at different times.
    rec = "struct<id:string,display_name:string,user_principal_name:string,mail:string,job_title:string," \
          "department:string,account_enabled:boolean>"
    schema = f"page_id string, resource string, fetched_at timestamp, value array<{rec}>"
    t = dt.datetime(2026, 11, 30)
    pages = spark.createDataFrame([
        ("p1", "users", t, [("u1", "Old", None, None, None, "Sales", True), ("u2", "B", None, None, None, None, None)]),
        ("p2", "users", t + dt.timedelta(hours=1), [("u1", "New", None, None, None, "Ops", False)]),
        ("p3", "users", t, []),
        ("p4", "groups", t, [("u9", "x", None, None, None, None, None)]),
    ], schema)
    got = {r["id"]: (r["display_name"], r["department"]) for r in directory.directory_users_of(pages).collect()}
    assert got == {"u1": ("New", "Ops"), "u2": ("B", None)}


def test_landed_records_under_any_key(spark):
    # Made-up pages: each service names its records differently, and one page is an array.
    pages = {"users/1": '{"value": [{"id": "a", "mail": "x"}, null, {"id": "a"}]}', "users/2": '{"value": []}', "users/3": "not json",
             "items/1": '{"value": [], "itemEntities": [{"id": "b", "size": {"mb": 3}}]}', "items/2": '{"items": [{"id": 7}, {"name": "n"}]}',
             "capacities/1": '[{"id": "c", "admins": ["p", "q"]}]'}
    folder = _folder(spark)
    for name, text in pages.items():
        resource, page = name.split("/")
        os.makedirs(f"{folder}/resource={resource}", exist_ok=True)
        with open(f"{folder}/resource={resource}/{page}.json", "w") as fh:
            fh.write(text)
    records = landed_records(spark, folder)
    assert {(r["resource"], r["record_id"], r["copies"]) for r in record_copies(records).collect()} == {
        ("users", "a", 2), ("items", "b", 1), ("items", "7", 1), ("items", None, 1), ("capacities", "c", 1)}
    assert records.select(F.try_variant_get("record", "$.size.mb", "int").alias("mb")).where("mb IS NOT NULL").first()["mb"] == 3
    assert record_copies(landed_records(spark, folder, keys=["items"])).where("resource = 'users'").count() == 0
