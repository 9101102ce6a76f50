"""Column functions on small made-up rows, including odd ones."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from vigilo.functions.dates import french_day_name, french_month_name, iso_weekday
from vigilo.functions.text import (
    MODEL_ENDPOINT_RULES, classify_endpoint, classify_operation, normalize_endpoint, parse_whole_number,
    percent_encode_uri, replace_literals,
)
from vigilo.plans.sharing import income_band

GUID = "1B4E28BA-2FA1-11D2-883F-0016D3CCA427"


def one(spark, expr, value, schema="v string"):
    return spark.createDataFrame([(value,)], schema).select(expr.alias("out")).first()["out"]


@pytest.mark.parametrize("uri,expected", [
    ("https://graph.example.com/v1.0/users", "/users"),
    (f"https://graph.example.com/V1.0/users/{GUID}/messages?$top=5", "/users/{id}/messages"),
    (f"https://GRAPH.example.com/v1.0/groups/{GUID.lower()}/members/{GUID}/", "/groups/{id}/members/{id}"),
    ("https://graph.example.com/v1.0/reports/getOffice365ActiveUserDetail(period='D7')", "/reports/getOffice365ActiveUserDetail"),
    ("https://graph.example.com/v1.0/me/events///", "/me/events"),
    ("https://graph.example.com/beta/users", "https://graph.example.com/beta/users"),
    ("/v1.0/users", "/v1.0/users"),
    ("", None),
    (None, None),
])
def test_normalize_endpoint(spark, uri, expected):
    assert one(spark, normalize_endpoint(F.col("v")), uri) == expected


@pytest.mark.parametrize("uri,expected", [
    (f"https://graph.example.com/v1.0/users/{GUID}/messages", "Identity"),
    ("https://graph.example.com/v1.0/me/MailFolders/inbox", "Mail"),
    ("https://graph.example.com/v1.0/me/events", "Calendar"),
    ("https://graph.example.com/v1.0/sites/root", "Files"),
    ("https://graph.example.com/v1.0/teams/x/channels", "Teams"),
    ("https://graph.example.com/v1.0/reports/x", "Reports"),
    ("https://graph.example.com/v1.0/security/alerts", "Security"),
    ("https://graph.example.com/v1.0/organization", "Other"),
    ("", "Unknown"),
    (None, "Unknown"),
])
def test_classify_endpoint(spark, uri, expected):
    assert one(spark, classify_endpoint(F.col("v")), uri) == expected


def test_model_rules_lack_some_fragments(spark):
    assert one(spark, classify_endpoint(F.col("v"), MODEL_ENDPOINT_RULES), "https://h/v1.0/me/events") == "Other"


@pytest.mark.parametrize("op,expected", [
    ("GetRefreshHistory", "Refresh"), ("ExportReport", "Export"), ("ViewReport", "Consultation"),
    ("viewreport", "Autre"), ("GetDatasets", "API Read"), ("UpdateDatasource", "API Write"),
    ("DeleteReport", "API Write"), ("ShareReport", "Autre"), (None, "Autre"),
])
def test_classify_operation(spark, op, expected):
    assert one(spark, classify_operation(F.col("v")), op) == expected


@pytest.mark.parametrize("text,expected", [
    ("200", 200), (" 404 ", 404), ("+7", 7), ("-3", -3), ("-", None), ("", None), (None, None), ("4.5", None),
    ("12a", None), ("99999999999999999999", None),
])
def test_parse_whole_number(spark, text, expected):
    assert one(spark, parse_whole_number(F.col("v"), "bigint"), text) == expected


@pytest.mark.parametrize("income,expected", [
    (None, None), (0, "< 2K€"), (1999.99, "< 2K€"), (2000, "2K - 4K€"), (4000, "4K - 7K€"),
    (7000, "7K - 10K€"), (9999.99, "7K - 10K€"), (10000, "> 10K€"), (250000, "> 10K€"),
])
def test_income_band(spark, income, expected):
    value = None if income is None else float(income)
    assert one(spark, income_band(F.col("v").cast("decimal(12,2)")), value, "v double") == expected


def test_calendar_names(spark):
    row = spark.createDataFrame([("2026-09-21",), ("2026-08-16",)], "d string").select(
        F.to_date("d").alias("d")).select(
        french_day_name(F.col("d")).alias("day"), french_month_name(F.col("d")).alias("month"),
        iso_weekday(F.col("d")).alias("iso")).collect()
    assert [tuple(r) for r in row] == [("lundi", "septembre", 1), ("dimanche", "août", 7)]


def test_percent_encode_uri(spark):
    path = "/Finance/Été 2026/a+b~c*d(e)&f;g=h%"
    assert one(spark, percent_encode_uri(F.col("v")), path) == "/Finance/%C3%89t%C3%A9%202026/a+b~c*d(e)&f;g=h%25"


def test_replace_literals_in_order_and_literal(spark):
    out = one(spark, replace_literals(F.col("v"), [("a.b", "x$1"), ("x$1", "Z")]), "a.b and aXb")
    assert out == "Z and aXb"
    out = one(spark, replace_literals(F.col("v"), [("@EXAMPLE.com", "@example.net")], ignore_case=True),
              "A@example.COM; b@Example.com")
    assert out == "A@example.net; b@example.net"
    assert one(spark, replace_literals(F.col("v"), [("a", "b")]), None) is None
