"""Text parsing and classification expressions."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_API_HOST = "https://graph.example.com"

# Usage categories of activity operations: the first case-sensitive substring that
# the operation contains decides; anything else (null included) is "Autre".
OPERATION_RULES: list[tuple[tuple[str, ...], str]] = [
    (("Refresh",), "Refresh"),
    (("View",), "Consultation"),
    (("Export",), "Export"),
    (("Get",), "API Read"),
    (("Create", "Update", "Delete"), "API Write"),
]
OPERATION_FALLBACK = "Autre"

# Endpoint categories: the first group with a fragment contained in the request
# URI (compared ignoring case) wins; "Other" otherwise, "Unknown" for empty input.
ENDPOINT_RULES: list[tuple[str, tuple[str, ...]]] = [
    ("Identity", ("/users", "/groups", "/applications", "/servicePrincipals", "/directoryRoles")),
    ("Mail", ("/messages", "/sendMail", "/mailFolders")),
    ("Calendar", ("/calendars", "/events", "/contacts")),
    ("Files", ("/drive", "/sites")),
    ("Teams", ("/teams", "/chats", "/channels")),
    ("Reports", ("/reports",)),
    ("Security", ("/auditLogs", "/security")),
]

# The shorter rule set of the API-call model, which lacks a few fragments.
MODEL_ENDPOINT_RULES: list[tuple[str, tuple[str, ...]]] = [
    ("Identity", ("/users", "/groups", "/applications", "/servicePrincipals", "/directoryRoles")),
    ("Mail", ("/messages", "/sendMail")),
    ("Calendar", ("/calendars", "/contacts")),
    ("Files", ("/drive",)),
    ("Teams", ("/teams", "/chats", "/channels")),
    ("Reports", ("/reports",)),
    ("Security", ("/auditLogs",)),
]

WRITE_METHODS = ("POST", "PUT", "PATCH", "DELETE")

GUID_PATTERN = "[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}"


def col_(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_whole_number(c: str | Column, type_: str = "bigint") -> Column:
    """Text holding a whole number (optional sign, surrounding spaces) to a number, else null."""
    c = col_(c)
    return F.when(c.rlike(r"^ *[+-]?[0-9]+ *$"), F.trim(c).try_cast(type_))


def is_blank(c: str | Column) -> Column:
    c = col_(c)
    return c.isNull() | (F.trim(c) == "")


def classify_operation(c: str | Column, rules=OPERATION_RULES, fallback: str = OPERATION_FALLBACK) -> Column:
    """Usage category of an activity operation (first matching substring, case-sensitive)."""
    c = col_(c)
    expr = None
    for fragments, label in rules:
        cond = None
        for frag in fragments:
            hit = c.contains(frag)
            cond = hit if cond is None else (cond | hit)
        cond = F.coalesce(cond, F.lit(False))
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(fallback))


def normalize_endpoint(c: str | Column, api_host: str = DEFAULT_API_HOST) -> Column:
    """Endpoint template of a request URI.

    In order: drop a leading ``{api_host}/v<digits or dots>`` (ignoring case; beta
    URIs keep host and version), cut the query string, replace GUIDs by ``{id}``,
    drop ``(period='...')`` and strip trailing slashes.  Null or empty input gives null.
    """
    c = col_(c)
    out = F.regexp_replace(c, "^(?i)" + re.escape(api_host) + "/v[0-9.]+", "")
    out = F.regexp_replace(out, r"(?s)\?.*$", "")
    out = F.regexp_replace(out, GUID_PATTERN, "{id}")
    out = F.regexp_replace(out, r"\(period='[^']*'\)", "")
    out = F.regexp_replace(out, "/+$", "")
    return F.when(c.isNull() | (c == ""), F.lit(None).cast("string")).otherwise(out)


def classify_endpoint(c: str | Column, rules=ENDPOINT_RULES) -> Column:
    """Endpoint category of a request URI, matched ignoring case on the whole URI."""
    c = col_(c)
    low = F.lower(c)
    expr = F.when(c.isNull() | (c == ""), F.lit("Unknown"))
    for label, fragments in rules:
        cond = None
        for frag in fragments:
            hit = low.contains(frag.lower())
            cond = hit if cond is None else (cond | hit)
        expr = expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit("Other"))


def replace_literals(c: str | Column, rewrites: Sequence[tuple[str, str]], ignore_case: bool = False) -> Column:
    """Apply literal (from, to) replacements in order, each to the previous result."""
    out = col_(c)
    for old, new in rewrites:
        if ignore_case:
            pattern = "(?i)" + re.escape(old)
            out = F.regexp_replace(out, pattern, new.replace("\\", "\\\\").replace("$", "\\$"))
        else:
            out = F.replace(out, F.lit(old), F.lit(new))
    return out


def percent_encode_uri(c: str | Column) -> Column:
    """Percent-encode a path as a URI: unreserved and reserved ASCII kept, the rest as %XX of UTF-8.

    ``url_encode`` encodes form-style (space as ``+``, reserved characters escaped),
    so the reserved set, ``~`` and ``*`` are put back and ``+`` becomes ``%20``.
    """
    out = F.url_encode(col_(c))
    out = F.replace(out, F.lit("+"), F.lit("%20"))
    # Reserved and unreserved characters that a URI keeps as they are.
    for ch in ":/?#[]@!$&'()*+,;=~":
        out = F.replace(out, F.lit("%" + format(ord(ch), "02X")), F.lit(ch))
    return out
