"""Five customers, made up for the test, and the totals that each persona sees, worked out by hand."""

from __future__ import annotations

import datetime as dt
import os
import uuid

import pytest

from vigilo.plans import sharing
from vigilo.session import shared_dir

A1, A2 = "advisor1@bank.example.com", "advisor2@bank.example.com"
INS, WEALTH = "analyst@insure.example.com", "manager@wealth.example.com"

CUSTOMERS = [("K1", "PREMIUM", A1), ("K2", "STANDARD", A1), ("K3", "PREMIUM", A2), ("K4", "YOUNG", A2), ("K5", "PREMIUM", A2)]
ACCOUNTS = [("H1", "K1", "CHECKING", 100.0), ("H2", "K1", "LOAN", -40.0), ("H3", "K2", "SAVINGS", 300.0),
            ("H4", "K3", "CHECKING", 25.0), ("H5", "K4", "CHECKING", 10.0)]
PORTFOLIOS = [("W1", "K1", "BONDS", 1000.0), ("W2", "K3", "EQUITY", 500.0), ("W3", "K3", "BONDS", 70.0)]
INSURANCE_BRIDGE = ["K1", "K2", "K3"]
WEALTH_BRIDGE = ["K1", "K3"]
CONTRACTS = [("P1", "K1", "AUTO", 60.0), ("P2", "K2", "HOME", 30.0), ("P3", "K2", "LIFE", 200.0), ("P4", "K3", "AUTO", 90.0)]
CLAIMS = [("Q1", "P1", "OPEN"), ("Q2", "P3", "CLOSED"), ("Q3", "P3", "OPEN")]


@pytest.fixture(scope="module")
def sample(spark):
    root = f"{shared_dir(spark)}/golden-{uuid.uuid4().hex}"
    os.makedirs(root, exist_ok=True)
    tables = {
        "customers": (
            [(cid, f"Customer {cid[1:]}", "North", seg, adv, None, None, None) for cid, seg, adv in CUSTOMERS],
            "customer_id string, name string, region string, segment string, advisor_email string, email string, "
            "phone string, monthly_income decimal(12,2)"),
        "holdings": (
            [(h, c, "bank", p, a, "EUR") for h, c, p, a in ACCOUNTS]
            + [(h, c, "wealth", p, a, "EUR") for h, c, p, a in PORTFOLIOS],
            "holding_id string, customer_id string, domain string, product_type string, amount double, currency string"),
        "consent_bridge": (
            [(f"BRG-{i}", c, "insurance", True, "FULL", None) for i, c in enumerate(INSURANCE_BRIDGE)]
            + [(f"WBRG-{i}", c, "wealth", True, None, "PREMIUM") for i, c in enumerate(WEALTH_BRIDGE)],
            "bridge_id string, customer_id string, domain string, consent boolean, sharing_scope string, tier string"),
        "contracts": (
            [(k, c, t, t.title(), p, "ACTIVE", dt.date(2024, 1, 1), None) for k, c, t, p in CONTRACTS],
            "contract_id string, customer_id string, contract_type string, product_label string, premium double, "
            "status string, start_date date, end_date date"),
        "claims": (
            [(k, c, dt.date(2025, 1, 1), "DAMAGE", 100.0, s) for k, c, s in CLAIMS],
            "claim_id string, contract_id string, claim_date date, claim_type string, amount double, status string"),
        "entitlements": (
            [(adv, cid, "bank") for cid, _, adv in CUSTOMERS] + [(INS, c, "insurance") for c in INSURANCE_BRIDGE]
            + [(WEALTH, c, "wealth") for c in WEALTH_BRIDGE],
            "user_email string, customer_id string, domain string"),
    }
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{root}/{name}.parquet")
    return root


def _ids(df):
    return sorted(r[0] for r in df.collect())


@pytest.mark.parametrize("who,role,customers,accounts,balance,contracts,premium,claims", [
    (A1, "advisor", ["K1", "K2"], 3, 360.0, 3, 290.0, 3),
    (A2, "advisor", ["K3", "K4", "K5"], 2, 35.0, 1, 90.0, 0),
    (INS, "insurance", INSURANCE_BRIDGE, None, None, 4, 380.0, 3),
    ("admin@example.com", "admin", [c for c, _, _ in CUSTOMERS], 5, 395.0, 4, 380.0, 3),
])
def test_persona_totals(spark, sample, who, role, customers, accounts, balance, contracts, premium, claims):
    assert _ids(sharing.visible_customers(spark, sample, who, [role])) == customers
    row = [r for r in sharing.persona_totals(spark, sample).collect() if (r["principal"], r["role"]) == (who, role)]
    assert len(row) == 1
    got = row[0]
    assert (got["customers"], got["accounts"], got["contracts"], got["claims"]) == (
        len(customers), accounts, contracts, claims)
    assert got["total_premium"] == pytest.approx(premium)
    assert (got["total_balance"] is None) if balance is None else got["total_balance"] == pytest.approx(balance)


def test_unknown_role_sees_nothing(spark, sample):
    assert sharing.visible_customers(spark, sample, A1, ["auditor"]).count() == 0
    assert sharing.secured_claims(spark, sample, A1, ["auditor"]).count() == 0


def test_insurance_measures(spark, sample):
    r = sharing.insurance_measures(spark, sample).first()
    assert (r["active_contracts"], r["open_claims"], r["customers_with_open_claim"]) == (4, 2, 2)
    assert r["total_premium"] == pytest.approx(380.0)
    assert r["claim_rate"] == pytest.approx(2 / 4)


def test_isolation_has_no_overlap_or_uncovered_customer(spark, sample):
    findings = {r["finding"] for r in sharing.isolation_report(spark, sample).collect()}
    assert "overlap" not in findings and "uncovered" not in findings


def test_contracts_per_consenting_premium_customer(spark, sample):
    got = {r["customer_id"]: r["contracts"] for r in sharing.contracts_per_premium_customer(spark, sample).collect()}
    assert got == {"K1": 1, "K3": 1}


def test_assets_per_customer(spark, sample):
    got = {r["customer_id"]: r["total_assets"] for r in sharing.assets_by_customer(spark, sample).collect()}
    assert got == {"K1": 1000.0, "K3": 570.0}
    wealth = {r["customer_id"] for r in sharing.assets_by_customer(spark, sample, WEALTH, ["wealth"]).collect()}
    assert wealth == {"K1", "K3"}
