"""Row and column security laws on the sharing tables."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from vigilo.plans import sharing
from vigilo.sources.tables import read_table


@pytest.fixture(scope="module")
def tables(spark, small_root):
    return sharing.load(spark, small_root)


def _ids(df, col="customer_id"):
    return {r[0] for r in df.select(col).collect()}


def _some_advisor(tables):
    return tables.customers.filter(F.col("advisor_email").isNotNull()).orderBy("customer_id").first()["advisor_email"]


def test_admin_sees_everything(tables):
    assert _ids(sharing.secure_customers(tables, None, "admin")) == _ids(tables.customers)
    assert sharing.secure_contracts(tables, None, "admin").count() == tables.contracts.count()
    assert sharing.secure_claims(tables, None, "admin").count() == tables.claims.count()
    assert sharing.secure_holdings(tables, None, "admin").count() == tables.holdings.count()


@pytest.mark.parametrize("roles", [["nobody"], [], ["Advisor "]])
def test_unknown_role_or_principal_sees_nothing(tables, roles):
    who = "nobody@example.org"
    assert sharing.secure_customers(tables, who, roles).count() == 0
    assert sharing.secure_contracts(tables, who, roles).count() == 0
    assert sharing.secure_claims(tables, who, roles).count() == 0
    assert sharing.secure_holdings(tables, who, roles).count() == 0


@pytest.mark.parametrize("roles", [["advisor"], ["insurance"], ["wealth"], ["entitled"], ["advisor", "wealth"]])
def test_visible_and_hidden_partition_the_customers(spark, small_root, tables, roles):
    who = _some_advisor(tables)
    visible = _ids(sharing.visible_customers(spark, small_root, who, roles))
    hidden = _ids(sharing.hidden_customers(spark, small_root, who, roles))
    assert not visible & hidden
    assert visible | hidden == _ids(tables.customers)


def test_children_follow_their_parents(tables):
    who = _some_advisor(tables)
    for roles in (["advisor"], ["insurance"], ["wealth", "entitled"]):
        customers = _ids(sharing.secure_customers(tables, who, roles))
        contracts = sharing.secure_contracts(tables, who, roles, hide_columns=False)
        assert _ids(contracts) <= customers
        claims = sharing.secure_claims(tables, who, roles)
        assert _ids(claims, "contract_id") <= _ids(contracts, "contract_id")


def test_advisor_sees_own_customers_without_premium(tables):
    who = "  " + _some_advisor(tables).upper() + " "
    own = _ids(tables.customers.filter(F.lower(F.trim("advisor_email")) == who.strip().lower()))
    assert _ids(sharing.secure_customers(tables, who, "advisor")) == own
    assert "premium" not in sharing.secure_contracts(tables, who, ["advisor"]).columns
    assert "premium" in sharing.secure_contracts(tables, who, ["advisor", "insurance"]).columns


def test_insurance_requires_consent_and_is_denied_accounts(tables):
    consenting = _ids(tables.consent_bridge.filter((F.lower("domain") == "insurance") & F.col("consent")))
    visible = _ids(sharing.secure_customers(tables, None, "insurance"))
    assert visible == consenting & _ids(tables.customers)
    loose = _ids(sharing.secure_customers(tables, None, "insurance", require_consent=False))
    assert visible <= loose
    assert sharing.secure_holdings(tables, None, ["insurance"]).count() == 0


def test_roles_combine_by_union(tables):
    who = _some_advisor(tables)
    a = _ids(sharing.secure_customers(tables, who, "advisor"))
    w = _ids(sharing.secure_customers(tables, who, "wealth"))
    assert _ids(sharing.secure_customers(tables, who, ["advisor", "wealth"])) == a | w


def test_persona_totals_agree_with_the_secured_tables(spark, small_root, tables):
    totals = {(r["principal"], r["role"]): r for r in sharing.persona_totals(spark, small_root).collect()}
    for (who, role), row in list(totals.items())[:4]:
        roles = [role]
        assert row["customers"] == sharing.secure_customers(tables, who, roles).count()
        assert row["contracts"] == sharing.secure_contracts(tables, who, roles, hide_columns=False).count()
        assert row["claims"] == sharing.secure_claims(tables, who, roles).count()
        if role == "insurance":
            assert row["accounts"] is None
        else:
            bank = sharing.secure_holdings(tables, who, roles).filter(F.lower("domain") == "bank")
            assert row["accounts"] == bank.count()


def test_remap_replaces_only_mapped_identities(spark, small_root):
    ents = read_table(spark, small_root, "entitlements")
    first = ents.filter(F.col("user_email").isNotNull()).first()["user_email"]
    # A made-up mapping for the test.
    mapping = spark.createDataFrame([(" " + first.upper(), "real.person@example.net")], "old_email string, new_email string")
    out = sharing.remap(ents, "user_email", mapping)
    assert out.count() == ents.count()
    changed = out.filter(F.col("user_email") == "real.person@example.net").count()
    assert changed == ents.filter(F.lower(F.trim("user_email")) == first.strip().lower()).count()
    assert sorted(map(tuple, sharing.remap(ents, "user_email", sharing.mapping_frame(spark, [])).collect())) == \
        sorted(map(tuple, ents.collect()))
