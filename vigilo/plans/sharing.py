"""Cross-domain data sharing: row and column security over bank, insurance and wealth tables.

A role's row filter on customers flows from parent to child: customers to
holdings, contracts and bridge rows, then contracts to claims.  Visible keys stay
distributed DataFrames and are applied with semi-joins; nothing is collected.

These secured DataFrames are a query-side guard: a caller who can read the
underlying files can bypass them, so storage permissions must deny direct access.
Unknown roles see nothing (fail closed).
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vigilo.functions.stats import bucketize, count_where
from vigilo.session import run_dir
from vigilo.sources.tables import read_table, stored

SHARING_TABLES = ("customers", "holdings", "consent_bridge", "contracts", "claims", "entitlements")
ROLES = ("advisor", "insurance", "wealth", "entitled", "admin")

# Holding domains each role may read (admin reads all).
ROLE_DOMAINS = {"advisor": ("bank",), "entitled": ("bank", "wealth"), "wealth": ("wealth",), "insurance": ()}

# Entitlement domain of a principal and the role it is given for that domain.
DOMAIN_ROLE = {"bank": "advisor", "insurance": "insurance", "wealth": "wealth"}

ADMIN_PERSONA = "admin@example.com"

# Monthly income bands, upper bounds exclusive; the last band has no upper bound.
INCOME_BANDS = [(2000, "< 2K€"), (4000, "2K - 4K€"), (7000, "4K - 7K€"), (10000, "7K - 10K€")]
TOP_INCOME_BAND = "> 10K€"


@dataclass(frozen=True)
class Tables:
    customers: DataFrame
    holdings: DataFrame
    consent_bridge: DataFrame
    contracts: DataFrame
    claims: DataFrame
    entitlements: DataFrame


def load(spark: SparkSession, root: str) -> Tables:
    return Tables(*[read_table(spark, root, n) for n in SHARING_TABLES])


def email(c: str | Column) -> Column:
    """E-mail as compared: trimmed, lower case."""
    return F.lower(F.trim(F.col(c) if isinstance(c, str) else c))


def _roles(roles) -> list[str]:
    if isinstance(roles, str):
        roles = [roles]
    return [r.strip().lower() for r in roles]


def _bridge_members(t: Tables, domain: str, require_consent: bool = True) -> DataFrame:
    rows = t.consent_bridge.filter(F.lower("domain") == domain)
    if require_consent:
        rows = rows.filter(F.col("consent"))
    return rows.select("customer_id")


def visible_keys(t: Tables, principal: str | None, roles, require_consent: bool = True) -> DataFrame | None:
    """Customer ids visible under the roles (union of roles); None means every customer (admin)."""
    roles = _roles(roles)
    if "admin" in roles:
        return None
    who = F.lower(F.trim(F.lit(principal))) if principal is not None else F.lit(None).cast("string")
    parts = []
    for role in roles:
        if role == "advisor":
            parts.append(t.customers.filter(email("advisor_email") == who).select("customer_id"))
        elif role == "insurance":
            parts.append(_bridge_members(t, "insurance", require_consent))
        elif role == "wealth":
            members = _bridge_members(t, "wealth", require_consent)
            premium = t.customers.filter(F.lower("segment") == "premium").select("customer_id")
            parts.append(premium.join(members, "customer_id", "left_semi"))
        elif role == "entitled":
            parts.append(t.entitlements.filter(email("user_email") == who).select("customer_id"))
    if not parts:
        return t.customers.select("customer_id").filter(F.lit(False))
    keys = parts[0]
    for p in parts[1:]:
        keys = keys.unionByName(p)
    return keys


def secure_customers(t: Tables, principal, roles, require_consent: bool = True) -> DataFrame:
    keys = visible_keys(t, principal, roles, require_consent)
    if keys is None:
        return t.customers
    return t.customers.join(keys, "customer_id", "left_semi")


def visible_customers(spark: SparkSession, root: str, principal: str | None = None,
                      roles: Sequence[str] | str = ("admin",), require_consent: bool = True) -> DataFrame:
    t = load(spark, root)
    return secure_customers(t, principal, roles, require_consent).select("customer_id", "name", "region", "segment")


def hidden_customers(spark: SparkSession, root: str, principal: str | None = None,
                     roles: Sequence[str] | str = ("admin",)) -> DataFrame:
    t = load(spark, root)
    visible = secure_customers(t, principal, roles).select("customer_id")
    return t.customers.join(visible, "customer_id", "left_anti").select("customer_id", "segment")


def premium_hidden(roles) -> bool:
    roles = _roles(roles)
    return "advisor" in roles and "insurance" not in roles and "admin" not in roles


CONTRACT_FIELDS = ["contract_id", "customer_id", "contract_type", "product_label", "premium", "status",
                   "start_date", "end_date"]


def secure_contracts(t: Tables, principal, roles, hide_columns: bool = True) -> DataFrame:
    if "admin" in _roles(roles):
        out = t.contracts
    else:
        out = t.contracts.join(secure_customers(t, principal, roles).select("customer_id"), "customer_id",
                               "left_semi")
    cols = [c for c in CONTRACT_FIELDS if not (hide_columns and c == "premium" and premium_hidden(roles))]
    return out.select(*cols)


def secured_contracts(spark: SparkSession, root: str, principal: str | None = None,
                      roles: Sequence[str] | str = ("admin",)) -> DataFrame:
    return secure_contracts(load(spark, root), principal, roles)


def secure_claims(t: Tables, principal, roles) -> DataFrame:
    if "admin" in _roles(roles):
        out = t.claims
    else:
        contracts = secure_contracts(t, principal, roles, hide_columns=False).select("contract_id")
        out = t.claims.join(contracts, "contract_id", "left_semi")
    return out.select("claim_id", "contract_id", "claim_date", "claim_type", "amount", "status")


def secured_claims(spark: SparkSession, root: str, principal: str | None = None,
                   roles: Sequence[str] | str = ("admin",)) -> DataFrame:
    return secure_claims(load(spark, root), principal, roles)


def secure_holdings(t: Tables, principal, roles) -> DataFrame:
    roles = _roles(roles)
    if "admin" in roles:
        out = t.holdings
    else:
        domains = sorted({d for r in roles for d in ROLE_DOMAINS.get(r, ())})
        if not domains:
            out = t.holdings.filter(F.lit(False))
        else:
            keys = secure_customers(t, principal, roles).select("customer_id")
            out = t.holdings.filter(F.lower("domain").isin(*domains)).join(keys, "customer_id", "left_semi")
    return out.select("holding_id", "customer_id", "domain", "product_type", "amount", "currency")


def secured_holdings(spark: SparkSession, root: str, principal: str | None = None,
                     roles: Sequence[str] | str = ("admin",)) -> DataFrame:
    return secure_holdings(load(spark, root), principal, roles)


def assets(t: Tables, principal, roles) -> DataFrame:
    wealth = secure_holdings(t, principal, roles).filter(F.lower("domain") == "wealth")
    per = wealth.groupBy("customer_id").agg(F.count("*").alias("portfolios"),
                                            F.coalesce(F.sum("amount"), F.lit(0.0)).alias("total_assets"))
    return per.join(t.customers.select("customer_id", "name"), "customer_id", "inner").select(
        "customer_id", "name", "portfolios", "total_assets").orderBy(F.desc("total_assets"), "customer_id")


def assets_by_customer(spark: SparkSession, root: str, principal: str | None = None,
                       roles: Sequence[str] | str = ("admin",)) -> DataFrame:
    return assets(load(spark, root), principal, roles)


def contracts_per_customer(t: Tables, segment: str, principal, roles) -> DataFrame:
    visible = secure_customers(t, principal, roles).filter(
        F.lower(F.trim("segment")) == segment.strip().lower()).select("customer_id")
    return t.contracts.join(visible, "customer_id", "inner").groupBy("customer_id").agg(
        F.count("*").alias("contracts"))


def contracts_per_premium_customer(spark: SparkSession, root: str, segment: str = "PREMIUM",
                                   principal: str | None = None,
                                   roles: Sequence[str] | str = ("insurance",)) -> DataFrame:
    return contracts_per_customer(load(spark, root), segment, principal, roles)


def income_band(c: str | Column) -> Column:
    income = F.col(c) if isinstance(c, str) else c
    return bucketize(income, [b for b, _ in INCOME_BANDS], [lab for _, lab in INCOME_BANDS], TOP_INCOME_BAND)


def restricted_customers(customers: DataFrame) -> DataFrame:
    """Contact columns hidden, income replaced by its band (filter rows before calling)."""
    return customers.select("customer_id", "name", "region", "segment",
                            income_band("monthly_income").alias("income_band"))


def customer_income_view(spark: SparkSession, root: str) -> DataFrame:
    return restricted_customers(read_table(spark, root, "customers"))


def remap(df: DataFrame, column: str, mapping: DataFrame) -> DataFrame:
    """Replace identities in ``column`` using (old_email, new_email) rows, matching trimmed and lower case."""
    m = mapping.select(email("old_email").alias("__old"), F.col("new_email").alias("__new"))
    out = df.join(m, email(column) == F.col("__old"), "left")
    return out.withColumn(column, F.coalesce("__new", column)).select(*df.columns)


def mapping_frame(spark: SparkSession, mapping) -> DataFrame:
    if isinstance(mapping, DataFrame):
        return mapping
    return spark.createDataFrame([tuple(p) for p in mapping], "old_email string, new_email string")


def remap_principals(spark: SparkSession, root: str, mapping=()) -> DataFrame:
    """The entitlement table with placeholder e-mails replaced; see ``publish_remapped`` for both tables."""
    t = load(spark, root)
    return remap(t.entitlements, "user_email", mapping_frame(spark, mapping))


def publish_remapped(spark: SparkSession, root: str, mapping, entitlements_path: str, customers_path: str) -> None:
    """Apply the mapping to the entitlements and to customers.advisor_email, overwriting both outputs."""
    t = load(spark, root)
    m = mapping_frame(spark, mapping)
    remap(t.entitlements, "user_email", m).write.mode("overwrite").parquet(entitlements_path)
    remap(t.customers, "advisor_email", m).write.mode("overwrite").parquet(customers_path)


def publish_tables(spark: SparkSession, tables: dict[str, DataFrame], database: str,
                   shared_database: str) -> None:
    """Overwrite one managed table per input and (re)create a read-only view of it for the other domain."""
    base = run_dir(spark, "warehouse")
    for db in (database, shared_database):
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{db}` LOCATION '{base}/{db}.db'")
    for name, df in tables.items():
        df.write.mode("overwrite").saveAsTable(f"`{database}`.`{name}`")
        spark.sql(f"CREATE OR REPLACE VIEW `{shared_database}`.`{name}` AS SELECT * FROM `{database}`.`{name}`")


def load_sharing_tables(spark: SparkSession, root: str, database: str = "bank_domain",
                        shared_database: str = "insurance_domain") -> DataFrame:
    """Load the six sharing tables as managed tables, share them as views, and count their rows."""
    tables = {n: read_table(spark, root, n) for n in SHARING_TABLES}
    publish_tables(spark, tables, database, shared_database)
    counts = [spark.table(f"`{shared_database}`.`{n}`").agg(F.count("*").alias("row_count"))
              .select(F.lit(n).alias("table_name"), "row_count") for n in SHARING_TABLES]
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


def isolation(t: Tables) -> DataFrame:
    known = t.customers.select("customer_id")
    bank = t.entitlements.filter(F.lower("domain") == "bank").select(
        email("user_email").alias("p"), "customer_id").join(known, "customer_id", "left_semi")
    per = bank.groupBy("customer_id").agg(F.array_sort(F.collect_set("p")).alias("ps"))
    overlap = per.filter(F.size("ps") >= 2).select(F.lit("overlap").alias("finding"), "customer_id",
                                                   F.array_join("ps", ",").alias("principals"))
    uncovered = known.join(per, "customer_id", "left_anti").select(
        F.lit("uncovered").alias("finding"), "customer_id", F.lit("").alias("principals"))
    no_contract = per.join(t.contracts.select("customer_id"), "customer_id", "left_anti").select(
        F.lit("no_contract").alias("finding"), "customer_id", F.array_join("ps", ",").alias("principals"))
    return overlap.unionByName(uncovered).unionByName(no_contract)


def isolation_report(spark: SparkSession, root: str) -> DataFrame:
    return isolation(load(spark, root))


def visibility(t: Tables) -> DataFrame:
    """For every principal of the entitlements: visible customers out of all customers, and its domains."""
    known = t.customers.select("customer_id", F.lit(True).alias("__known"))
    ents = t.entitlements.select(email("user_email").alias("principal"), "customer_id",
                                 F.lower("domain").alias("domain")).filter(F.col("principal") != "")
    joined = ents.join(known, "customer_id", "left")
    total = t.customers.agg(F.count("*")).scalar()
    return joined.groupBy("principal").agg(
        F.count_distinct(F.when(F.col("__known"), F.col("customer_id"))).alias("visible_customers"),
        F.array_join(F.array_sort(F.collect_set("domain")), ",").alias("domains")).select(
        "principal", "visible_customers", total.alias("total_customers"), "domains")


def visibility_matrix(spark: SparkSession, root: str) -> DataFrame:
    return visibility(load(spark, root))


def _per_customer_facts(t: Tables) -> DataFrame:
    """Accounts, balance, contracts, premium and claims per known customer (each fact reduced first)."""
    acc = t.holdings.filter(F.lower("domain") == "bank").groupBy("customer_id").agg(
        F.count("*").alias("accounts"), F.sum("amount").alias("balance"))
    con = t.contracts.groupBy("customer_id").agg(F.count("*").alias("contracts"), F.sum("premium").alias("premium"))
    clm = t.claims.join(t.contracts.select("contract_id", "customer_id"), "contract_id").groupBy("customer_id") \
        .agg(F.count("*").alias("claims"))
    return (t.customers.select("customer_id").join(acc, "customer_id", "left").join(con, "customer_id", "left")
            .join(clm, "customer_id", "left"))


def _totals(rows: DataFrame, by: list[str], deny_accounts: bool = False, no_accounts: bool = False) -> DataFrame:
    accounts = F.coalesce(F.sum("accounts"), F.lit(0)).cast("bigint")
    balance = F.coalesce(F.sum("balance"), F.lit(0.0))
    if deny_accounts:
        accounts, balance = F.lit(None).cast("bigint"), F.lit(None).cast("double")
    elif no_accounts:
        accounts, balance = F.lit(0).cast("bigint"), F.lit(0.0)
    return rows.groupBy(*by).agg(
        F.count("customer_id").alias("customers"), accounts.alias("accounts"), balance.alias("total_balance"),
        F.coalesce(F.sum("contracts"), F.lit(0)).cast("bigint").alias("contracts"),
        F.coalesce(F.sum("premium"), F.lit(0.0)).alias("total_premium"),
        F.coalesce(F.sum("claims"), F.lit(0)).cast("bigint").alias("claims"))


def personas(t: Tables) -> DataFrame:
    role = F.coalesce(*[F.when(F.lower("domain") == d, F.lit(r)) for d, r in DOMAIN_ROLE.items()])
    return t.entitlements.select(email("user_email").alias("principal"), role.alias("role")).filter(
        F.col("role").isNotNull()).distinct()


def persona_totals_of(t: Tables) -> DataFrame:
    """Totals each persona sees, for all personas at once.

    Advisor visibility depends on the principal, so (principal, customer) pairs are
    joined to per-customer facts.  Insurance and wealth visibility do not, so their
    totals are computed once per role and joined to the personas on the role.
    """
    facts = _per_customer_facts(t)
    cols = ["principal", "role", "customers", "accounts", "total_balance", "contracts", "total_premium", "claims"]
    people = personas(t)
    adv_people = people.filter(F.col("role") == "advisor")
    pairs = t.customers.select(email("advisor_email").alias("principal"), "customer_id").join(
        adv_people.select("principal"), "principal", "left_semi")
    adv = _totals(pairs.join(facts, "customer_id", "left"), ["principal"])
    money = ("total_balance", "total_premium")
    adv = adv_people.join(adv, "principal", "left").select(
        "principal", "role",
        *[F.coalesce(F.col(c), F.lit(0)).cast("double" if c in money else "bigint").alias(c) for c in cols[2:]])
    parts = [adv]
    for role, kw in (("insurance", {"deny_accounts": True}), ("wealth", {"no_accounts": True})):
        keys = visible_keys(t, None, [role])
        tot = _totals(facts.join(keys, "customer_id", "left_semi").withColumn("role", F.lit(role)), ["role"], **kw)
        denied = ("accounts", "total_balance") if role == "insurance" else ()
        parts.append(people.filter(F.col("role") == role).join(tot, "role", "left").select("principal", "role", *[
            F.col(c) if c in denied else F.coalesce(F.col(c), F.lit(0)).cast("double" if c in money else "bigint").alias(c)
            for c in cols[2:]]))
    hold = t.holdings.filter(F.lower("domain") == "bank").agg(
        F.count("*").alias("a"), F.coalesce(F.sum("amount"), F.lit(0.0)).alias("b"))
    con = t.contracts.agg(F.count("*").alias("c"), F.coalesce(F.sum("premium"), F.lit(0.0)).alias("p"))
    admin = t.customers.agg(F.count("*").alias("customers")).select(
        F.lit(ADMIN_PERSONA).alias("principal"), F.lit("admin").alias("role"), "customers",
        hold.select("a").scalar().alias("accounts"), hold.select("b").scalar().alias("total_balance"),
        con.select("c").scalar().alias("contracts"), con.select("p").scalar().alias("total_premium"),
        t.claims.agg(F.count("*")).scalar().alias("claims"))
    parts.append(admin)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def persona_totals(spark: SparkSession, root: str) -> DataFrame:
    return persona_totals_of(load(spark, root))


def effective_access(members: DataFrame, grants: DataFrame, aliases: DataFrame) -> DataFrame:
    """Tables each principal may read; anything not listed is denied.

    ``members`` (principal, role), ``grants`` (role, table_name) permit lists and ``aliases`` (alias, source) shared
    tables, each with one source. An alias shows its source's rows, so it is readable only by a principal who may also
    read its source, and so on down to a table of its own. Aliases that lead in a circle or to a table without a grant
    are denied. ``depth`` is the number of aliases on the way.
    """
    direct = members.join(grants, "role").groupBy("principal", "table_name").agg(
        F.array_join(F.array_sort(F.collect_set("role")), ",").alias("via_roles"))
    granted = stored(direct.join(aliases.select(F.col("alias").alias("table_name"), F.col("source").alias("alias_of")),
                                 "table_name", "left"), "granted_tables")
    found, depth = granted.filter(F.col("alias_of").isNull()).withColumn("depth", F.lit(0)), 0
    readable = found
    while True:
        # Each round adds the aliases of what the last one added; in a circle no alias is ever the first.
        depth += 1
        sources = found.select("principal", F.col("table_name").alias("alias_of"))
        found = stored(granted.join(sources, ["principal", "alias_of"], "left_semi")
                       .select(*granted.columns, F.lit(depth).alias("depth")), "readable_aliases")
        if found.isEmpty():
            break
        readable = readable.unionByName(found)
    return readable.select("principal", "table_name", "via_roles", "alias_of", "depth", F.lit("read").alias("access"))


def store_access(stores: DataFrame) -> DataFrame:
    """``effective_access`` over data stores with nested ``tables`` and ``roles``; tables are named STORE/TABLE.

    A role holds in its own store. Only rules that permit reading a table that exists there count; e-mails compare as
    everywhere.
    """
    tables = stores.select("store", F.explode("tables").alias("t")).select(
        F.concat_ws("/", "store", "t.table_name").alias("table_name"),
        F.when(F.col("t.source_table").isNotNull(), F.concat_ws("/", "t.source_store", "t.source_table")).alias("source")).distinct()
    roles = stores.select("store", F.explode("roles").alias("r")).select(
        "store", F.concat_ws("/", "store", "r.role_name").alias("role"), "r.rules", "r.members")
    members = roles.select(F.explode("members").alias("principal"), "role").select(email("principal").alias("principal"), "role").filter(
        "principal != ''").distinct()
    rules = roles.select("store", "role", F.explode("rules").alias("rule")).filter(
        (F.lower("rule.effect") == "permit") & F.exists("rule.actions", lambda a: F.lower(a) == "read"))
    grants = rules.select("store", "role", F.explode("rule.paths").alias("path")).select(
        "role", F.concat_ws("/", "store", F.regexp_replace("path", "^/?Tables/", "")).alias("table_name")).distinct()
    return effective_access(members, grants.join(tables, "table_name", "left_semi"),
                            tables.filter("source IS NOT NULL").withColumnRenamed("table_name", "alias"))


def store_access_matrix(spark: SparkSession, root: str) -> DataFrame:
    """Who may read which table of which data store, aliases of other stores' tables included."""
    return store_access(read_table(spark, root, "data_stores"))


@dataclass(frozen=True)
class FeedRule:
    """Which customers a subsidiary gets: those of a segment with a contract of a type and status."""

    domain: str
    contract_type: str | None = None
    segment: str | None = None
    income: bool = False
    status: str = "active"


FEED_RULES = (FeedRule("insurance"), FeedRule("wealth", contract_type="life", segment="premium", income=True))


def feed(customers: DataFrame, contracts: DataFrame, rules: Sequence[FeedRule] = FEED_RULES) -> DataFrame:
    """Per rule, its customers with the number of their contracts that the domain may see, of any status.

    Contracts are counted per customer before the join, for all rules at once. Only rules with ``income`` show the
    income, as a band; contact columns are never shown.
    """
    counts, wanted = [], []
    for k, rule in enumerate(rules):
        seen = F.lower(F.trim("contract_type")) == rule.contract_type if rule.contract_type else F.lit(True)
        counts += [count_where(seen).alias(f"seen_{k}"), count_where(seen & (F.lower(F.trim("status")) == rule.status)).alias(f"active_{k}")]
        segment = F.coalesce(F.lower(F.trim("segment")) == rule.segment, F.lit(False)) if rule.segment else F.lit(True)
        income = income_band("monthly_income") if rule.income else F.lit(None).cast("string")
        wanted.append(F.struct(F.lit(rule.domain).alias("domain"), F.col(f"seen_{k}").alias("contracts"),
                               ((F.col(f"active_{k}") > 0) & segment).alias("shared"), income.alias("income_band")))
    per = contracts.filter(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(*counts)
    of_rule = F.filter(F.array(*wanted), lambda r: r["shared"])
    return customers.join(per, "customer_id").select("customer_id", "name", "region", "segment", F.explode(of_rule).alias("r")).select(
        "r.domain", "customer_id", "name", "region", "segment", "r.contracts", "r.income_band")


def subsidiary_customer_feed(spark: SparkSession, root: str) -> DataFrame:
    """The customers that banking shares with its subsidiaries because of their contracts."""
    return feed(read_table(spark, root, "customers"), read_table(spark, root, "contracts"))


def consent_violations_of(t: Tables) -> DataFrame:
    """Entitlements of the subsidiaries' users to customers who haven't consented to sharing with that domain.

    ``reason`` is refused, unanswered or not_shared (no row in the sharing bridge).
    """
    entitled = t.entitlements.select(email("user_email").alias("user_email"), "customer_id", F.lower("domain").alias("domain")).filter(
        F.col("domain").isin("insurance", "wealth") & (F.col("user_email") != "")).distinct()
    answers = t.consent_bridge.groupBy("customer_id", F.lower("domain").alias("domain")).agg(
        F.max("consent").alias("given"), F.min("consent").alias("least"), F.lit(True).alias("asked"))
    reason = F.when(F.col("asked").isNull(), "not_shared").when(~F.col("least"), "refused").otherwise("unanswered")
    return (entitled.join(t.customers.select("customer_id"), "customer_id", "left_semi").join(answers, ["customer_id", "domain"], "left")
            .filter(~F.coalesce("given", F.lit(False))).select("user_email", "customer_id", "domain", reason.alias("reason")))


def consent_violations(spark: SparkSession, root: str) -> DataFrame:
    return consent_violations_of(load(spark, root))


def _open(c: str = "status") -> Column:
    return F.lower(F.trim(c)) == "open"


def insurance_measures_of(t: Tables) -> DataFrame:
    """Active contracts, premium, open claims, claim rate and customers with an open claim.

    Each table is aggregated on its own before the values are combined, so premiums
    are never multiplied by claims.
    """
    con = t.contracts.agg(
        F.count_if(F.coalesce(F.lower(F.trim("status")) == "active", F.lit(False))).cast("bigint").alias(
            "active_contracts"),
        F.coalesce(F.sum("premium"), F.lit(0.0)).alias("total_premium"))
    open_claims = t.claims.filter(_open())
    n_open = open_claims.agg(F.count("*")).scalar()
    claimed = t.contracts.join(open_claims.select("contract_id"), "contract_id", "left_semi")
    n_customers = claimed.agg(F.count_distinct("customer_id")).scalar()
    return con.select(
        "active_contracts", "total_premium", n_open.alias("open_claims"),
        F.coalesce(F.try_divide(n_open.cast("double"), F.when(F.col("active_contracts") != 0,
                                                             F.col("active_contracts").cast("double"))),
                   F.lit(0.0)).alias("claim_rate"),
        n_customers.alias("customers_with_open_claim"))


def insurance_measures(spark: SparkSession, root: str) -> DataFrame:
    return insurance_measures_of(load(spark, root))


def open_claims_by_type(t: Tables) -> DataFrame:
    open_claims = t.claims.filter(_open()).groupBy("contract_id").agg(F.count("*").alias("n"))
    claimed = t.contracts.filter(F.col("customer_id").isNotNull()).join(open_claims, "contract_id", "inner")
    return claimed.groupBy("contract_type").agg(F.count_distinct("customer_id").alias("customers"),
                                                F.sum("n").cast("bigint").alias("open_claims"))


def customers_with_open_claims(spark: SparkSession, root: str) -> DataFrame:
    return open_claims_by_type(load(spark, root))


# ---------------------------------------------------------------- reference SQL (DuckDB)

INSURANCE_MEASURES_SQL = """
SELECT (SELECT count_if(lower(trim(status)) = 'active') FROM contracts) AS active_contracts,
  (SELECT coalesce(sum(premium), 0) FROM contracts) AS total_premium,
  (SELECT count_if(lower(trim(status)) = 'open') FROM claims) AS open_claims,
  coalesce((SELECT count_if(lower(trim(status)) = 'open') FROM claims)
    / nullif((SELECT count_if(lower(trim(status)) = 'active') FROM contracts), 0), 0) AS claim_rate,
  (SELECT count(DISTINCT customer_id) FROM contracts WHERE contract_id IN
     (SELECT contract_id FROM claims WHERE lower(trim(status)) = 'open')) AS customers_with_open_claim
"""

OPEN_CLAIMS_BY_TYPE_SQL = """
WITH oc AS (SELECT contract_id, count(*) AS n FROM claims WHERE lower(trim(status)) = 'open' GROUP BY 1)
SELECT contract_type, count(DISTINCT customer_id) AS customers, CAST(sum(n) AS BIGINT) AS open_claims
FROM contracts JOIN oc USING (contract_id) WHERE customer_id IS NOT NULL GROUP BY 1
"""

INCOME_VIEW_SQL = """
SELECT customer_id, name, region, segment,
  CASE WHEN monthly_income IS NULL THEN NULL WHEN monthly_income < 2000 THEN '< 2K€'
       WHEN monthly_income < 4000 THEN '2K - 4K€' WHEN monthly_income < 7000 THEN '4K - 7K€'
       WHEN monthly_income < 10000 THEN '7K - 10K€' ELSE '> 10K€' END AS income_band
FROM customers
"""

VISIBILITY_SQL = """
WITH e AS (SELECT lower(trim(user_email)) AS principal, customer_id, lower(domain) AS domain FROM entitlements
           WHERE lower(trim(user_email)) <> '')
SELECT principal, count(DISTINCT CASE WHEN customer_id IN (SELECT customer_id FROM customers) THEN customer_id END)
    AS visible_customers, (SELECT count(*) FROM customers) AS total_customers,
  array_to_string(list_sort(list_distinct(list(domain))), ',') AS domains
FROM e GROUP BY principal
"""

ISOLATION_SQL = """
WITH b AS (SELECT DISTINCT lower(trim(user_email)) AS p, customer_id FROM entitlements
           WHERE lower(domain) = 'bank' AND customer_id IN (SELECT customer_id FROM customers)),
per AS (SELECT customer_id, array_to_string(list_sort(list(p)), ',') AS ps, count(*) AS n FROM b GROUP BY 1)
SELECT 'overlap' AS finding, customer_id, ps AS principals FROM per WHERE n >= 2
UNION ALL
SELECT 'uncovered', customer_id, '' FROM customers WHERE customer_id NOT IN (SELECT customer_id FROM per)
UNION ALL
SELECT 'no_contract', customer_id, ps FROM per
WHERE customer_id NOT IN (SELECT customer_id FROM contracts WHERE customer_id IS NOT NULL)
"""

PREMIUM_CONTRACTS_SQL = """
WITH v AS (SELECT customer_id, segment FROM customers WHERE customer_id IN (
  SELECT customer_id FROM consent_bridge WHERE lower(domain) = 'insurance' AND consent))
SELECT customer_id, count(*) AS contracts FROM contracts JOIN v USING (customer_id)
WHERE lower(trim(v.segment)) = 'premium' GROUP BY 1
"""

ASSETS_SQL = """
SELECT customer_id, name, count(*) AS portfolios, coalesce(sum(amount), 0) AS total_assets
FROM holdings JOIN customers USING (customer_id) WHERE lower(domain) = 'wealth' GROUP BY customer_id, name
"""

PERSONA_TOTALS_SQL = """
WITH people AS (SELECT DISTINCT lower(trim(user_email)) AS principal,
                  CASE lower(domain) WHEN 'bank' THEN 'advisor' WHEN 'insurance' THEN 'insurance'
                                     WHEN 'wealth' THEN 'wealth' END AS role
                FROM entitlements WHERE lower(domain) IN ('bank', 'insurance', 'wealth')),
facts AS (SELECT c.customer_id,
  (SELECT count(*) FROM holdings h WHERE h.customer_id = c.customer_id AND lower(h.domain) = 'bank') AS accounts,
  (SELECT sum(amount) FROM holdings h WHERE h.customer_id = c.customer_id AND lower(h.domain) = 'bank') AS balance,
  (SELECT count(*) FROM contracts k WHERE k.customer_id = c.customer_id) AS contracts,
  (SELECT sum(premium) FROM contracts k WHERE k.customer_id = c.customer_id) AS premium,
  (SELECT count(*) FROM claims l JOIN contracts k USING (contract_id) WHERE k.customer_id = c.customer_id) AS claims
  FROM customers c),
vis AS (
  SELECT p.principal, p.role, c.customer_id FROM people p JOIN customers c
    ON p.role = 'advisor' AND lower(trim(c.advisor_email)) = p.principal
  UNION ALL
  SELECT p.principal, p.role, c.customer_id FROM people p JOIN customers c
    ON p.role = 'insurance' AND c.customer_id IN
      (SELECT customer_id FROM consent_bridge WHERE lower(domain) = 'insurance' AND consent)
  UNION ALL
  SELECT p.principal, p.role, c.customer_id FROM people p JOIN customers c
    ON p.role = 'wealth' AND lower(c.segment) = 'premium' AND c.customer_id IN
      (SELECT customer_id FROM consent_bridge WHERE lower(domain) = 'wealth' AND consent))
SELECT p.principal, p.role, count(v.customer_id) AS customers,
  CASE WHEN p.role = 'insurance' THEN NULL WHEN p.role = 'wealth' THEN 0 ELSE coalesce(sum(f.accounts), 0) END
    AS accounts,
  CASE WHEN p.role = 'insurance' THEN NULL WHEN p.role = 'wealth' THEN 0.0 ELSE coalesce(sum(f.balance), 0) END
    AS total_balance,
  coalesce(sum(f.contracts), 0) AS contracts, coalesce(sum(f.premium), 0) AS total_premium,
  coalesce(sum(f.claims), 0) AS claims
FROM people p LEFT JOIN vis v USING (principal, role) LEFT JOIN facts f USING (customer_id)
GROUP BY p.principal, p.role
UNION ALL
SELECT 'admin@example.com', 'admin', (SELECT count(*) FROM customers),
  (SELECT count(*) FROM holdings WHERE lower(domain) = 'bank'),
  (SELECT coalesce(sum(amount), 0) FROM holdings WHERE lower(domain) = 'bank'),
  (SELECT count(*) FROM contracts), (SELECT coalesce(sum(premium), 0) FROM contracts), (SELECT count(*) FROM claims)
"""


# With the default admin role every row is visible and nothing is hidden.
ADMIN_VISIBLE_CUSTOMERS_SQL = "SELECT customer_id, name, region, segment FROM customers"
ADMIN_HIDDEN_CUSTOMERS_SQL = "SELECT customer_id, segment FROM customers WHERE false"
ADMIN_CONTRACTS_SQL = ("SELECT contract_id, customer_id, contract_type, product_label, premium, status, start_date, "
                       "end_date FROM contracts")
ADMIN_CLAIMS_SQL = "SELECT claim_id, contract_id, claim_date, claim_type, amount, status FROM claims"
ADMIN_HOLDINGS_SQL = "SELECT holding_id, customer_id, domain, product_type, amount, currency FROM holdings"
# With no mapping the entitlements come out unchanged.
UNMAPPED_ENTITLEMENTS_SQL = "SELECT user_email, customer_id, domain FROM entitlements"


CUSTOMER_FEED_SQL = """
WITH c AS (SELECT customer_id, count(*) AS n, count(*) FILTER (lower(trim(status)) = 'active') AS active,
    count(*) FILTER (lower(trim(contract_type)) = 'life') AS life,
    count(*) FILTER (lower(trim(contract_type)) = 'life' AND lower(trim(status)) = 'active') AS active_life
  FROM contracts GROUP BY 1)
SELECT 'insurance' AS domain, customer_id, name, region, segment, n AS contracts, NULL AS income_band
FROM customers JOIN c USING (customer_id) WHERE active > 0
UNION ALL
SELECT 'wealth', customer_id, name, region, segment, life,
  CASE WHEN monthly_income < 2000 THEN '< 2K€' WHEN monthly_income < 4000 THEN '2K - 4K€' WHEN monthly_income < 7000 THEN '4K - 7K€'
       WHEN monthly_income < 10000 THEN '7K - 10K€' WHEN monthly_income IS NOT NULL THEN '> 10K€' END
FROM customers JOIN c USING (customer_id) WHERE active_life > 0 AND lower(trim(segment)) = 'premium'
"""

CONSENT_VIOLATIONS_SQL = """
WITH e AS (SELECT DISTINCT lower(trim(user_email)) AS user_email, customer_id, lower(domain) AS domain FROM entitlements
  WHERE lower(domain) IN ('insurance', 'wealth') AND trim(user_email) <> '' AND customer_id IN (SELECT customer_id FROM customers))
SELECT *, CASE WHEN EXISTS (FROM consent_bridge b WHERE b.customer_id = e.customer_id AND lower(b.domain) = e.domain AND NOT b.consent)
                 THEN 'refused'
               WHEN EXISTS (FROM consent_bridge b WHERE b.customer_id = e.customer_id AND lower(b.domain) = e.domain) THEN 'unanswered'
               ELSE 'not_shared' END AS reason
FROM e WHERE NOT EXISTS (FROM consent_bridge b WHERE b.customer_id = e.customer_id AND lower(b.domain) = e.domain AND b.consent)
"""

LOAD_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS table_name, count(*) AS row_count FROM {name}" for name in SHARING_TABLES)


# Reference SQL of each job, by job name.
REFERENCE_SQL = {
    "insurance_measures": INSURANCE_MEASURES_SQL,
    "customers_with_open_claims": OPEN_CLAIMS_BY_TYPE_SQL,
    "customer_income_view": INCOME_VIEW_SQL,
    "visibility_matrix": VISIBILITY_SQL,
    "isolation_report": ISOLATION_SQL,
    "contracts_per_premium_customer": PREMIUM_CONTRACTS_SQL,
    "assets_by_customer": ASSETS_SQL,
    "persona_totals": PERSONA_TOTALS_SQL,
    "visible_customers": ADMIN_VISIBLE_CUSTOMERS_SQL,
    "hidden_customers": ADMIN_HIDDEN_CUSTOMERS_SQL,
    "secured_contracts": ADMIN_CONTRACTS_SQL,
    "secured_claims": ADMIN_CLAIMS_SQL,
    "secured_holdings": ADMIN_HOLDINGS_SQL,
    "remap_principals": UNMAPPED_ENTITLEMENTS_SQL,
    "load_sharing_tables": LOAD_COUNTS_SQL,
    "subsidiary_customer_feed": CUSTOMER_FEED_SQL,
    "consent_violations": CONSENT_VIOLATIONS_SQL,
}
