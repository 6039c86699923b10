"""Customer segments: rules decided per customer that keep or drop all of its rows.

A customer is (tenant, phone). Every rule contributes aggregate columns to ONE
per-customer aggregate and a boolean over them; the kept customers are then joined back
to the rows with a semi join. The plan therefore has the same exchanges whatever the
number of rules: one per-order aggregate (tenant, phone, order_date), one per-customer
aggregate, and the semi join (AQE broadcasts the kept set when it is small and splits a
skewed probe partition otherwise). Both aggregates combine map-side, so a customer with
a large share of all rows does not overload a task.

Comparators of the segment form: bigger (>), biggerAnd (>=), equal (=), smaller (<),
smallerAnd (<=), and similar (regular-expression search) for column rules.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


CUSTOMER = ("tenant", "phone")

OPS = {
    "bigger": lambda a, b: a > b,
    "biggerAnd": lambda a, b: a >= b,
    "equal": lambda a, b: a == b,
    "smaller": lambda a, b: a < b,
    "smallerAnd": lambda a, b: a <= b,
}


def compare(op: str, a: Column, b: Column) -> Column:
    if op not in OPS:
        raise ValueError(f"unknown comparator {op!r}")
    return OPS[op](a, b)


def ts_literal(value) -> Column:
    return F.lit(str(value)).cast("timestamp_ntz")


class Rule:
    """A segment rule. ``row_columns`` are computed per row, ``order_aggs`` per order
    (tenant, phone, order_date), ``customer_aggs`` per customer from the order level;
    ``keep`` is the boolean over the customer columns."""

    needs_date = False

    def row_columns(self, tag: str) -> dict[str, Column]:
        return {}

    def order_aggs(self, tag: str) -> list[Column]:
        return []

    def customer_aggs(self, tag: str) -> list[Column]:
        return []

    def keep(self, tag: str) -> Column:
        raise NotImplementedError


@dataclass
class Recency(Rule):
    """Days since orders (cutoff = as_of - days). bigger keeps customers whose latest
    order is on/before the cutoff; biggerAnd strictly before; equal keeps unless an
    order lies exactly on the cutoff; smaller keeps when every order is on/after the
    cutoff; smallerAnd strictly after."""
    op: str
    days: int
    as_of: str
    needs_date = True

    def cutoff(self) -> Column:
        return ts_literal(self.as_of) - F.make_interval(days=F.lit(int(self.days)))

    def customer_aggs(self, tag):
        c = self.cutoff()
        return [F.max("order_date").alias(f"{tag}_max"), F.min("order_date").alias(f"{tag}_min"),
                F.max(F.coalesce(F.col("order_date") == c, F.lit(False))).alias(f"{tag}_eq")]

    def keep(self, tag):
        c = self.cutoff()
        mx, mn, eq = F.col(f"{tag}_max"), F.col(f"{tag}_min"), F.col(f"{tag}_eq")
        return {"bigger": mx <= c, "biggerAnd": mx < c, "equal": ~eq,
                "smaller": mn >= c, "smallerAnd": mn > c}[self.op]


@dataclass
class OrderCount(Rule):
    """Number of distinct non-null order dates compared with n; at least one is needed."""
    op: str
    n: int

    def customer_aggs(self, tag):
        return [F.count("order_date").alias(f"{tag}_c")]

    def keep(self, tag):
        c = F.col(f"{tag}_c")
        return (c >= 1) & compare(self.op, c, F.lit(int(self.n)))


def _band(lo, hi, swap: bool) -> tuple[float, float]:
    if hi is None:
        lo, hi = 0.0, lo
    lo, hi = float(lo), float(hi)
    if swap and lo > hi:
        lo, hi = hi, lo
    return lo, hi


@dataclass
class SingleOrderSpend(Rule):
    """Some order (tenant, phone, dated order_date) whose summed amount lies strictly
    inside (lo, hi); null amounts add nothing. A single number n means (0, n); a reversed band is swapped."""
    lo: float
    hi: float | None = None

    def customer_aggs(self, tag):
        lo, hi = _band(self.lo, self.hi, swap=True)
        total = F.coalesce(F.col("_order_total"), F.lit(0.0))
        hit = F.col("order_date").isNotNull() & (total > lo) & (total < hi)
        return [F.max(F.coalesce(hit, F.lit(False))).alias(f"{tag}_hit")]

    def keep(self, tag):
        return F.col(f"{tag}_hit")


@dataclass
class TotalSpend(Rule):
    """Sum of the customer's amounts strictly inside (lo, hi); a reversed band is not
    swapped (then nobody matches). All-null amounts sum to 0."""
    lo: float
    hi: float | None = None

    def customer_aggs(self, tag):
        return [F.sum("_order_total").alias(f"{tag}_sum")]

    def keep(self, tag):
        lo, hi = _band(self.lo, self.hi, swap=False)
        s = F.coalesce(F.col(f"{tag}_sum"), F.lit(0.0))
        return (s > lo) & (s < hi)


@dataclass
class ProductCount(Rule):
    """Terms (product, op, n): rows of exactly that product per customer compared with
    n (blank n = 0), the product bought at least once; terms folded strictly left to
    right with the given and/or connectors."""
    terms: Sequence[tuple[str, str, int | None]]
    connectors: Sequence[str] = field(default_factory=tuple)

    def row_columns(self, tag):
        return {f"{tag}_p{i}": F.when(F.col("product_name") == F.lit(p), 1).otherwise(0)
                for i, (p, _, _) in enumerate(self.terms)}

    def order_aggs(self, tag):
        return [F.sum(f"{tag}_p{i}").alias(f"{tag}_p{i}") for i in range(len(self.terms))]

    def customer_aggs(self, tag):
        return [F.sum(f"{tag}_p{i}").alias(f"{tag}_p{i}") for i in range(len(self.terms))]

    def keep(self, tag):
        if len(self.connectors) != len(self.terms) - 1:
            raise ValueError("need one connector fewer than terms")
        result = None
        for i, (_, op, n) in enumerate(self.terms):
            c = F.col(f"{tag}_p{i}")
            term = (c >= 1) & compare(op, c, F.lit(int(n or 0)))
            if result is None:
                result = term
            elif self.connectors[i - 1] == "and":
                result = result & term
            elif self.connectors[i - 1] == "or":
                result = result | term
            else:
                raise ValueError(f"unknown connector {self.connectors[i - 1]!r}")
        return result


COLUMN_RULE_COLUMNS = ("buyer_name", "product_name", "phone", "order_date", "amount")


def column_predicate(column: str, op: str, value: str) -> Column:
    """Row predicate of a column rule; null values never match.

    similar: the column text contains a match of ``value`` as a regular expression.
    Otherwise a value of ASCII digits compares numerically, a date value against the
    order_date column compares as time, anything else compares as text.
    """
    if column not in COLUMN_RULE_COLUMNS:
        raise ValueError(f"column rules apply to {COLUMN_RULE_COLUMNS}")
    col = F.col(column)
    if op == "similar":
        pred = col.cast("string").rlike(value)
    elif re.fullmatch(r"[0-9]+", value or ""):
        pred = compare(op, col.cast("string").try_cast("double") if column != "amount" else col,
                       F.lit(float(value)))
    elif column == "order_date" and _as_time(value) is not None:
        pred = compare(op, col, F.lit(_as_time(value)).cast("timestamp_ntz"))
    else:
        pred = compare(op, col.cast("string"), F.lit(value))
    return F.coalesce(pred, F.lit(False))


def _as_time(value: str):
    from datetime import datetime
    for fmt in ("%Y-%m-%d %H:%M:%S", "%Y-%m-%dT%H:%M:%S", "%Y-%m-%d", "%Y/%m/%d"):
        try:
            return datetime.strptime(value.strip(), fmt).strftime("%Y-%m-%d %H:%M:%S")
        except ValueError:
            continue
    return None


@dataclass
class IncludeAny(Rule):
    """Keep customers with any row matching the column predicate."""
    column: str
    op: str
    value: str

    def row_columns(self, tag):
        return {f"{tag}_m": column_predicate(self.column, self.op, self.value)}

    def order_aggs(self, tag):
        return [F.max(f"{tag}_m").alias(f"{tag}_m")]

    def customer_aggs(self, tag):
        return [F.max(f"{tag}_m").alias(f"{tag}_m")]

    def keep(self, tag):
        return F.col(f"{tag}_m")


@dataclass
class ExcludeAny(IncludeAny):
    """Drop customers with any row matching the column predicate."""

    def keep(self, tag):
        return ~F.col(f"{tag}_m")


def kept_customers(rows: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """(tenant, phone) of customers satisfying every rule (conjunction; order-free)."""
    tags = [f"r{i}" for i in range(len(rules))]
    row_cols = {}
    for tag, rule in zip(tags, rules):
        row_cols.update(rule.row_columns(tag))
    base = rows.select(*CUSTOMER, "order_date", "amount", *[v.alias(k) for k, v in row_cols.items()])
    order_aggs = [F.sum("amount").alias("_order_total")]
    for tag, rule in zip(tags, rules):
        order_aggs += rule.order_aggs(tag)
    per_order = base.groupBy(*CUSTOMER, "order_date").agg(*order_aggs)
    cust_aggs = [F.count(F.lit(1)).alias("_orders")]
    for tag, rule in zip(tags, rules):
        cust_aggs += rule.customer_aggs(tag)
    per_customer = per_order.groupBy(*CUSTOMER).agg(*cust_aggs)
    cond = F.lit(True)
    for tag, rule in zip(tags, rules):
        cond = cond & rule.keep(tag)
    return per_customer.filter(cond).select(*CUSTOMER)


def segment(rows: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Rows of customers kept by all rules. Rows with null phone never form a customer.
    When a recency rule is present, rows without an order date are dropped first."""
    base = rows.filter(F.col("phone").isNotNull())
    if any(r.needs_date for r in rules):
        base = base.filter(F.col("order_date").isNotNull())
    return base.join(kept_customers(base, rules), list(CUSTOMER), "left_semi")


def customer_profile(rows: DataFrame, as_of: str) -> DataFrame:
    """Per customer the figures the rules test: distinct order dates, first/last order,
    spend, best single order, distinct products and whole days since the last order."""
    base = rows.filter(F.col("phone").isNotNull())
    per_order = base.groupBy(*CUSTOMER, "order_date").agg(F.sum("amount").alias("_total"))
    products = (base.filter(F.col("product_name").isNotNull())
                .groupBy(*CUSTOMER).agg(F.count_distinct("product_name").alias("products")))
    prof = per_order.groupBy(*CUSTOMER).agg(
        F.count("order_date").alias("orders"),
        F.min("order_date").alias("first_order"),
        F.max("order_date").alias("last_order"),
        F.coalesce(F.sum("_total"), F.lit(0.0)).alias("spend"),
        F.max(F.when(F.col("order_date").isNotNull(), F.coalesce(F.col("_total"), F.lit(0.0)))).alias("best_order"),
    )
    secs = F.timestamp_diff("SECOND", F.col("last_order"), ts_literal(as_of)) / F.lit(86_400)
    return (prof.join(products, list(CUSTOMER), "left")
            .select(*CUSTOMER, F.col("orders").cast("bigint").alias("orders"), "first_order", "last_order",
                    "spend", "best_order", F.coalesce("products", F.lit(0)).cast("bigint").alias("products"),
                    F.floor(secs).cast("int").alias("days_since_last")))
