"""Replaces tables only with rows that keep their declared rules."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlake.catalog import Layers, staged
from ledgerlake.operators.sinks import replace_rows


@dataclass(frozen=True)
class Reference:
    """``column`` (of its text, the first ``prefix`` characters, if given) names a row of ``parent``."""

    column: str
    parent: str
    parent_column: str
    prefix: int | None = None

    @property
    def value(self) -> Column:
        text = F.col(self.column).cast("string")
        return text if self.prefix is None else F.substring(text, 1, self.prefix)


@dataclass(frozen=True)
class Rules:
    """What must hold for the rows of a table: no null in ``not_null``; rows with equal ``key``
    are equal in every column; every reference finds its parent."""

    not_null: tuple[str, ...] = ()
    key: tuple[str, ...] = ()
    references: tuple[Reference, ...] = ()


def _keyed(*key: str, references: tuple[Reference, ...] = ()) -> Rules:
    return Rules(key, key, references)


#: The rules of the staging layer.
STAGING_RULES = {
    "ft_balance_f": _keyed("on_date", "account_rk", references=(
        Reference("account_rk", "md_account_d", "account_rk"), Reference("currency_rk", "md_currency_d", "currency_rk"),
    )),
    "ft_posting_f": Rules(("credit_account_rk", "debit_account_rk"), (), (
        Reference("credit_account_rk", "md_account_d", "account_rk"), Reference("debit_account_rk", "md_account_d", "account_rk"),
    )),
    "md_account_d": _keyed("account_rk", "data_actual_date", references=(
        Reference("currency_rk", "md_currency_d", "currency_rk"), Reference("account_number", "md_ledger_account_s", "ledger_account", 5),
    )),
    "md_currency_d": _keyed("currency_rk", "data_actual_date"),
    "md_exchange_rate_d": _keyed("currency_rk", "data_actual_date", references=(Reference("currency_rk", "md_currency_d", "currency_rk"),)),
    "md_ledger_account_s": _keyed("ledger_account", "start_date"),
}


def _total(column: str = "n") -> Column:
    return F.coalesce(F.sum(column), F.lit(0)).cast("bigint").alias("broken_rows")


def _with_nulls(rows: DataFrame, rules: Rules) -> DataFrame:
    missing = reduce(or_, (F.col(c).isNull() for c in rules.not_null), F.lit(False))
    return rows.agg(F.count_if(missing).alias("broken_rows"))


def _with_unclear_keys(rows: DataFrame, rules: Rules) -> DataFrame:
    """Counts repeated rows first, so that a key is only as large as its different rows."""
    if not rules.key:
        return rows.limit(0).agg(F.count("*").alias("broken_rows"))
    different = rows.na.drop(subset=list(rules.key)).groupBy(*rows.columns).agg(F.count("*").alias("n"))
    per_key = different.groupBy(*rules.key).agg(F.count("*").alias("rows"), F.sum("n").alias("n"))
    return per_key.where("rows > 1").agg(_total())


def _without_parents(rows: DataFrame, rules: Rules, tables: Mapping[str, DataFrame]) -> DataFrame:
    """Counts rows per combination of their references before looking those up."""
    if not rules.references:
        return rows.limit(0).agg(F.count("*").alias("broken_rows"))
    found = rows.groupBy(*[ref.value.alias(f"key{i}") for i, ref in enumerate(rules.references)]).agg(F.count("*").alias("n"))
    orphan = F.lit(False)
    for i, ref in enumerate(rules.references):
        parents = tables[ref.parent].select(F.col(ref.parent_column).cast("string").alias(f"key{i}")).distinct().withColumn(f"known{i}", F.lit(True))
        found = found.join(parents, f"key{i}", "left")
        orphan = orphan | (F.col(f"key{i}").isNotNull() & F.col(f"known{i}").isNull())
    return found.where(orphan).agg(_total())


def publish_checked(new_rows: Mapping[str, DataFrame], layers: Layers, rules: Mapping[str, Rules] = STAGING_RULES, layer: str = "ds") -> DataFrame:
    """Test the new rows of each table and replace the tables whose rows keep every rule.

    ``new_rows`` maps table names to rows of the tables' own types; parents are looked up among
    them. The result has one row per table and rule (``null``, ``key`` or ``parent``): table_name,
    rule, broken_rows, published. A table that breaks a rule keeps its old rows.
    """
    tables = {name: staged(df, f"new-{name}") for name, df in new_rows.items()}
    checks = []
    for name, rows in tables.items():
        broken = {"null": _with_nulls(rows, rules[name]), "key": _with_unclear_keys(rows, rules[name]), "parent": _without_parents(rows, rules[name], tables)}
        checks += [df.select(F.lit(name).alias("name"), F.lit(rule).alias("rule"), "broken_rows") for rule, df in broken.items()]
    found = reduce(DataFrame.unionByName, checks).collect()
    refused = {name for name, _, broken in found if broken}
    for name, rows in tables.items():
        if name not in refused:
            replace_rows(rows, layers.table(layer, name))
    outcome = [(f"{layer}.{name}", rule, broken, name not in refused) for name, rule, broken in found]
    return rows.sparkSession.createDataFrame(outcome, "table_name string, rule string, broken_rows bigint, published boolean")
