"""Loading the stored tables a query reads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vigil.session import size_shuffles
from vigil.sources.log_records import RECORD_KEY, read_records
from vigil.sources.rules import load_enabled_rules, rule_rows
from vigil.sources.tables import read_table


def records(spark: SparkSession, folder: str) -> DataFrame:
    """The stored topic records, with the copies of a record in one partition.

    A record's text is smaller than what is parsed from it, so this is the cheapest place for the shuffle that
    removing copies needs. It also gives the parsing every core when the table is a single file.
    """
    size_shuffles(spark)
    return read_records(spark, f"{folder.rstrip('/')}/log_records.parquet").repartition(*RECORD_KEY)


def stored_rules(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "warn_rule")


def enabled_rule_rows(spark: SparkSession, folder: str) -> list[dict]:
    """The evaluation snapshot, collected for compiling (rules are small configuration)."""
    return rule_rows(load_enabled_rules(stored_rules(spark, folder)))
