"""Read-only audit jobs. Each returns the findings that need attention."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from refrange.functions.filters import is_supplied
from refrange.operators import audits
from refrange.operators.duplicates import import_families
from refrange.sources.store import read_table, read_tables

CHECKED_TABLES = ("nights", "new_nights", "passes")
LOOKUP_TABLES = ("taxa", "terms", "uploaders", "map_squares")


def check_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate ids, dangling foreign keys and invalid sensitivity values."""
    tables, lookups = (
        dict(zip(names, read_tables(spark, data_dir, *names)))
        for names in (CHECKED_TABLES, LOOKUP_TABLES)
    )
    return audits.find_constraint_violations(tables, lookups, tables["nights"])


def audit_privacy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find published rows that must be withdrawn, and sensitive rows whose position is exposed by a public row."""
    return audits.find_privacy_violations(read_table(spark, data_dir, "nights"))


def audit_stale_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find nights whose stored total no longer matches their child and grandchild rows."""
    return audits.find_stale_totals(*read_tables(spark, data_dir, "nights", "taxa"))


def reconcile_pass_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find rolled-up nights that are missing or whose count does not match their linked passes."""
    return audits.find_pass_link_errors(
        *read_tables(spark, data_dir, "passes", "nights")
    )


def group_overlapping_imports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group imports that share duplicate records, directly or transitively through re-uploads."""
    return import_families(
        read_table(spark, data_dir, "nights").filter(
            is_supplied() & F.isnotnull("import_guid")
        )
    )
