"""Fetch the complete rows of an import or of a record's cohort without a full table scan.

Each import is stored in one partition, recorded in ``import_parts``. A taxon's nights span all partitions but are
clustered within each and sorted by area and season, so the Parquet reader uses page statistics to skip other taxa.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from refrange.operators.candidates import get_cohort_nights
from refrange.operators.cohorts import Filters
from refrange.operators.joins import join_salted, filter_by_values
from refrange.operators.taxonomy import fill_taxon_key
from refrange.plans.analysis.single import Visit, build_candidate
from refrange.plans.maintenance.layout import lay_out
from refrange.plans.maintenance.nights import merge_nights
from refrange.schemas import TABLE_SCHEMAS
from refrange.sources.literals import create_single_row_df
from refrange.sources.store import Store


def fetch_import(store: Store, import_guid: str, table: str = "nights") -> DataFrame:
    """Return one import's rows from the ``nights`` or ``passes`` table."""
    partition_rows = store.read_near(
        table, create_single_row_df(store.spark, import_guid=import_guid)
    )
    return partition_rows.filter(F.col("import_guid") == import_guid)


def fetch_imports(
    store: Store, requests: DataFrame, table: str = "nights"
) -> DataFrame:
    """Return the rows for each request's ``import_guid``, tagged with ``request_id``. Null keys match nothing."""
    request_keys = requests.filter("import_guid IS NOT NULL").selectExpr(
        "id AS request_id", "import_guid"
    )
    import_rows = filter_by_values(
        store.read_near(table, request_keys), request_keys, "import_guid"
    )
    return join_salted(import_rows, request_keys, ["import_guid"]).select(
        "request_id", *TABLE_SCHEMAS[table].names
    )


def fetch_cohort(
    store: Store,
    external_key: str,
    pass_definition_id: int,
    visit: Visit,
    filters: Filters = Filters(),
) -> DataFrame:
    """Return the cohort of nights that a single record would be ranked against."""
    candidate = build_candidate(
        store.spark,
        visit,
        filters,
        external_key=external_key,
        pass_definition_id=pass_definition_id,
    )
    return fetch_cohorts(store, candidate).drop("candidate_id")


def fetch_cohorts(store: Store, candidates: DataFrame) -> DataFrame:
    """Return each candidate's cohort of nights, tagged with ``candidate_id``."""
    return get_cohort_nights(candidates, store.read("nights"))


def fetch_imports_and_cohorts(
    spark: SparkSession, data_dir: str, store_folder: str | None = None
) -> DataFrame:
    """Store the history, merge queued edits, and summarise the rows fetched for each queued request and candidate."""
    store = Store.copy_of(spark, data_dir, store_folder)
    lay_out(store)
    merge_nights(store, fill_taxon_key(*store.read_all("new_nights", "taxa")))

    requests, candidates = store.read_all("analysis_requests", "candidates")
    requests = requests.filter(F.col("kind").isin("import", "pass_import"))
    cohorts = fetch_cohorts(store, candidates).withColumnRenamed(
        "candidate_id", "request_id"
    )
    summaries = [
        _summarise_fetches(
            requests, "nights", fetch_imports(store, requests, "nights"), "passes"
        ),
        _summarise_fetches(
            requests,
            "passes",
            fetch_imports(store, requests, "passes"),
            "number_of_bats",
        ),
        _summarise_fetches(
            candidates.withColumn("kind", F.lit("candidate")),
            "nights",
            cohorts,
            "passes",
        ),
    ]
    return reduce(DataFrame.union, summaries)


def _summarise_fetches(
    requests: DataFrame, table: str, fetched_rows: DataFrame, sum_column: str
) -> DataFrame:
    totals = fetched_rows.groupBy("request_id").agg(
        F.count("*").alias("records"),
        F.min("id").alias("first_id"),
        F.max("id").alias("last_id"),
        F.sum(sum_column).alias("passes"),
        F.max("updated_on").alias("last_updated_on"),
    )
    fetches = requests.select(
        "kind", F.col("id").alias("request_id"), F.lit(table).alias("source_table")
    )
    return (
        fetches.join(totals, "request_id", "left")
        .fillna(0, "records")
        .select(*fetches.columns, *totals.columns[1:])
    )
