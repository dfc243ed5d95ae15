"""Test helpers for comparing results, inspecting query plans and simulating job failures."""

from __future__ import annotations

import csv
import io
import itertools
import math
import re
import uuid
from collections import defaultdict
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from refrange import Store
from refrange.sources.filesystem import Folder


def create_duckdb_connection(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Create an in-process DuckDB connection with a view for each Parquet table in ``data_dir``."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{path}'")
    return connection


def assert_same_rows(
    actual: DataFrame | pa.Table,
    cursor: duckdb.DuckDBPyConnection,
    abs_tol: float = 1e-12,
) -> None:
    """Assert that columns and rows match, ignoring row order. Doubles may differ by rounding error or ``abs_tol``."""
    table = actual if isinstance(actual, pa.Table) else actual.toArrow()
    assert table.column_names == [column[0] for column in cursor.description]
    actual_rows = sorted(
        zip(*[column.to_pylist() for column in table.columns]), key=_sort_key
    )
    expected_rows = sorted(cursor.fetchall(), key=_sort_key)
    for row, expected_row in zip(actual_rows, expected_rows):
        rows_match = all(
            _same(value, expected, abs_tol)
            for value, expected in zip(row, expected_row)
        )
        assert (
            rows_match
        ), f"{len(actual_rows)} and {len(expected_rows)} rows:\n{row}\n{expected_row}"
    assert len(actual_rows) == len(expected_rows)


def _sort_key(row: tuple) -> tuple:
    return repr([v for v in row if not isinstance(v, float)]), [
        v for v in row if isinstance(v, float)
    ]


def _same(value: object, expected: object, abs_tol: float) -> bool:
    if isinstance(value, float) and isinstance(expected, float):
        return math.isclose(value, expected, rel_tol=1e-12, abs_tol=abs_tol)
    return value == expected


def values(df: DataFrame, *columns: str) -> list:
    """Collect rows as sorted tuples (nulls first), or as scalars if there is only one column."""
    rows = [tuple(row) for row in df.select(*(columns or df.columns)).collect()]
    rows.sort(key=lambda row: [(value is not None, value) for value in row])
    return [row[0] if len(row) == 1 else row for row in rows]


def get_executed_plan(df: DataFrame) -> str:
    """Run the query and return its final physical plan after adaptive query execution."""
    df.toArrow()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


class QueryRecording:
    """Context manager that captures the final plans and row counts of executed queries, including writes."""

    def __init__(self, spark: SparkSession) -> None:
        self.plans: list[str] = []
        self._spark = spark
        self._name = uuid.uuid4().hex
        self._executions = []
        self._history = spark._jsparkSession.sharedState().statusStore()

    def __enter__(self) -> QueryRecording:
        self._first = self._latest_execution() + 1
        self._spark.sparkContext.setJobDescription(self._name)
        return self

    def __exit__(self, *_) -> None:
        self._spark.sparkContext.setJobDescription(None)
        for exec_id in range(self._first, self._latest_execution() + 1):
            execution = self._history.execution(exec_id)
            # Streaming queries set their own job description for each micro-batch, so also match on runId.
            if execution.isDefined() and re.search(
                f"{self._name}|runId = ", execution.get().description()
            ):
                self._executions.append(exec_id)
                self.plans.append(
                    execution.get()
                    .physicalPlanDescription()
                    .split("== Initial Plan ==")[0]
                )

    def scans(self, table: str) -> list[int]:
        """Return the output row count of each scan of a store table."""
        return self._row_counts("Scan parquet", rf"/{table}(\.parquet\]|\]|/part=)")

    def written(self, table: str = r"\w+") -> int:
        """Return the number of rows written to a store table, or to all tables by default."""
        return sum(
            self._row_counts(
                "Execute InsertIntoHadoopFsRelationCommand", rf"/_staged/[^/]+/{table}-"
            )
        )

    def joined(self) -> list[int]:
        """Return the output row count of each join."""
        return self._row_counts(r"\w+Join", "")

    def broadcast(self) -> list[int]:
        """Return the row count of each broadcast."""
        return self._row_counts("BroadcastExchange", "")

    def shuffled(self, table: str = "") -> list[int]:
        """Return the row count of each shuffle, optionally only for queries that write to ``table``."""
        return self._row_counts(
            "Exchange",
            "",
            "shuffle records written",
            table and rf"/_staged/[^/]+/{table}-",
        )

    def _row_counts(
        self,
        node_re: str,
        path_re: str,
        metric: str = "number of output rows",
        plan_re: str = "",
    ) -> list[int]:
        counts = []
        for exec_id, plan in zip(self._executions, self.plans):
            if not re.search(plan_re or path_re, plan):
                continue
            metrics = dict(
                re.findall(
                    r"(\d+) -> ([\d,]+)",
                    self._history.executionMetrics(exec_id).mkString(";"),
                )
            )
            for node in _seq_to_list(self._history.planGraph(exec_id).allNodes()):
                if re.match(node_re, node.name()) and re.search(path_re, node.desc()):
                    (row_metric,) = [
                        m for m in _seq_to_list(node.metrics()) if m.name() == metric
                    ]
                    counts.append(
                        int(
                            metrics.get(str(row_metric.accumulatorId()), "0").replace(
                                ",", ""
                            )
                        )
                    )
        return counts

    def _latest_execution(self) -> int:
        self._spark._jsc.sc().listenerBus().waitUntilEmpty(60_000)
        executions = self._history.executionsList()
        return -1 if executions.isEmpty() else executions.last().executionId()


def _seq_to_list(sequence) -> list:
    return [sequence.apply(i) for i in range(sequence.size())]


def evaluate(
    spark: SparkSession, schema: str, inputs: list, *expressions: Column
) -> list:
    """Evaluate the expressions on each input row, preserving order. Scalars need not be wrapped in tuples."""
    rows = [value if isinstance(value, tuple) else (value,) for value in inputs]
    table = pa.Table.from_arrays(
        list(map(list, zip(*rows))), schema=to_arrow_schema(StructType.fromDDL(schema))
    )
    results = spark.createDataFrame(table).coalesce(1).select(*expressions).collect()
    return [row[0] if len(row) == 1 else tuple(row) for row in results]


def contents(store: Store, *table_names: str) -> dict[str, list[str]]:
    """Snapshot the rows of the given tables as sorted strings for comparison."""
    return {
        name: sorted(map(repr, store.read(name).toArrow().to_pylist()))
        for name in table_names
    }


def read_parquet_rows(folder: Path | str) -> list[dict]:
    """Recursively read all Parquet files under a folder, without Spark."""
    files = [path for path in Path(folder).rglob("*.parquet") if path.is_file()]
    return [row for path in files for row in pq.ParquetFile(path).read().to_pylist()]


def read_csv_rows(folder: Path) -> list[dict[str, str]]:
    """Read a folder's CSV files in filename order, without Spark."""
    texts = [path.read_bytes().decode() for path in sorted(folder.glob("*.csv"))]
    return [
        row for text in texts for row in csv.DictReader(io.StringIO(text, newline=""))
    ]


class SimulatedJobFailure(Exception):
    """Raised to simulate a job being killed."""


@contextmanager
def stopping_at_commit(number: int = 1, after: bool = False) -> Iterator[None]:
    """Inject and expect a failure just before (or ``after``) the ``number``-th commit, once its data is written."""
    create_text = Folder.create_text
    commit_counter = itertools.count(1)

    def create_or_fail(*args) -> bool:
        commit_number = next(commit_counter)
        if commit_number < number:
            return create_text(*args)
        if commit_number == number and after:
            create_text(*args)
        raise SimulatedJobFailure("stopped for the test")

    expect_failure = pytest.raises(Exception, match="stopped for the test")
    with mock.patch.object(Folder, "create_text", create_or_fail), expect_failure:
        yield


@contextmanager
def settings(spark: SparkSession, changed: dict[str, str]) -> Iterator[None]:
    original_conf = {name: spark.conf.get(name, None) for name in changed}
    try:
        for name, value in changed.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_conf.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def find_components_bfs(nodes, edges):
    """Find connected components using breadth-first search."""
    neighbours = defaultdict(set)
    for a, b in edges:
        neighbours[a].add(b)
        neighbours[b].add(a)
    unvisited, components = set(nodes), set()
    while unvisited:
        frontier = members = {unvisited.pop()}
        while (
            frontier := {
                neighbour for node in frontier for neighbour in neighbours[node]
            }
            - members
        ):
            members = members | frontier
        unvisited -= members
        components.add(frozenset(members))
    return components


def group_by_label(pairs):
    """Group (member, label) pairs into one set of members per label."""
    groups = defaultdict(set)
    for member, label in pairs:
        groups[label].add(member)
    return set(map(frozenset, groups.values()))
