"""Find imports that are fully contained in a later import, without pairing all imports that share a record.

1. Aggregate the latest import containing each record. If all records of an import have the same latest import, that
   one supersedes it; if the import is itself the latest for any record, it is not superseded. This resolves any number
   of exact duplicates and any chain of cumulative uploads.
2. Deduplicate the remaining imports by record set. Compare each only with the imports that contain its rarest record
   and are larger, recent enough, and not already known to be superseded.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from refrange.functions.keys import fingerprint
from refrange.operators.joins import join_salted
from refrange.schemas import RECORD
from refrange.sources.workspace import materialize


def find_superseded_imports(nights: DataFrame) -> DataFrame:
    """Return each ``import_guid`` whose distinct records are a subset of a single later import.

    ``superseded_by`` is the latest such import. Imports are ordered by earliest ``created_on``, then ``import_guid``.
    """
    distinct_records = nights.dropna(subset=["import_guid"]).groupBy(
        "import_guid", fingerprint(*RECORD).alias("record")
    )
    distinct_records = materialize(
        distinct_records.agg(F.min("created_on").alias("created_on"))
    )
    import_order = distinct_records.groupBy("import_guid").agg(
        F.struct(F.min("created_on"), "import_guid").alias("turn")
    )
    import_records = materialize(
        join_salted(
            distinct_records, import_order, ["import_guid"], spread_by="record"
        ).select("turn", "record")
    )

    record_stats = import_records.groupBy("record").agg(
        F.max("turn").alias("last_holder"), F.count("*").alias("holders")
    )
    content_hashes = (F.bit_xor(F.xxhash64(F.lit(seed), "record")) for seed in (1, 2))
    imports = materialize(
        join_salted(import_records, record_stats, ["record"], spread_by="turn")
        .groupBy("turn")
        .agg(
            F.count("*").alias("size"),
            F.array(F.count("*"), *content_hashes).alias("contents"),
            F.min("last_holder").alias("latest_possible"),
            (F.min("last_holder") == F.max("last_holder")).alias("unanimous"),
            F.min(F.struct("holders", "record")).getField("record").alias("rarest"),
        )
    )
    all_reimported = F.col("latest_possible") > F.col("turn")
    resolved = imports.filter(all_reimported & F.col("unanimous"))
    unresolved = imports.filter(all_reimported & ~F.col("unanimous"))
    superset_matches = _find_latest_supersets(
        unresolved,
        imports.filter(~all_reimported | ~F.col("unanimous")),
        import_records,
    )
    superseded = resolved.select(
        "turn", F.col("latest_possible").alias("successor")
    ).union(superset_matches)
    return superseded.selectExpr(
        "turn.import_guid", "successor.import_guid AS superseded_by"
    )


def _find_latest_supersets(
    unresolved: DataFrame, candidate_imports: DataFrame, import_records: DataFrame
) -> DataFrame:
    """Match each unresolved import (``turn``) to the latest candidate that supersedes it (``successor``), if any."""
    record_sets = candidate_imports.groupBy(
        "contents", "size", "rarest", "latest_possible"
    ).agg(F.max("turn").alias("turn"))
    record_sets = materialize(record_sets)
    inverted_index = import_records.join(
        record_sets.select("turn", "size"), "turn"
    ).toDF("successor", "record", "successor_size")
    probe_sets = record_sets.filter("latest_possible > turn").withColumnRenamed(
        "rarest", "record"
    )
    candidate_pairs = probe_sets.join(inverted_index, "record").filter(
        "successor_size > size AND successor BETWEEN turn AND latest_possible"
    )
    strict_supersets = (
        candidate_pairs.select("contents", "turn", "size", "successor")
        .join(import_records, "turn")
        .join(
            import_records.toDF("successor", "record"),
            ["successor", "record"],
            "left_semi",
        )
        .groupBy("contents", "size", "successor")
        .count()
        .filter("count = size")
        .select("contents", "successor")
    )
    latest_supersets = (
        strict_supersets.union(record_sets.select("contents", "turn"))
        .groupBy("contents")
        .agg(F.max("successor").alias("successor"))
    )
    return (
        unresolved.join(latest_supersets, "contents")
        .filter("successor > turn")
        .select("turn", "successor")
    )
