"""Finding and removing passages of benchmarks in training documents, with built-in functions only.

Words are runs of ASCII letters, digits and non-ASCII characters, with A to Z lower-cased. A *window* is ``width``
consecutive words of a benchmark item, or the whole item if it has fewer. The hashes of all windows are broadcast;
each place in each document is looked up as it is scanned, and a hit counts only if the words themselves agree.
Only verified hits are shuffled.
"""

from __future__ import annotations

import math
import string
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from refrange.llm.frames import column, text_column, unwrap_rows, wrap_rows
from refrange.operators.joins import join_null_safe
from refrange.sources.workspace import materialize

NGRAM_SIZE = 10
MAX_BROADCAST_BYTES = 64 << 20
# Each place in a text becomes a row, which carries along only the words of its own block.
BLOCK_WORDS = 64

# Java tests listed characters by table, but ranges one after another.
_SEPARATORS = "".join(
    rf"\x{code:02x}" for code in range(128) if not chr(code).isalnum()
)
_WORD_PATTERN = f"[^{_SEPARATORS}]+"
_JOIN_KEYS = ["key", "text_hash"]


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    width: int = NGRAM_SIZE,
    key: str = "doc_id",
    text: str = "text",
    most_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Add to each document what it shares with the ``benchmark`` (columns ``item_id`` and ``text``).

    - ``n_words``, and ``n_hit``: those inside any occurrence of a window.
    - ``spans``: the runs of hit words, as ``start`` and ``end`` in words from 0, end excluded.
    - ``item_ids``: the distinct ids of the items whose windows occur, as sorted strings.

    Null texts have no words, on either side. An item with a null id hits words but is not listed. Rows with a null or
    shared ``key`` are each judged by their own text. A benchmark whose windows exceed ``most_broadcast_bytes`` is
    broadcast in parts, with a scan of the documents for each.
    """
    matched = _with_contamination(
        documents, benchmark, width, key, text, most_broadcast_bytes
    )
    return unwrap_rows(
        matched,
        n_words=F.col("n_words"),
        n_hit=F.coalesce("n_hit", F.lit(0)),
        spans=F.coalesce("spans", F.array()),
        item_ids=F.coalesce("item_ids", F.array()),
    )


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    width: int = NGRAM_SIZE,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """The documents in which ``find_contamination`` finds no window, unchanged."""
    matched = _with_contamination(
        documents, benchmark, width, key, text, MAX_BROADCAST_BYTES
    )
    return unwrap_rows(matched.filter("n_hit IS NULL"))


def remove_contaminated_spans(
    documents: DataFrame,
    benchmark: DataFrame,
    width: int = NGRAM_SIZE,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """All documents, without their hit words and the separators that follow each. The rest of a text is unchanged."""
    matched = _with_contamination(
        documents, benchmark, width, key, text, MAX_BROADCAST_BYTES
    )
    original = F.col("row")[text]
    # Part 0 is whatever precedes the first word; each further part is a word with the separators after it.
    parts = F.concat(
        F.array(F.regexp_extract(original, f"^[{_SEPARATORS}]*", 0)),
        F.regexp_extract_all(original, F.lit(f"{_WORD_PATTERN}[{_SEPARATORS}]*"), 0),
    )
    kept = F.filter(
        parts,
        lambda _, part: ~F.exists(
            "spans", lambda span: (part > span.start) & (part <= span.end)
        ),
    )
    remaining = F.when(F.isnull("spans"), original).otherwise(F.array_join(kept, ""))
    columns = {name: F.col("row")[name] for name in documents.columns} | {
        text: remaining
    }
    return matched.select(*(value.alias(name) for name, value in columns.items()))


def _with_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    width: int,
    key: str,
    text: str,
    most_broadcast_bytes: int,
) -> DataFrame:
    identity = {"key": column(key), "text_hash": F.xxhash64(text_column(text))}
    windows = materialize(_build_benchmark_ngrams(benchmark, width))
    window_bytes = 2 * F.octet_length(F.concat_ws("", "window", "item_id")) + 128
    parts = math.ceil(
        (windows.agg(F.sum(window_bytes)).first()[0] or 1) / most_broadcast_bytes
    )
    scanned = wrap_rows(documents, **identity, words=_words(text_column(text))).drop(
        "row"
    )
    hits = [
        materialize(
            _find_ngram_matches(scanned, windows.filter(F.pmod("hash", parts) == part))
        )
        for part in range(parts)
    ]
    findings = materialize(_aggregate_matches(reduce(DataFrame.union, hits)))
    n_words = F.size(_words(text_column(text))).cast("long")
    return join_null_safe(
        wrap_rows(documents, **identity, n_words=n_words), findings, _JOIN_KEYS, "left"
    )


def _words(text: Column) -> Column:
    return F.array_remove(F.split(text, f"[{_SEPARATORS}]"), "")


def _normalised_ngram() -> Column:
    """``length`` of the ``words`` from ``start`` on, normalised."""
    words = F.array_join(F.slice("words", F.col("start") + 1, F.col("length")), " ")
    return F.translate(words, string.ascii_uppercase, string.ascii_lowercase)


def _word_lengths_hash(length: int) -> Column:
    """A hash of the sizes of ``length`` of the ``words`` from ``start`` on. Normalising them would not change it."""
    sizes = (
        F.octet_length(F.get("words", F.col("start") + step)) for step in range(length)
    )
    return F.xxhash64(F.lit(length), *sizes)


def _build_benchmark_ngrams(benchmark: DataFrame, width: int) -> DataFrame:
    items = benchmark.select(
        F.col("item_id").cast("string"), _words(text_column("text")).alias("words")
    )
    shape = F.element_at(
        F.array(*map(_word_lengths_hash, range(1, width + 1))), F.col("length")
    )
    return (
        items.filter("size(words) > 0")
        .withColumn("length", F.least(F.size("words"), F.lit(width)))
        .withColumn(
            "start", F.explode(F.sequence(F.lit(0), F.size("words") - F.col("length")))
        )
        .select(
            "item_id",
            "length",
            shape.alias("shape"),
            _normalised_ngram().alias("window"),
        )
        .distinct()
        .withColumn("hash", F.xxhash64("window"))
    )


def _find_ngram_matches(documents: DataFrame, windows: DataFrame) -> DataFrame:
    """A row for each occurrence of a window and each item that has it.

    Normalising is the costly step, so it is left to the few places whose words have the sizes of some window's.
    """
    lengths = [
        length for (length,) in windows.select("length").distinct().collect()
    ] or [1]
    shapes = map(_word_lengths_hash, lengths)
    firsts = F.sequence(F.lit(1), F.size("words") + 1, F.lit(BLOCK_WORDS))
    blocks = F.transform(
        firsts, lambda first: F.slice("words", first, BLOCK_WORDS + max(lengths) - 1)
    )
    return (
        documents.select(
            *_JOIN_KEYS, F.posexplode_outer(blocks).alias("block", "words")
        )
        .withColumn("start", F.explode_outer(F.lit(list(range(BLOCK_WORDS)))))
        .filter(F.col("start") + min(lengths) <= F.size("words"))
        .withColumn("shape", F.explode(F.array(*shapes)))
        .join(F.broadcast(windows.select("shape", "length").distinct()), "shape")
        .withColumn("passage", _normalised_ngram())
        .join(
            F.broadcast(windows.select("hash", "window", "item_id")),
            F.xxhash64("passage") == F.col("hash"),
        )
        .filter("passage = window")
        .select(
            *_JOIN_KEYS,
            (F.col("block") * BLOCK_WORDS + F.col("start")).alias("start"),
            "length",
            "item_id",
        )
    )


def _aggregate_matches(hits: DataFrame) -> DataFrame:
    covered = hits.withColumn(
        "place", F.explode(F.sequence("start", F.col("start") + F.col("length") - 1))
    )
    gathered = covered.groupBy(*_JOIN_KEYS).agg(
        F.sort_array(F.collect_set("place")).alias("places"),
        F.sort_array(F.collect_set("item_id")).alias("item_ids"),
    )

    def without_neighbour(step: int) -> Column:
        return F.filter(
            "places",
            lambda place, index: ~F.get("places", index + step).eqNullSafe(
                place + step
            ),
        )

    spans = F.zip_with(
        without_neighbour(-1),
        without_neighbour(1),
        lambda first, last: F.struct(first.alias("start"), (last + 1).alias("end")),
    )
    return gathered.select(
        *_JOIN_KEYS,
        F.size("places").cast("long").alias("n_hit"),
        spans.alias("spans"),
        "item_ids",
    )
