"""The fill-in-the-middle transformation (Bavarian et al., 2022), which teaches a model to complete gaps.

A text is cut into prefix, middle and suffix, and the middle moves to the end. All choices come from a hash of the
seed and the document's key, so any task on any day makes the same ones. Python only locates the cuts, through
``content_chunks``; texts are put together, and restored, by built-in functions. Nothing is shuffled.
"""

from __future__ import annotations

from dataclasses import astuple, dataclass
from functools import lru_cache
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from refrange.llm.content_chunks import UNITS, ChunkedTexts, ChunkCache
from refrange.llm.frames import text_column, unwrap_rows, with_batch_results, wrap_rows

_SPLIT_SCHEMA = "n_units long, prefix_units long, middle_units long, prefix_bytes int, middle_bytes int"


@dataclass(frozen=True)
class Sentinels:
    """The marks that open the three parts. None may overlap another or itself, or a cut could make up a false one."""

    prefix: str = "<P>"
    suffix: str = "<S>"
    middle: str = "<M>"

    def __post_init__(self) -> None:
        marks = astuple(self)
        nested = any(one in other for one, other in permutations(marks, 2))
        beginnings = tuple(
            mark[:size] for mark in marks for size in range(1, len(mark))
        )
        if nested or any(mark.endswith(beginnings) for mark in marks):
            raise ValueError(
                f"The sentinels {marks} must differ, and none may overlap another or itself."
            )


def fill_in_middle(
    documents: DataFrame,
    seed: int = 1,
    percent: int = 90,
    suffix_first_percent: int = 20,
    unit: str = "code_point",
    sentinels: Sentinels = Sentinels(),
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Rearrange about ``percent`` of the texts, at two cuts drawn evenly between code points, words or lines.

    Adds ``form``, ``output``, the text's length as ``n_units``, and ``prefix_units`` and ``middle_units``. Form ``psm``
    gives prefix, suffix and middle, each after its sentinel, and ``spm`` starts with the suffix. Any part may be empty.
    Form ``plain`` gives the text itself and null parts. Empty texts, and those that hold a sentinel, are always plain.

    A null text is empty, and invalid UTF-8 becomes U+FFFD. A null key draws as an empty one. Rows that share a key
    share their draws, so repeated rows come out alike.
    """
    if unit not in UNITS:
        raise ValueError(f"The unit must be one of {', '.join(UNITS)}.")

    def locate(texts: pa.Array, *draws: pa.Array) -> dict[str, np.ndarray]:
        chunked = ChunkedTexts(texts.cast(pa.large_string()), _get_worker_cache(unit))
        early, late = np.sort(
            [draw.to_numpy() % (chunked.lengths + 1) for draw in draws], axis=0
        )
        start, end = (
            chunked.byte_offsets(cut).astype(np.int32) for cut in (early, late)
        )
        units = {
            "n_units": chunked.lengths,
            "prefix_units": early,
            "middle_units": late - early,
        }
        return {**units, "prefix_bytes": start, "middle_bytes": end - start}

    rows = wrap_rows(
        documents,
        text=text_column(text),
        digest=F.sha2(F.concat(F.lit(f"{seed}:"), text_column(key)), 256),
    )
    first, second, chance, order = (
        F.conv(F.substring("digest", at, 8), 16, 10).cast("long")
        for at in (1, 9, 17, 25)
    )
    plain = (F.col("n_units") == 0) | (chance % 100 >= percent)
    for mark in astuple(sentinels):
        plain |= F.col("text").contains(mark)
    form = (
        F.when(plain, "plain")
        .when(order % 100 < suffix_first_percent, "spm")
        .otherwise("psm")
    )
    located = with_batch_results(
        rows, [F.col("text"), first, second], locate, _SPLIT_SCHEMA
    ).withColumn("form", form)
    parts = {
        name: F.when(F.col("form") != "plain", F.col(name))
        for name in ("prefix_units", "middle_units")
    }
    return unwrap_rows(
        located,
        form=F.col("form"),
        output=_format_fim_text(sentinels),
        n_units=F.col("n_units"),
        **parts,
    )


def restore_text(
    output: Column, form: Column, sentinels: Sentinels = Sentinels()
) -> Column:
    """The exact text from which ``fill_in_middle`` made an output of this form."""

    def between(opening: str, closing: str) -> Column:
        return F.substring_index(F.substring_index(output, closing, 1), opening, -1)

    prefix, suffix, middle = astuple(sentinels)
    gap = F.substring_index(output, middle, -1)
    return (
        F.when(
            form == "psm",
            F.concat(between(prefix, suffix), gap, between(suffix, middle)),
        )
        .when(
            form == "spm",
            F.concat(between(prefix, middle), gap, between(suffix, prefix)),
        )
        .otherwise(output)
    )


def _format_fim_text(sentinels: Sentinels) -> Column:
    def marked(mark: str, start: Column, size: Column) -> Column:
        return F.concat(
            F.lit(mark),
            F.substring(F.col("text").cast("binary"), start + 1, size).cast("string"),
        )

    start = F.col("prefix_bytes")
    size = F.col("middle_bytes")
    prefix = marked(sentinels.prefix, F.lit(0), start)
    middle = marked(sentinels.middle, start, size)
    suffix = marked(sentinels.suffix, start + size, F.octet_length("text"))
    return (
        F.when(F.col("form") == "psm", F.concat(prefix, suffix, middle))
        .when(F.col("form") == "spm", F.concat(suffix, prefix, middle))
        .otherwise(F.col("text"))
    )


@lru_cache(maxsize=1)
def _get_worker_cache(unit: str) -> ChunkCache:
    return ChunkCache(unit)
