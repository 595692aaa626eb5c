"""Rearrange texts so that a model learns to fill in a missing middle.

A text is cut into units (characters, words or lines) and two of their borders are drawn.
The part between them moves to the end, behind marks that say which part is which.  Each
batch is one list of units per text; units are sorted into parts by their place in the
text, and the parts are joined again, all in Arrow's own code.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from buyerlens.llm.tables import read
from buyerlens.llm.words import blocks

#: The marks before the prefix, the suffix and the middle.
MARKS = ("<P>", "<S>", "<M>")

_BLANK = np.zeros(256, bool)
_BLANK[[32, *range(9, 14)]] = True


def _starts(data: np.ndarray, unit: str) -> np.ndarray:
    """Whether a unit starts at each byte; a word keeps the white space after it, a line its end."""
    if unit == "character":
        return (data & 0xC0) != 0x80
    starts = np.zeros(len(data), bool)
    if unit == "word":
        starts[1:] = _BLANK[data[:-1]] & ~_BLANK[data[1:]]
    elif unit == "line":
        starts[1:] = data[:-1] == 10
    else:
        raise ValueError(f"unit must be character, word or line, not {unit}")
    return starts


def text_units(texts: pa.Array, unit: str) -> Iterator[tuple[int, pa.ListArray]]:
    """Yield (first text, its and the following texts' units) for a block of texts at a time."""
    for first, data, bounds in blocks(texts):
        starts = _starts(data, unit)
        starts[bounds[bounds < len(data)]] = True
        starts = np.flatnonzero(starts)
        offsets = pa.py_buffer(np.append(starts, len(data)).astype(np.int32))
        units = pa.StringArray.from_buffers(len(starts), offsets, pa.py_buffer(np.ascontiguousarray(data)))
        yield first, pa.ListArray.from_arrays(np.searchsorted(starts, bounds).astype(np.int32), units)


def cut(units: pa.ListArray, first: np.ndarray, second: np.ndarray) -> list[pa.Array]:
    """Join each text's units before ``first``, from there to ``second``, and after it."""
    parent = pc.list_parent_indices(units)
    begins = units.offsets.slice(0, len(units)).cast(pa.int64())
    ordinal = pc.subtract(pa.array(np.arange(len(parent))), pc.take(begins, parent))
    after = [pc.greater_equal(ordinal, pc.take(pa.array(x, pa.int64()), parent)).cast(pa.int8()) for x in (first, second)]
    role = pc.add(*after)
    size = pc.list_value_length(units).to_numpy()
    parts = []
    for k, sizes in enumerate((first, second - first, size - second)):
        own = pc.filter(units.flatten(), pc.equal(role, k))
        ends = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)
        parts.append(pc.binary_join(pa.ListArray.from_arrays(ends, own), ""))
    return parts


def _rearranged(unit: str, marks: tuple[str, str, str]):
    before_prefix, before_suffix, before_middle = marks

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, units in text_units(batch["text"], unit):
                own = batch.slice(row, len(units))
                n = pc.list_value_length(units).to_numpy().astype(np.int64)
                drawn = [own[c].to_numpy() % (n + 1) for c in ("draw_1", "draw_2")]
                first, second = np.minimum(*drawn), np.maximum(*drawn)
                prefix, middle, suffix = cut(units, first, second)
                form = own["form"]
                output = pc.case_when(
                    pc.make_struct(pc.equal(form, "plain"), pc.equal(form, "spm")),
                    own["text"],
                    pc.binary_join_element_wise(before_suffix, suffix, before_prefix, prefix, before_middle, middle, ""),
                    pc.binary_join_element_wise(before_prefix, prefix, before_suffix, suffix, before_middle, middle, ""),
                )
                plain = pc.equal(form, "plain").to_numpy(zero_copy_only=False)
                sizes = [pa.array(x, pa.int64(), mask=plain) for x in (first, second - first)]
                names = ["doc_id", "n", "form", "prefix_units", "middle_units", "output"]
                yield pa.RecordBatch.from_arrays([own["doc_id"], pa.array(n), form, *sizes, output], names)

    return run


def fill_in_middle(
    docs: DataFrame,
    unit: str = "character",
    plain_percent: int = 10,
    spm_percent: int = 20,
    seed: int = 1,
    marks: tuple[str, str, str] = MARKS,
) -> DataFrame:
    """Rearrange the text of each row of ``docs`` (doc_id, text) for training on missing middles.

    Returns doc_id, n (units in the text), form, prefix_units, middle_units and output.  The
    form is ``psm`` (prefix, suffix, middle), for ``spm_percent`` of the others ``spm`` (suffix
    first), or ``plain``: the text as it is, for ``plain_percent`` of all texts, for empty ones
    and for those that contain a mark.  Parts have no size in a plain row.

    Cuts and form follow from ``seed`` and doc_id alone, so a repeated run gives the same
    output, and rows with one doc_id (or none) are drawn alike.  A null text counts as empty.
    """
    text = F.coalesce("text", F.lit(""))
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("long").cast("string"), F.lit(""))).cast("binary"), 256)
    draws = [F.conv(F.substring(digest, 8 * k + 1, 8), 16, 10).cast("long") for k in range(4)]
    plain = (F.length(text) == 0) | (draws[2] % 100 >= 100 - plain_percent)
    for mark in marks:
        plain |= text.contains(mark)
    form = F.when(plain, "plain").when(draws[3] % 100 < spm_percent, "spm").otherwise("psm")
    rows = docs.select(
        F.col("doc_id").cast("long"), text.alias("text"), draws[0].alias("draw_1"), draws[1].alias("draw_2"), form.alias("form")
    )
    return rows.mapInArrow(
        _rearranged(unit, marks), "doc_id long, n long, form string, prefix_units long, middle_units long, output string"
    )


def restored(output: str = "output", form: str = "form", marks: tuple[str, str, str] = MARKS) -> Column:
    """The text that an output of :func:`fill_in_middle` was made from."""
    parts = F.split(output, "|".join(rf"\Q{mark}\E" for mark in marks), -1)
    return (
        F.when(F.col(form) == "plain", F.col(output))
        .when(F.col(form) == "spm", F.concat(parts[2], parts[3], parts[1]))
        .otherwise(F.concat(parts[1], parts[3], parts[2]))
    )


def rearranged_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sizes and digests of all rearranged documents and of the texts restored from them."""
    rows = fill_in_middle(read(spark, source_dir, "documents"))
    return rows.select(
        "doc_id", "n", "form",
        F.col("prefix_units").alias("prefix_chars"), F.col("middle_units").alias("middle_chars"),
        F.sha2(F.col("output").cast("binary"), 256).alias("output_sha256"),
        F.sha2(restored().cast("binary"), 256).alias("restored_sha256"),
    )
