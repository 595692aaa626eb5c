"""Validate landed purchase lines: typed rows, quarantine and per-file status."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from buyerlens.functions.purchase_rules import reasons_from, typed_fields
from buyerlens.schemas import PURCHASE_COLUMNS
from buyerlens.session import stored

RAW_COLUMNS = ("file_name", "line_number", "file_date", *PURCHASE_COLUMNS)
#: Repeated row hashes are marked in a table of up to 2**_WORDS_LOG2 words of 64 bits.
_WORDS_LOG2 = 20
_PARSED = ("quantity", "customer_id", "invoice_date", "unit_price")


def checked_lines(lines: DataFrame) -> DataFrame:
    """The raw lines plus their parsed values (``typed_<column>``) and ``reasons``.

    Each field is parsed once: the parsed values are computed in one
    projection and both the typed output and the rule checks refer to them.
    """
    typed = typed_fields()
    parsed = lines.select("*", *[typed[c].alias(f"typed_{c}") for c in _PARSED])
    refs = {**typed, **{c: F.col(f"typed_{c}") for c in _PARSED}}
    return parsed.withColumn("reasons", reasons_from(refs))


def with_reasons(lines: DataFrame) -> DataFrame:
    """Add ``reasons``: the sorted names of every rule each line breaks."""
    return checked_lines(lines).drop(*[f"typed_{c}" for c in _PARSED])


def valid_from_checked(checked: DataFrame, keep: tuple[str, ...] = ("file_name", "line_number")) -> DataFrame:
    """The typed rows of the lines without reasons.

    The rows are produced by a generator (zero or one row per line) rather
    than by a filter: a filter on ``reasons`` would be pushed below the
    projection that parses the fields and make every field parse twice.
    """
    typed = typed_fields()
    cols = [F.col(f"typed_{c}").alias(c) if c in _PARSED else typed[c].alias(c) for c in PURCHASE_COLUMNS]
    row = F.struct(*[F.col(c) for c in keep], *cols)
    return checked.select(F.inline(F.when(F.size("reasons") == 0, F.array(row))))


def quarantine_from_checked(checked: DataFrame) -> DataFrame:
    """The raw lines with at least one reason, with their reasons (generated, as above)."""
    row = F.struct(*[F.col(c) for c in RAW_COLUMNS], F.col("reasons"))
    return checked.select(F.inline(F.when(F.size("reasons") > 0, F.array(row))))


def typed_valid_lines(lines: DataFrame, keep: tuple[str, ...] = ("file_name", "line_number")) -> DataFrame:
    """The lines that break no rule, with their fields parsed to the declared types."""
    return valid_from_checked(checked_lines(lines), keep)


def quarantined_lines(lines: DataFrame) -> DataFrame:
    """The lines that break at least one rule, as raw text plus ``reasons``."""
    return quarantine_from_checked(checked_lines(lines))


def rejects_by_reason(lines: DataFrame) -> DataFrame:
    """Bad lines per ``file_date`` and reason; a line with several faults counts under each.

    Exploding the reasons drops valid lines by itself (their array is
    empty), so no filter on the computed reasons is needed.
    """
    return (
        with_reasons(lines)
        .select("file_date", F.explode("reasons").alias("reason"))
        .groupBy("file_date", "reason")
        .agg(F.count(F.lit(1)).alias("lines"))
    )


def file_status(lines: DataFrame) -> DataFrame:
    """Per file: line count, bad line count and 'loaded' or 'rejected'.

    A file is loaded only when none of its lines breaks a rule.
    """
    return status_from_checked(with_reasons(lines))


def status_from_checked(checked: DataFrame) -> DataFrame:
    """:func:`file_status` from lines that already carry ``reasons``."""
    return (
        checked.groupBy("file_name")
        .agg(
            F.max("file_date").alias("file_date"),
            F.count(F.lit(1)).alias("line_count"),
            F.count_if(F.size("reasons") > 0).alias("bad_line_count"),
        )
        .select(
            "file_name",
            "file_date",
            F.when(F.col("bad_line_count") == 0, F.lit("loaded")).otherwise(F.lit("rejected")).alias("status"),
            "line_count",
            "bad_line_count",
        )
    )


def duplicate_rows(df: DataFrame, count_col: str = "copies") -> DataFrame:
    """Distinct rows that occur at least twice, with their number of copies.

    Nulls compare equal to nulls.  Row hashes are counted first, combined
    map-side, and each repeated one sets a bit in a table of fixed size that
    goes to the rows.  Only rows whose bit is set are shuffled with all their
    columns and counted: the repeated ones and a few others, which the count
    leaves out.  A row repeated a huge number of times costs one row per task.
    ``df`` is read twice.
    """
    row_hash = F.xxhash64(*df.columns)
    word = F.shiftrightunsigned("_hash", 64 - _WORDS_LOG2)
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), F.col("_hash").bitwiseAND(F.lit(63)).cast("int"))
    hashes = df.select(row_hash.alias("_hash")).groupBy("_hash").agg(F.count(F.lit(1)).alias("n"))
    repeated = hashes.where("n >= 2").groupBy(word.alias("_word")).agg(F.bit_or(bit).alias("_bits"))
    return (
        df.withColumn("_hash", row_hash)
        .join(F.broadcast(stored(repeated, "repeated-rows")), word == F.col("_word"))
        .where(F.col("_bits").bitwiseAND(bit) != 0)
        .groupBy(*df.columns)
        .agg(F.count(F.lit(1)).alias(count_col))
        .where(F.col(count_col) >= 2)
    )


def dedupe_deliveries(lines: DataFrame, key: tuple[str, ...] = ("file_name", "line_number")) -> DataFrame:
    """Keep one row per line key when files are delivered more than once."""
    return lines.dropDuplicates(list(key))
