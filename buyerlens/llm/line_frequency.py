"""Judge the quality of documents by their own repetition and by lines that their host repeats.

A line that stands in many documents of one host is boilerplate.  Such lines count for
nothing, and a document that has little else is rejected.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from buyerlens.llm.tables import read, stored

#: A line is boilerplate if it stands in more than so many percent of its host's documents,
#: and in more than ``LINE_LIMIT`` documents, so that a pair of copies does not make a line common.
LINE_PERCENT, LINE_LIMIT = 5, 2
#: A document needs so many words outside boilerplate, and so large a share of its words.
LEAST_WORDS, LEAST_PERCENT = 5, 20

_SPACE = r"[\x20\x09-\x0D]+"


def _let(value: Column, result) -> Column:
    """``result(value)``, with ``value`` computed once."""
    return F.transform(F.array(value), result)[0]


def _words(text: Column) -> Column:
    return F.array_remove(F.split(text, _SPACE), "")


def _line(line: Column) -> Column:
    """The words of a line in the form in which lines are compared."""
    return _words(F.lower(line))


def repeated_words(words: Column, size: int = 5) -> Column:
    """How many words are in a window of ``size`` words that the text has twice or more."""

    def count(windows: Column) -> Column:
        again = _let(
            F.array_sort(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i")))),
            lambda s: F.filter(
                s,
                lambda x, k: (F.get(s, k - 1)["h"].eqNullSafe(x["h"])) | (F.get(s, k + 1)["h"].eqNullSafe(x["h"])),
            ),
        )
        starts = F.array_sort(F.transform(again, lambda x: x["i"]))
        # Each window adds the words after the end of the window before it.
        zero = F.struct(F.lit(0).alias("end"), F.lit(0).alias("n"))
        total = F.aggregate(
            starts,
            zero,
            lambda t, i: F.struct(
                (i + size).cast("int").alias("end"), (t["n"] + i + size - F.greatest(i, t["end"])).cast("int").alias("n")
            ),
        )
        return F.when(F.size(F.array_distinct(windows)) == F.size(windows), 0).otherwise(total["n"])

    def windows(w: Column) -> Column:
        at = F.sequence(F.lit(0), F.size(w) - size)
        return F.transform(at, lambda i: F.xxhash64(*(F.get(w, i + k) for k in range(size))))

    return F.when(F.size(words) < 2, 0).otherwise(
        _let(words, lambda w: F.when(F.size(w) <= size, 0).otherwise(_let(windows(w), count)))
    )


def text_measures(docs: DataFrame) -> DataFrame:
    """Measure each text and hash its lines; keeps doc_id and source."""
    text = F.coalesce("text", F.lit(""))
    rows = docs.select("doc_id", "source", text.alias("text"))
    rows = rows.withColumn("words", _words(F.col("text")))
    lines = F.filter(F.split("text", "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))

    def measured(lines: Column) -> Column:
        def form(line: Column) -> Column:
            return _let(_line(line), lambda w: F.struct(F.xxhash64(w).alias("hash"), F.size(w).alias("n")))

        return F.struct(
            (F.size(lines) - F.size(F.array_distinct(lines))).cast("long").alias("n_dup_lines"),
            F.transform(lines, form).alias("lines"),
        )

    return rows.select(
        "doc_id",
        "source",
        F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.regexp_count("text", F.lit("[#*$%&|<>]")).cast("long").alias("n_symbols"),
        _let(lines, measured).alias("by_line"),
        repeated_words(F.col("words")).cast("long").alias("n_repeat_words"),
    ).select("*", "by_line.*").drop("by_line")


def common_lines(rows: DataFrame, line_limit: int, line_percent: float) -> DataFrame:
    """The lines (host, hash) that are boilerplate in ``rows`` (host, lines), where each row is a document."""
    once = rows.select("host", F.explode(F.array_distinct(F.transform("lines", lambda x: x["hash"]))).alias("hash"))
    lines = once.groupBy("host", "hash").agg(F.count("*").alias("n")).where(F.col("n") > line_limit)
    hosts = rows.groupBy("host").agg(F.count("*").alias("n_documents"))
    return lines.join(hosts, "host").where(100 * F.col("n") > line_percent * F.col("n_documents")).select("host", "hash")


def quality(docs: DataFrame, line_limit: int = LINE_LIMIT, line_percent: float = LINE_PERCENT) -> DataFrame:
    """Return measures and a verdict for each row of ``docs`` (doc_id, text, source).

    Columns: doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
    base_failed (under 10 words, or over a fifth of them repeated), kept and n_common_words
    (words in lines that stand in more than ``line_limit`` documents of the source and in more
    than ``line_percent`` percent of them).
    A null text has no words and fails.  Rows without a source count as one source; each
    row is a document of its own, also if it repeats a doc_id.
    """
    rows = text_measures(docs).withColumn("row", F.monotonically_increasing_id())
    rows = stored(rows.withColumn("host", F.coalesce("source", F.lit(""))), "measures")
    lines = rows.select("row", "host", F.explode("lines").alias("line")).select("row", "host", "line.hash", "line.n")
    common = lines.join(common_lines(rows, line_limit, line_percent), ["host", "hash"]).groupBy("row").agg(F.sum("n").alias("n_common_words"))

    words, left = F.col("n_words"), F.col("n_words") - F.col("n_common_words")
    failed = (words < 10) | (100 * F.col("n_repeat_words") > 20 * words)
    depleted = (F.col("n_common_words") > 0) & ((left < LEAST_WORDS) | (100 * left < LEAST_PERCENT * words))
    return (
        rows.join(common, "row", "left")
        .withColumn("n_common_words", F.coalesce("n_common_words", F.lit(0)).cast("long"))
        .withColumn("base_failed", failed)
        .withColumn("kept", ~failed & ~depleted)
        .select(
            "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "n_common_words"
        )
    )


def without_common_lines(docs: DataFrame, line_limit: int = LINE_LIMIT, line_percent: float = LINE_PERCENT) -> DataFrame:
    """Take the lines that :func:`quality` counts as common out of ``text``; all rows and columns stay.

    A source has few common lines: with a limit of 5 percent, at most twenty times as many as a
    document has lines.  They are looked up as one list for each source, which is repeated for a
    number of parts that the documents are dealt to, so a large source is not gathered in one task.
    """
    host = F.coalesce("source", F.lit(""))
    rows = stored(text_measures(docs).select(host.alias("host"), "lines"), "lines")
    common = common_lines(rows, line_limit, line_percent).groupBy("host").agg(F.collect_set("hash").alias("common"))
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    common = stored(common, "common-lines").withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))))
    part = F.pmod(F.monotonically_increasing_id(), F.lit(parts)).cast("int")
    rows = docs.select(F.struct("*").alias("row"), host.alias("host"), part.alias("part")).join(common, ["host", "part"], "left")
    kept = F.filter(F.split("row.text", "\n"), lambda x: ~F.array_contains("common", F.xxhash64(_line(x))))
    text = F.when(F.col("common").isNull(), F.col("row.text")).otherwise(F.array_join(kept, "\n"))
    return rows.select(*(text.alias(c) if c == "text" else F.col("row")[c].alias(c) for c in docs.columns))


def document_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """The quality verdict on every document."""
    return quality(read(spark, source_dir, "documents"))
