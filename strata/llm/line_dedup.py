"""Line dedup over three-line windows.

Three consecutive lines that also stand elsewhere in the corpus mark copied
matter (menus, notices, repeated posts) far more safely than one line does.
Every window of three lines is hashed; the first occurrence, by document id
and then line, stays whole; the other lines that later occurrences cover go.
Windows overlap, so a copied stretch of any length from three lines is
covered from end to end. Where copies overlap, as in a text that repeats one line, the lines of
the first occurrence are not cut.

Lines are compared without white space at their ends, and lines without a
word are skipped when windows are formed. Texts of fewer than three such lines stay
as they are. Rows that share an id count as one document; rows without an id
keep their text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.text_columns import NOT_SPACE, SPACE, bind
from strata.sources.tables import scan_table

WINDOW_LINES = 3


def _windows(text: Column, width: int) -> Column:
    """(hash, first line, last line) of each window, line numbers from 0."""
    numbered = F.filter(
        F.transform(F.split(text, "\n"), lambda line, i: F.struct(line.alias("line"), i.alias("at"))),
        lambda x: x["line"].rlike(NOT_SPACE),
    )
    hashed = F.transform(numbered, lambda x: F.struct(
        F.xxhash64(F.regexp_replace(x["line"], f"^{SPACE}+|{SPACE}+$", "")).alias("hash"), x["at"].alias("at")))
    return bind(hashed, lambda x: F.when(
        F.size(x) >= width,
        F.transform(F.sequence(F.lit(0), F.size(x) - width), lambda i: F.struct(
            F.xxhash64(*[x[i + k]["hash"] for k in range(width)]).alias("hash"),
            x[i]["at"].alias("first"), x[i + (width - 1)]["at"].alias("last"))),
    ))


def repeated_lines(docs: DataFrame, key: str = "doc_id", text: str = "text", width: int = WINDOW_LINES) -> DataFrame:
    """Per document with repeated windows: ``key`` and ``lines``, the numbers
    (from 0) of the lines that later occurrences cover."""
    windows = docs.where(F.col(key).isNotNull()).select(
        F.col(key).alias("__id"), F.inline(_windows(F.col(text), width)))
    firsts = (
        windows.groupBy(F.col("hash").alias("__h"))
        .agg(F.min(F.struct("__id", "first")).alias("__first"), F.count(F.lit(1)).alias("__n"))
        .where(F.col("__n") > 1)
    )
    is_first = F.struct("__id", "first") == F.col("__first")
    found = windows.join(firsts, F.col("hash") == F.col("__h")).withColumn("__covered", F.sequence("first", "last"))

    def covered(which: Column) -> Column:
        return F.flatten(F.collect_set(F.when(which, F.col("__covered"))))

    return found.groupBy(F.col("__id").alias(key)).agg(
        F.array_except(covered(~is_first), covered(is_first)).alias("lines")).where(F.size("lines") > 0)


def mark_repeated_lines(docs: DataFrame, key: str = "doc_id", text: str = "text", width: int = WINDOW_LINES,
                        out: str = "repeated_lines") -> DataFrame:
    """Add ``out``: the numbers of the covered lines of each row, none being
    an empty list. An existing column of that name is replaced."""
    covered = repeated_lines(docs, key, text, width).select(F.col(key).alias("__key"), F.col("lines").alias("__lines"))
    joined = docs.drop(out).join(covered, F.col(key) == F.col("__key"), "left")
    return joined.withColumn(out, F.coalesce("__lines", F.array().cast("array<int>"))).drop("__key", "__lines")


def _without_lines(text: Column, numbers: Column) -> Column:
    return bind(F.split(text, "\n"), lambda lines: F.array_join(F.transform(
        F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), numbers), lambda i: lines[i]), "\n"))


def drop_repeated_lines(docs: DataFrame, key: str = "doc_id", text: str = "text",
                        width: int = WINDOW_LINES) -> DataFrame:
    """The same rows and columns, with later occurrences of repeated windows
    cut from ``text``; a text that consists of them becomes empty."""
    marked = mark_repeated_lines(docs, key, text, width, out="__repeated")
    cut = F.when(F.size("__repeated") == 0, F.col(text)).otherwise(_without_lines(F.col(text), F.col("__repeated")))
    return marked.withColumn(text, cut).select(*docs.columns)


def document_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents without their repeated lines, and how many those were."""
    docs = scan_table(spark, tables_dir, "documents", ["doc_id", "text"])
    return mark_repeated_lines(docs).select(
        "doc_id",
        F.coalesce(F.size(F.split("text", "\n")), F.lit(0)).alias("n_lines"),
        F.size("repeated_lines").alias("n_removed"),
        F.when(F.size("repeated_lines") == 0, F.col("text"))
        .otherwise(_without_lines(F.col("text"), F.col("repeated_lines"))).alias("text"),
    )
