"""Quality rules: base rules, then a likelihood ratio of hashed n-grams.

The base rules refuse texts of very few words and texts that repeat
themselves. The method's verdict compares two multinomials over hashed
n-grams: one fitted on trusted documents, one on the whole corpus. A
document's score is its log-likelihood ratio per n-gram; text made of
n-grams that trusted documents hardly use scores far below 0. Every document
is kept or refused by the same fixed threshold.

The n-grams are all words, all pairs of neighbouring words, and the last three
characters of each word, so that rare words share the evidence of their endings.

A NULL text has no words and fails the base rules.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.text_columns import NOT_SPACE, bind, shingle_hashes, words
from strata.sources.sinks import stage_table
from strata.sources.tables import scan_table

MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
REPEAT_WINDOW = 5
SYMBOLS = r"[#*$%&|<>]"
ENDING = 3
FEATURES = 1 << 14  # a power of two
# Nats per n-gram. Ordinary text lies near 0, and above -0.3 even in a language with few
# trusted documents; mark-up debris and lists lie below -1.2.
MIN_SCORE = -0.5
# Trusted documents the target is fitted on; the corpus side covers all documents.
MAX_TRUSTED = 20_000


def repeated_words(word_list: Column, width: int = REPEAT_WINDOW) -> Column:
    """How many words lie in a run of ``width`` words that occurs twice or
    more in the text, first occurrences included."""

    def covered(runs: Column) -> Column:
        ordered = F.sort_array(F.transform(runs, lambda h, i: F.struct(h.alias("run"), i.alias("at"))))

        def starts(x: Column) -> Column:
            def has_twin(r: Column, i: Column) -> Column:
                return r["run"].eqNullSafe(F.get(x, i - 1)["run"]) | r["run"].eqNullSafe(F.get(x, i + 1)["run"])

            return F.sort_array(F.transform(F.filter(x, has_twin), lambda r: r["at"]))

        return F.aggregate(
            bind(ordered, starts),
            F.struct(F.lit(0).alias("n"), F.lit(0).alias("end")),
            lambda acc, at: F.struct(
                (acc["n"] + at + width - F.greatest(acc["end"], at)).alias("n"), (at + width).alias("end")),
            lambda acc: acc["n"],
        )

    found = bind(shingle_hashes(word_list, width), lambda r: F.when(
        F.size(F.array_distinct(r)) < F.size(r), covered(r)).otherwise(0))
    return F.coalesce(found, F.lit(0))


def with_base_rules(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add the measures of the base rules and their verdict ``base_failed``."""
    body = F.coalesce(F.col(text), F.lit(""))
    full_lines = F.filter(F.split(body, "\n"), lambda line: line.rlike(NOT_SPACE))
    measured = docs.withColumn("__words", words(F.col(text))).withColumns({
        "n_words": F.size("__words").cast("long"),
        "word_chars": F.length(F.array_join("__words", "")).cast("long"),
        "n_symbols": (F.length(body) - F.length(F.regexp_replace(body, SYMBOLS, ""))).cast("long"),
        "n_dup_lines": bind(full_lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long"),
        "n_repeat_words": repeated_words(F.col("__words")).cast("long"),
    })
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))
    return measured.withColumn("base_failed", failed).drop("__words")


def ngram_features(text: Column, features: int = FEATURES) -> Column:
    """Hashed n-grams of a text, each a number below ``features``, a power of two. Every
    word gives three: itself, its ending, and its pair with the next word or the text's end."""

    def slot(*parts: Column) -> Column:
        return F.hash(*parts).bitwiseAND(F.lit(features - 1))

    return bind(words(text), lambda w: F.concat(
        F.transform(w, lambda x: slot(x)),
        F.transform(w, lambda x: slot(F.substring(x, -ENDING, ENDING), F.lit(1))),
        F.transform(w, lambda x, i: slot(x, F.get(w, i + 1), F.lit(2))),
    ))


def fit_ratio(docs: DataFrame, trusted: DataFrame, key: str = "doc_id", text: str = "text",
              features: int = FEATURES, max_trusted: int = MAX_TRUSTED) -> DataFrame:
    """One row with ``weights``: per n-gram, the log of its share among
    trusted documents over its share in the corpus, both with one count added.
    The corpus side counts every document. The target is fitted on at most
    ``max_trusted`` trusted ids, picked by hash. Without trusted documents all
    weights are about 0."""
    sample = (
        trusted.select(F.col(key).alias("__trusted")).where(F.col("__trusted").isNotNull()).distinct()
        .orderBy(F.xxhash64("__trusted")).limit(max_trusted)
    )
    marked = docs.join(F.broadcast(sample), F.col(key) == F.col("__trusted"), "left")
    counts = (
        marked.select("__trusted", F.explode(ngram_features(F.col(text), features)).alias("f"))
        .groupBy("f").agg(F.count("__trusted").alias("target"), F.count(F.lit(1)).alias("corpus"))
    )
    every = docs.sparkSession.range(features).select(F.col("id").cast("int").alias("f"))
    filled = F.broadcast(counts)
    rows = every.join(filled, "f", "left").select(
        "f", F.coalesce("target", F.lit(0)).alias("target"), F.coalesce("corpus", F.lit(0)).alias("corpus"))
    listed = rows.agg(
        F.sort_array(F.collect_list(F.struct("f", "target", "corpus"))).alias("x"),
        F.sum("target").alias("t"), F.sum("corpus").alias("c"))
    has_target = F.col("t") > 0
    return listed.select(F.transform("x", lambda x: F.when(has_target,
        F.log((x["target"] + 1) / (F.col("t") + features)) - F.log((x["corpus"] + 1) / (F.col("c") + features))
    ).otherwise(0.0)).alias("weights"))


def judge_quality(docs: DataFrame, trusted: DataFrame, key: str = "doc_id", text: str = "text",
                  min_score: float = MIN_SCORE) -> DataFrame:
    """Add the base measures, ``base_failed``, ``score`` and ``kept`` to every
    row; input columns of these names are replaced. A text without words has no score."""
    weights = stage_table(fit_ratio(docs, trusted, key, text), "quality-weights").scalar()
    total = bind(ngram_features(F.col(text)), lambda x: F.aggregate(
        x, F.lit(0.0), lambda acc, f: acc + F.get(F.col("__weights"), f), lambda acc: F.try_divide(acc, F.size(x))))
    scored = with_base_rules(docs, text).withColumn("__weights", weights).withColumn("score", total)
    return scored.withColumn("kept", ~F.col("base_failed") & (F.coalesce("score", F.lit(0.0)) >= min_score)).drop("__weights")


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Judge every document, trusting those labelled as good."""
    docs = scan_table(spark, tables_dir, "documents", ["doc_id", "text"])
    trusted = scan_table(spark, tables_dir, "labels").where("quality = 1")
    return judge_quality(docs, trusted).drop("text")
