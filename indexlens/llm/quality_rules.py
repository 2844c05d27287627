r"""Line-first quality rules for documents, in built-in Spark expressions only.

Each line is judged on its own: broken punctuation, navigation, symbol noise and
boilerplate phrases fail it.  A document that loses more than ``MAX_LOST`` per
cent of its text with the failed lines is rejected.  Documents that are too
short or mostly repeat themselves are rejected as well.

Words are runs of characters other than space and ``\t`` to ``\r``.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

MIN_WORDS = 50
#: Most words, in per cent, that may lie in repeated three-word windows.
MAX_REPEATED = 50
#: Most text, in per cent, that a document may lose with its failed lines.
MAX_LOST = 40

WORD_BREAK = r"[\x20\x09-\x0D]+"
SYMBOLS = r"[#*$%&|<>]"
#: Marks of shouting or stuttering punctuation, of menus and of symbol noise.
MARKS = r"[!?]{2,}|[.,;:]{4,}|[|»›•·#*$%&<>]+"
#: A line fails with more than one mark per so many characters.
CHARS_PER_MARK = 30
#: Phrases of page furniture and legal notices, in lower case.
BOILERPLATE = (r"\b(?:all rights reserved|terms of (?:use|service)|privacy policy|cookie policy|uses? cookies"
               "|enable javascript|click here|sign up for|subscribe to our|log ?in to|share this|lorem ipsum"
               "|skip to (?:main )?content|add to cart)")
NOTICE_CHARS = 200


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once per row."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def failed_line(line: Column) -> Column:
    """Whether a line breaks a rule.

    Boilerplate phrases fail lines of up to ``NOTICE_CHARS`` characters, so that
    prose which mentions one survives.
    """
    length = F.length(line)
    return ((CHARS_PER_MARK * F.regexp_count(line, F.lit(MARKS)) > length)
            | ((length <= NOTICE_CHARS) & F.lower(line).rlike(BOILERPLATE)))


def _repeated_words(words: Column) -> Column:
    """Words that lie in a three-word window that the text holds twice or more."""
    windows = F.slice(F.transform(words, lambda word, i: F.xxhash64(word, F.get(words, i + 1), F.get(words, i + 2))),
                      F.lit(1), F.greatest(F.size(words) - 2, F.lit(0)))

    def covered(hashes: Column) -> Column:
        placed = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        repeated = _let(placed, lambda found: F.filter(
            found, lambda x, j: F.coalesce(x["h"] == F.get(found, j - 1)["h"], F.lit(False))
            | F.coalesce(x["h"] == F.get(found, j + 1)["h"], F.lit(False))))
        starts = F.sort_array(F.transform(repeated, lambda x: x["i"]))
        zero = F.struct(F.lit(0).alias("total"), F.lit(0).alias("end"))
        return F.aggregate(starts, zero, lambda at, i: F.struct(
            (at["total"] + i + 3 - F.greatest(i, at["end"])).alias("total"), (i + 3).alias("end")),
            lambda at: at["total"])

    return _let(windows, lambda hashes: F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), F.lit(0))
                .otherwise(covered(hashes)))


def quality_report(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Add the measures and the verdict to each document.

    New columns, which replace existing ones of the same names: ``n_words``,
    ``word_chars`` (code points in words), ``n_symbols``, ``n_dup_lines`` (lines
    with a word that equal an earlier line), ``n_repeat_words``, ``clean_text`` (the
    text without failed lines), ``base_failed``, ``lost_chars`` (code points of words
    in failed lines) and ``kept``.  A null
    text counts as empty, and is rejected for its length.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    measures = {
        "n_words": F.size("_words").cast("long"),
        "word_chars": F.length(F.array_join("_words", "")).cast("long"),
        "n_symbols": F.regexp_count(text, F.lit(SYMBOLS)).cast("long"),
        "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
        "n_repeat_words": _repeated_words(F.col("_words")).cast("long"),
        "clean_text": F.array_join(F.filter(F.split(text, "\n"), lambda line: ~failed_line(line)), "\n"),
    }
    # A generator of one row keeps later filters from computing the measures again.
    measured = F.explode(F.array(F.struct(*(value.alias(name) for name, value in measures.items())))).alias("_measured")
    report = (docs.withColumns({"_words": F.array_remove(F.split(text, WORD_BREAK), ""), "_lines": lines})
              .select(*docs.columns, measured).withColumns({name: F.col(f"_measured.{name}") for name in measures})
              .drop("_measured"))
    report = report.withColumn(
        "lost_chars", F.col("word_chars") - F.length(F.regexp_replace("clean_text", WORD_BREAK, "")))
    base_failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED * F.col("n_words"))
    return report.withColumn("base_failed", base_failed).withColumn(
        "kept", ~F.col("base_failed") & (100 * F.col("lost_chars") <= MAX_LOST * F.col("word_chars")))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality measures and verdict of every row of ``documents``."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    return quality_report(docs).drop("text", "clean_text")
