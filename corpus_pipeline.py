"""Prepare a training corpus from the ``documents`` table.

Each stage takes the documents that the one before it kept and returns those
that go on, as they are to be used from then on.  The last stage returns tokens.

Ids may be null or repeated, so the stages tell rows apart by a key of their own.
The first stage adds it, and the mixing stage, which repeats rows, drops it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from indexlens.llm.byte_bpe import encode_texts
from indexlens.llm.mixing import mixing_rates
from indexlens.llm.near_duplicates import near_duplicate_groups
from indexlens.llm.quality_rules import quality_report
from indexlens.llm.secrets import find_secrets
from indexlens.session import materialize

#: Text that takes the place of a secret.
REDACTED = "[secret]"
#: Column with a number that is unique among the rows of a stage.
KEY = "_row"


def _keyed(docs: DataFrame) -> DataFrame:
    """The documents with a stored key."""
    return docs if KEY in docs.columns else materialize(docs.withColumn(KEY, F.monotonically_increasing_id()))


def apply_quality_rules(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop rejected documents, and the failed lines of the others."""
    kept = quality_report(docs).where("kept")
    return kept.withColumns({"text": F.col("clean_text"), "n_chars": F.length("clean_text").cast("long")}).select(
        *docs.columns, F.monotonically_increasing_id().alias(KEY))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates, that with the smallest id."""
    docs = _keyed(docs)
    order = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", KEY)
    kept = (near_duplicate_groups(docs, KEY).join(docs.select(KEY, "doc_id"), KEY)
            .groupBy("component_id").agg(F.min(order).alias("first")).select(f"first.{KEY}"))
    return docs.join(kept, KEY, "left_semi").select(docs.columns)


def _redact(text: Column, spans: Column) -> Column:
    """The text with each span, and spans that overlap it, replaced."""
    start = F.struct(F.lit("").alias("done"), F.lit(0).alias("at"))
    return F.aggregate(spans, start, lambda so_far, span: F.when(
        span["start"] >= so_far["at"], F.struct(
            F.concat(so_far["done"], F.substring(text, so_far["at"] + 1, span["start"] - so_far["at"]),
                     F.lit(REDACTED)).alias("done"), span["end"].alias("at")))
        .otherwise(F.struct(so_far["done"].alias("done"), F.greatest(so_far["at"], span["end"]).alias("at"))),
        lambda so_far: F.concat(so_far["done"], F.substring(text, so_far["at"] + 1, F.length(text))))


def redact_secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replace secrets; every document stays."""
    docs = _keyed(docs)
    spans = find_secrets(docs, KEY).where(F.size("spans") > 0)
    text = F.when(F.col("spans").isNull(), F.col("text")).otherwise(_redact(F.col("text"), F.col("spans")))
    return (docs.join(spans, KEY, "left").withColumn("text", text)
            .withColumn("n_chars", F.length("text").cast("long")).select(docs.columns))


def mix_domains(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Repeat or drop documents so that each is used as often as its rate says, on average.

    A document is used once for each whole unit of its rate, and once more with the
    rest as the probability, decided by a hash of its key.
    """
    docs = _keyed(docs)
    chance = F.pmod(F.xxhash64(KEY), F.lit(1 << 20)) / (1 << 20)
    uses = (F.floor("rate") + (chance < F.col("rate") - F.floor("rate")).cast("int")).cast("int")
    used = mixing_rates(spark, docs, tables_dir, KEY).select(KEY, uses.alias("_uses")).where("_uses > 0")
    return (docs.join(used, KEY).withColumn("_use", F.explode(F.sequence(F.lit(1), F.col("_uses"))))
            .drop(KEY, "_uses", "_use"))


def encode_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of each document."""
    return encode_texts(docs).select("doc_id", "lang", "source", "token_ids", F.size("token_ids").alias("n_tokens"))


STAGES = [
    ("quality rules", apply_quality_rules),
    ("near duplicates", drop_near_duplicates),
    ("secrets", redact_secrets),
    ("mixing", mix_domains),
    ("tokens", encode_documents),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each result is stored before the next stage reads it."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, tables_dir))
    return docs
