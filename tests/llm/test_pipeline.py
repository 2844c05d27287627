"""The stages that prepare a corpus, on small rows built here."""

from __future__ import annotations

import random
from collections import Counter

import corpus_pipeline
from indexlens.llm import mixing

DOC = "doc_id long, text string, lang string, source string, n_chars long"


def documents(spark, rows):
    return spark.createDataFrame([(i, text, "en", "web", len(text or "")) for i, text in rows], DOC)


def prose(seed: int) -> str:
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(5000)}" for _ in range(60))


def test_near_duplicates_with_null_and_repeated_ids(spark):
    texts = [prose(k) for k in range(4)]
    docs = documents(spark, [(None, texts[0]), (None, texts[1]), (7, texts[2]), (7, texts[2]), (7, texts[3]),
                             (3, texts[1])])
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, "").collect()
    assert Counter((r.doc_id, r.text) for r in kept) == Counter(
        [(None, texts[0]), (3, texts[1]), (7, texts[2]), (7, texts[3])])


def test_secrets_of_null_and_repeated_ids(spark):
    # The passwords are made up for this test.
    docs = documents(spark, [(None, "a password=hunter2hunter2 b"), (5, "password=hunter3hunter3"),
                             (5, "password=hunter3hunter3"), (5, "plain"), (None, None)])
    found = corpus_pipeline.redact_secrets(spark, docs, "").collect()
    assert Counter((r.doc_id, r.text) for r in found) == Counter(
        [(None, "a [secret] b"), (5, "[secret]"), (5, "[secret]"), (5, "plain"), (None, None)])


def test_mixing_repeats_documents_by_their_rates(spark, monkeypatch):
    rates = {"never": 0.0, "half": 0.5, "once": 1.0, "often": 3.25}
    docs = documents(spark, [(None if k % 2 else 1, text) for text in rates for k in range(400)])

    def rated(spark, docs, tables_dir, key_col="doc_id"):
        return docs.selectExpr(key_col, "CASE text WHEN 'never' THEN 0.0D WHEN 'half' THEN 0.5D WHEN 'once' THEN 1.0D "
                               "ELSE 3.25D END AS rate")

    monkeypatch.setattr(corpus_pipeline, "mixing_rates", rated)
    mixed = corpus_pipeline.mix_domains(spark, docs, "")
    assert mixed.columns == docs.columns
    times = Counter(r.text for r in mixed.collect())
    assert times["never"] == 0 and times["once"] == 400
    assert abs(times["half"] - 200) < 50 and abs(times["often"] - 1300) < 50


def test_mixing_fills_a_scarce_domain(spark, tmp_path):
    words = {0: "calm river meadow", 1: "buy cheap now", 2: "grobian lump"}
    domains = [0] * 900 + [1] * 90 + [2] * 5
    docs = documents(spark, [(i, f"{words[k]} {prose(i)}") for i, k in enumerate(domains)])
    labels = [(i, int(k == 2), int(k != 1)) for i, k in enumerate(domains)]
    spark.createDataFrame(labels, "doc_id long, toxic int, quality int").write.parquet(str(tmp_path / "labels.parquet"))
    expected = mixing.mixing_rates(spark, docs, str(tmp_path)).selectExpr("sum(rate)").first()[0]
    mixed = corpus_pipeline.mix_domains(spark, docs, str(tmp_path)).collect()
    assert abs(len(mixed) - expected) < 60
    assert sum("grobian" in r.text for r in mixed) > 5
