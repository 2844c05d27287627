"""Toxicity scores of texts, after undoing disguised spellings.

Writers hide words as "1d10t", "i d i o t" or "idiooot".  Such a spelling is
read as the output of a noisy channel: every character may stand for itself or
for letters that look alike, and repeats may have been added.  The Viterbi
algorithm picks the reading that a character language model finds likeliest.
A classifier then scores the restored text.

The language model is built from the words of the whole corpus, so that it knows
the language at hand.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from indexlens.llm.shipping import ship_package
from indexlens.llm.text_classifier import fit_on_table, sample_labelled

#: Score from which a text counts as toxic.
THRESHOLD = 0.3
#: What a character in a word may stand for besides itself.
LOOKALIKES = {"0": "o", "1": "il", "3": "e", "4": "a", "5": "s", "7": "t", "8": "b", "9": "g",
              "@": "a", "$": "s", "!": "i", "|": "l", "+": "t"}
#: Log-probability that a writer put a look-alike for a letter, or repeated one.
DISGUISE_COST = -1.0

_SIGN = r"(?:[^\W_]|[@$!|+])"
#: Words that mix letters and look-alikes, letters repeated three times or more, and single characters in a row.
DISGUISED = re.compile(
    rf"(?<![^\W_])(?<![@$!|+])(?:(?:[^\W\d_]++(?=[0-9@$!|+])|[0-9@$!|+]++(?=[^\W\d_])){_SIGN}++"
    rf"|(?=[^\W\d_]*?([^\W\d_])\1\1)[^\W\d_]++"
    rf"|(?P<spaced>(?:{_SIGN}[ .*_-]){{2,}}{_SIGN}(?!{_SIGN})))")

#: Symbols of the language model: 0 for a word's edge, 1 to 26 for the letters, 27 for others.
_SIZE = 28
_OTHER = 27
_CODES = {chr(96 + code): code for code in range(1, _OTHER)}
_BYTE_CODES = np.full(256, _OTHER, np.int64)
_BYTE_CODES[97:123] = np.arange(1, _OTHER)
_BYTE_CODES[10] = 0

_LETTER = np.zeros(256, bool)
_LETTER[[*range(65, 91), *range(97, 123), *range(128, 256)]] = True
_LOOKALIKE = np.zeros(256, bool)
_LOOKALIKE[list(b"0123456789@$!|+")] = True
_SEPARATOR = np.zeros(256, bool)
_SEPARATOR[list(b" .*_-")] = True


def maybe_disguised(texts: list[str]) -> np.ndarray:
    """Which texts can hold a disguised spelling; the others need no search."""
    joined = np.frombuffer(("\n".join(texts) + "\n" * 8).encode("utf-8", "replace"), np.uint8)
    joined = joined[(joined & 0xC0) != 0x80]  # one byte per character
    letter, gap, size = _LETTER[joined], _SEPARATOR[joined], len(joined) - 7
    at = lambda flags, k: flags[k:size + k]
    lookalike = _LOOKALIKE[joined]
    sign = letter | lookalike
    hits = (at(lookalike, 0) & at(letter, 1)) | (at(letter, 0) & at(lookalike, 1))
    hits |= at(letter, 0) & (at(joined, 0) == at(joined, 1)) & (at(joined, 1) == at(joined, 2))
    hits |= at(sign, 0) & at(gap, 1) & at(sign, 2) & at(gap, 3) & at(sign, 4) & ~at(sign, 5)
    before = np.concatenate([[0], np.cumsum(hits)])
    bounds = np.minimum(np.cumsum([0] + [len(text) + 1 for text in texts]), size)
    return before[bounds[1:]] > before[bounds[:-1]]


class Restorer:
    """Undoes disguised spellings under a character trigram model."""

    def __init__(self, trigrams: np.ndarray) -> None:
        counts = trigrams.reshape(_SIZE, _SIZE, _SIZE) + 0.1
        self._scores = np.log(counts / counts.sum(2, keepdims=True)).tolist()
        self._read = lru_cache(1 << 16)(self._viterbi)

    def _viterbi(self, word: str) -> tuple[float, str]:
        """Score and text of the likeliest reading of a lower-case word without separators.

        A state is the last two symbols and the last character read.  It keeps
        its best score and reading.
        """
        runs = [(m[1], len(m[0])) for m in re.finditer(r"(.)\1*", word)]
        states = {(0, 0): (0.0, "")}
        for char, times in runs:
            letters = [(char, 0.0)] if char.isalpha() else [(x, DISGUISE_COST) for x in LOOKALIKES.get(char, "")]
            options = [] if char.isalpha() else [(char * times, 0.0)]
            for letter, cost in letters:
                if times < 3:
                    options.append((letter * times, cost * times))
                else:
                    options += [(letter, cost + DISGUISE_COST), (letter * 2, cost + DISGUISE_COST)]
            following: dict[tuple[int, int], tuple[float, str]] = {}
            for (a, b), (score, read) in states.items():
                for text, cost in options:
                    x, y, total = a, b, score + cost
                    for letter in text:
                        code = _CODES.get(letter, _OTHER)
                        total += self._scores[x][y][code]
                        x, y = y, code
                    if (x, y) not in following or total > following[x, y][0]:
                        following[x, y] = (total, read + text)
            states = following
        return max((score + self._scores[a][b][0], read) for (a, b), (score, read) in states.items())

    def restore_all(self, texts: list[str | None]) -> list[str]:
        """The texts with each disguised spelling replaced by its reading."""
        texts = [text or "" for text in texts]
        return [self.restore(text) if maybe else text for text, maybe in zip(texts, maybe_disguised(texts))]

    def restore(self, text: str) -> str:
        return DISGUISED.sub(self._restored, text)

    def _restored(self, found: re.Match) -> str:
        """The reading of a match, or the match if it is likelier as it stands."""
        word = found[0].lower()
        if found["spaced"] is None:
            read = self._read(word)[1]
            return found[0] if read == word else read
        signs = word[::2]
        if not any(map(str.isalpha, signs)):
            return found[0]
        score, read = self._read(signs)
        codes = [_CODES.get(sign, _OTHER) for sign in signs]
        return read if score > sum(self._scores[0][0][x] + self._scores[0][x][0] for x in codes) else found[0]


def _word_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, batch.num_rows, 1024):
            counts: Counter[str] = Counter()
            for text in batch.column(0).slice(at, 1024):
                counts.update((text.as_py() or "").lower().split())
            yield pa.RecordBatch.from_arrays([pa.array(counts.keys(), pa.string()), pa.array(counts.values(), pa.int64())],
                                             names=["word", "times"])


def _trigram_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sum over the words' trigrams of a weight that grows with the logarithm of a word's count."""
    total = np.zeros(_SIZE**3)
    for batch in batches:
        data = [word.encode("utf-8", "replace") + b"\n\n" for word in batch.column(0).to_pylist()]
        codes = _BYTE_CODES[np.frombuffer(b"\n\n" + b"".join(data), np.uint8)]
        weights = np.repeat(1 + np.log(batch.column(1).to_numpy()), [len(x) for x in data])
        trigrams = (codes[:-2] * _SIZE + codes[1:-1]) * _SIZE + codes[2:]
        total += np.bincount(trigrams, weights, _SIZE**3)
    seen = np.flatnonzero(total)
    yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], names=["trigram", "weight"])


def character_model(docs: DataFrame, text_col: str = "text") -> np.ndarray:
    """Trigram weights over all words that a corpus uses at least twice.

    The model has 28 symbols, so at most 21,952 numbers reach the driver.
    """
    words = (docs.select(text_col).mapInArrow(_word_counts, "word string, times long")
             .groupBy("word").agg(F.sum("times").alias("times")).where("times > 1"))
    rows = (words.mapInArrow(_trigram_counts, "trigram long, weight double")
            .groupBy("trigram").agg(F.sum("weight").alias("weight")).toArrow())
    model = np.zeros(_SIZE**3)
    model[rows.column(0).to_numpy()] = rows.column(1).to_numpy()
    return model


def score_toxicity(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Score every text: ``id_col``, ``score`` (0 to 1) and ``predicted`` (0 or 1).

    ``labels`` has the columns ``id_col`` and ``label`` (1 = toxic) for some of the
    documents; the classifier is fitted on a bounded sample of these.  A null text counts as
    empty.  With no labelled rows every text scores 0.5.
    """
    spark = docs.sparkSession
    ship_package(spark)
    trigrams = character_model(docs, text_col)
    sample = sample_labelled(docs, labels, id_col, text_col)
    model = spark.sparkContext.broadcast((trigrams, fit_on_table(sample, 2, Restorer(trigrams).restore_all)))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trigrams, classifier = model.value
        restorer = Restorer(trigrams)
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                restored = restorer.restore_all(part.column(1).to_pylist())
                scores = classifier.predict(restored)[:, 1]
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array(scores), pa.array((scores >= THRESHOLD).astype(np.int32))],
                    names=[id_col, "score", "predicted"])

    return docs.select(F.col(id_col).cast("long").alias(id_col), text_col).mapInArrow(
        score, f"`{id_col}` long, score double, predicted int")


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document; a quarter of the labels is held out by a checksum of the id."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet").where(~held_out)
    return score_toxicity(docs, labels.select("doc_id", F.col("toxic").alias("label"))).select("doc_id", held_out.alias("held_out"), "score", "predicted")
