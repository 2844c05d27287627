"""Token alignment against a version that lists every link."""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from indexlens.llm import token_alignment

ODD = ["", None, " ", "   ", "a", " a", "a ", "a  b   ", "\n", "a\n b", "a \n\n  b", "<|endoftext|> </s> <s>", "x▁y", "▁",
       "tab\t \t x", "   x   y", "漢字 仮名 🙂🙂 é é", "don't they'll 12345678 3.14", "\x00 \x07a", "=" * 300,
       "ab" * 200 + " " * 40, "a" * 500, " " * 30 + "x", "\r\n\r\n", "\x1c \x1d x"]


def plain(texts):
    """Counts, links and groups of each text, from the libraries' own encodings of whole texts."""
    import sentencepiece
    from tokenizers import Tokenizer

    folder = os.environ["TOKENIZER_DIR"]
    first = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json")
    first.encode_special_tokens = True
    second = sentencepiece.SentencePieceProcessor(model_file=f"{folder}/piece_bpe_32k.model")
    ranks = token_alignment.load_pair(folder)
    sizes = ranks.a_sizes
    found = []
    for text in texts:
        a = first.encode(f" {text or ''}", add_special_tokens=False).ids
        b = second.encode(text or "")
        pieces = [bytes([int(second.id_to_piece(i)[3:5], 16)]) if second.is_byte(i)
                  else second.id_to_piece(i).replace("▁", " ").encode() for i in b]
        if not text or b"".join(pieces) != f" {text}".encode():
            found.append(([], [], []))
            continue
        ends_a, ends_b = np.cumsum(sizes[a]).tolist(), np.cumsum(list(map(len, pieces))).tolist()
        groups, cuts = [], sorted(set(ends_a) & set(ends_b))
        for low, high in zip([0, *cuts], cuts):
            groups.append(([i for i, end in zip(a, ends_a) if low < end <= high],
                           [i for i, end in zip(b, ends_b) if low < end <= high]))
        found.append((a, b, groups))
    links = [Counter((x, y) for own_a, own_b in groups for x in own_a for y in own_b) for _, _, groups in found]
    counts = Counter(pair for own in links for pair in own)
    best = defaultdict(int)
    for (x, _), n in counts.items():
        best[x] = max(best[x], n)
    for (a, b, groups), own in zip(found, links):
        text = ";".join(",".join(map(str, x)) + "|" + ",".join(map(str, y)) for x, y in groups)
        yield (len(a), len(b), len(groups), own.total(), sum(n for p, n in own.items() if counts[p] == best[p[0]]),
               sum(n * counts[p] for p, n in own.items()), hashlib.sha256(text.encode()).hexdigest() if a else "")


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(7)
    parts = [x for x in ODD if x] + ["the ", "token ", "word", "Über", " ", ".\n", "naïve "]
    return ODD + ["".join(rng.choice(parts) for _ in range(rng.choice([2, 9, 40]))) for _ in range(120)] + ["a b"] * 5


@pytest.mark.parametrize("block", [1 << 21, 50])
def test_alignment_matches_listed_links(spark, texts, monkeypatch, block):
    monkeypatch.setattr(token_alignment, "BLOCK_ENTRIES", block)
    monkeypatch.setattr(token_alignment, "_SLICE_CHARS", 4 * block)
    docs = spark.createDataFrame([(i, x, i, i) for i, x in enumerate(texts)], "doc_id long, text string, a long, block long")
    rows = token_alignment.align_tokens(docs.repartition(3)).collect()
    assert {r[0]: tuple(r)[1:] for r in rows} == dict(enumerate(plain(texts)))


def test_repeated_and_missing_ids_stay_rows(spark):
    docs = spark.createDataFrame([(1, "a b"), (1, "a b"), (None, "a b"), (None, None)], "doc_id long, text string")
    rows = token_alignment.align_tokens(docs).collect()
    assert sorted((r.doc_id or 0, r.n_links, r.count_sum) for r in rows) == [(0, 0, 0), (0, 2, 6), (1, 2, 6), (1, 2, 6)]
    assert token_alignment.align_tokens(docs.limit(0)).collect() == []


def test_large_groups_have_the_same_entries(texts, monkeypatch):
    pair = token_alignment.load_pair(os.environ["TOKENIZER_DIR"])
    own = [x or "" for x in texts]
    b = pair.encode_b(own)
    sides = [[np.zeros(0, np.int64) if x is None else y for x, y in zip(b, side)] for side in (map(pair.encode_a, own), b)]
    aligned = token_alignment.Alignment(pair, *sides)
    keys, times = aligned.entries()
    assert times.sum() == aligned.n_links.sum()
    monkeypatch.setattr(token_alignment, "_SMALL_GROUP", 1)
    assert [x.tolist() for x in aligned.entries()] == [keys.tolist(), times.tolist()]


def test_bitmaps_keep_every_member():
    keys = np.unique(np.random.default_rng(1).integers(0, 9, 400) << 24 | np.random.default_rng(2).integers(0, 5000, 400))
    pairs, ones, bounds, stored = token_alignment.bitmaps(keys)
    back = [(int(pair) << 24) | int(place) for pair, low, high in zip(pairs, bounds, bounds[1:])
            for place in token_alignment.members(stored[low:high])[0]]
    assert back == keys.tolist() and ones.sum() == len(keys)
