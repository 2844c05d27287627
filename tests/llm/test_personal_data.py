"""Personal data and revealing terms.  All addresses and numbers are made up."""

from __future__ import annotations

import random
import re
import time

import pytest

from indexlens.llm import personal_data

FORMS = (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
         r"[0-9]([\x20-]?[0-9])+", r"\+[0-9][\x20().0-9-]+[0-9]")


def plain(text):
    found = []
    for kind, form in enumerate(FORMS):
        for m in re.finditer(form, text):
            digits = re.sub("[^0-9]", "", m[0])
            luhn = sum(int(x) if i % 2 == 0 else sum(divmod(2 * int(x), 10)) for i, x in enumerate(reversed(digits)))
            if [True, all(int(x) <= 255 for x in m[0].split(".") if kind == 1), 12 <= len(digits) <= 19 and luhn % 10 == 0,
                    9 <= len(digits) <= 15][kind]:
                found.append((m.start(), kind, m.end()))
    return sorted(found)


def test_known_forms_match_their_patterns():
    rng = random.Random(2)
    parts = ["a@b.co", "x.y%", "@", ".", "-", " ", "+1 ", "(555) ", "4111 1111 1111 1111", "10.0.0.1", "256", "0012", "7", "é", "@d.e"]
    for _ in range(20000):
        text = "".join(rng.choice(parts) for _ in range(rng.randrange(12)))
        assert personal_data.known_forms(text) == plain(text), text


@pytest.mark.parametrize("text", ["a" * 10**6, "1" * 10**6, "a@" * 10**5, "+1" * 10**5, "+1 (" + "(" * 10**6, "1." * 10**5])
def test_long_runs_take_linear_time(text):
    start = time.monotonic()
    personal_data.known_forms(text)
    assert time.monotonic() - start < 5


@pytest.fixture(scope="module")
def found(spark):
    filler = "the and with from this that over under".split()
    rng = random.Random(4)
    line = lambda *words: " ".join([*words, *rng.sample(filler, 6)])
    texts = [line("Write", "to", "Marlowe", "at", "m.w@example.com") + ". From Marlowe" for _ in range(5)]
    texts += [line("Quillon", "knows", "m.w@example.com") for _ in range(3)] + [line("Quillon", "sleeps") for _ in range(9)]
    texts += [line("write", "to", "us", "at") for _ in range(200)] + ["Marlowe", None, "", "call +1 (555) 010-7788 now"]
    docs = spark.createDataFrame([(i, x, "x", 1) for i, x in enumerate(texts)], "doc_id long, text string, term string, row long")
    return texts, {r.doc_id: r for r in personal_data.find_personal_data(docs, sanitised=True).collect()}


def test_terms_that_reveal_an_address_are_removed_or_generalised(found):
    texts, rows = found
    words = lambda i: [(personal_data.KINDS[x.kind], texts[i][x.start:x.end]) for x in rows[i].spans]
    assert words(0) == [("removed", "Marlowe"), ("email", "m.w@example.com"), ("removed", "Marlowe")]
    assert rows[0].text.startswith("Write to  at [email] ") and "Marlowe" not in rows[0].text
    assert ("general", "Quillon") in words(5) and rows[5].text.startswith("[name] ")


def test_documents_without_personal_data_stay_as_they_are(found):
    texts, rows = found
    assert len(rows) == len(texts)
    for i in range(8, len(texts) - 1):
        assert rows[i].spans == [] and rows[i].text == (texts[i] or "")
    assert rows[len(texts) - 1].text == "call [phone] now"


def test_no_documents(spark):
    assert personal_data.find_personal_data(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def test_personal_data_is_counted_by_kind(spark, tmp_path):
    email, ip, card, phone = "a@b.example", "10.0.0.1", "4111 1111 1111 1111", "+1 (555) 010-7788"
    texts = [phone, f"{ip}, {email}", f"{card}; {card}; {email}", None, f"{email}, {ip}, {card}, {phone}, {phone}"]
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    found = personal_data.document_personal_data(spark, str(tmp_path)).collect()
    assert {r.doc_id: (r.n_email, r.n_ip, r.n_card, r.n_phone) for r in found} == {
        0: (0, 0, 0, 1), 1: (1, 1, 0, 0), 2: (1, 0, 2, 0), 3: (0, 0, 0, 0), 4: (1, 1, 1, 2)}
