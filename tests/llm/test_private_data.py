"""Personal data is found as by a plain search with the documented patterns.  All of it is made up for the tests."""

import os
import re
from hashlib import sha256

from churnscope.llm import private_data
from conftest import data_root


def luhn(digits):
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0


def digits(text):
    return re.sub("[^0-9]", "", text)


PLAIN = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda t: True),
    "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda t: all(int(p) <= 255 for p in t.split("."))),
    "card": (r"[0-9]([\x20-]?[0-9])+", lambda t: 16 <= len(digits(t)) <= 19 and luhn(digits(t))),
    "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda t: 8 <= len(digits(t)) <= 15),
}


def plain_search(text):
    return [f"{k}:{m.start()}:{m.end()}" for k, (p, valid) in PLAIN.items() for m in re.finditer(p, text or "") if valid(m[0])]


def assert_as_plain(found, texts):
    for row in found:
        expected = plain_search(texts[row.doc_id])
        assert [s for s in row.spans.split(",") if s.split(":")[0] in PLAIN] == expected, texts[row.doc_id]
        assert row.base_sha256 == sha256(",".join(expected).encode()).hexdigest()
        assert [row[f"n_{k}"] for k in PLAIN] == [sum(s.startswith(k + ":") for s in expected) for k in PLAIN]
    assert len(found) == len(texts)


def test_odd_texts_match_a_plain_search(spark, tmp_path):
    card = "4539 1488 0343 6467"
    texts = [
        None, "", "nothing", "a@b.com_c@d.org", "a@b.com@c.org x@y@z.de .@-.- a@b. é@b.c", "1.2.3.4.5.6.7.8 999.1.2.3.4 001.02.3.0255 1.2.3.256",
        card, f"1{card}", f"1 {card}", f"1  {card}", f"{card}-", f"😀é {card.replace(' ', '-')} {card}", "0" * 16, "0" * 20, "0" * 19 + "x" + "0" * 17,
        "+1 (017) 555-7713 +1 2 ( +49.30.1234567)) +123456789012345 +1234567890123456 +12", "+1+23456789", "+1 555 123 4567 +4 5551234567",
        "1" * 5000, "a." * 5000 + "@", "+1" + " " * 50_000 + "2", "x@y" + ".z" * 50_000, "u@v.w 8.8.8.8 " * 4000, " ".join([card] * 3),
    ]
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    assert_as_plain(private_data.personal_data_in_documents(spark, str(tmp_path)).collect(), dict(enumerate(texts)))


def test_stored_documents(spark):
    folder = os.path.join(data_root(), "sf0.01")
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    found = private_data.personal_data_in_documents(spark, folder).collect()
    assert_as_plain(found, texts)
    assert sum(r.n_email + r.n_ip + r.n_card + r.n_phone for r in found)


def test_checks_and_context_words_decide_doubtful_spans(spark):
    texts = {
        "My IBAN is GB82 WEST 1234 5698 7654 32, thanks": ["iban"],
        "My IBAN is GB82 WEST 1234 5698 7654 33, thanks": [],
        "DE89370400440532013000": ["iban"],
        "Please call 555-012-3456 today": ["local_phone"],
        "The part has number 555-012-3456 today": [],
        "SSN: 078-05-1120": ["social_security"],
        "Item 078-05-1120": [],
        "Phone +1 (017) 555-7713": ["phone"],
    }
    rows = spark.createDataFrame([(t, "old") for t in texts], "text string, spans string")
    found = private_data.find_personal_data(rows).collect()
    assert {r.text: [s.kind for s in r.spans] for r in found} == texts
    scores = {r.text: s.score for r in found for s in r.spans}
    assert scores["My IBAN is GB82 WEST 1234 5698 7654 32, thanks"] > scores["DE89370400440532013000"]
    assert private_data.find_personal_data(rows.limit(0)).collect() == []
