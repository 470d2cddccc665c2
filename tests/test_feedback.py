"""Churn per word, against a plain count."""

from __future__ import annotations

import datetime as dt
import unicodedata

import regex
from pyspark.sql import functions as F

from churnscope.constants import AS_OF
from churnscope.operators.feedback import churn_by_word
from churnscope.plans.warehouse import complaint_words
from churnscope.sources.warehouse import read_table
from compare import assert_same_rows, rows_of_spark


def plain_counts(texts, churned_at):
    """texts: (customer, time, text); the words of each customer in sets."""
    users, everyone = {}, set()
    for customer, at, text in texts:
        left = churned_at.get(customer)
        if customer not in churned_at or at > AS_OF or (left is not None and at >= left):
            continue
        for word in regex.findall(r"[\p{L}\p{M}\p{N}]+", unicodedata.normalize("NFC", text or "").lower()):
            users.setdefault(word, set()).add(customer)
            everyone.add(customer)
    churners = {c for c, left in churned_at.items() if left is not None and left <= AS_OF}
    overall = len(everyone & churners) / len(everyone) if everyone else 0
    rows = [(w, len(c), len(c & churners), len(c & churners) / len(c)) for w, c in users.items()]
    return [(*row, row[3] / overall if overall else None) for row in rows]


def frames(spark, texts, churned_at):
    tickets = spark.createDataFrame([t for i, t in enumerate(texts) if i % 2], "customer_id string, created_at timestamp_ntz, subject string")
    responses = spark.createDataFrame(texts[::2], "customer_id string, responded_at timestamp_ntz, comment string")
    customers = spark.createDataFrame(list(churned_at.items()), "customer_id string, churned_at timestamp_ntz")
    return tickets.withColumn("description", F.lit(None).cast("string")).union(tickets.selectExpr("*", "subject")), responses, customers.union(customers)


def test_accents_emoji_copies_and_dates(spark):
    """Made-up complaints; the same word is written with composed and with combining accents."""
    june = dt.datetime(2024, 6, 1)
    churned_at = {"a": None, "b": dt.datetime(2024, 7, 1), "c": dt.datetime(2025, 2, 1), "d": june}
    texts = [
        (customer, at, text)
        for customer in "abcdx"
        for at in (june, dt.datetime(2024, 12, 1), dt.datetime(2025, 1, 2))
        for text in ("Café café, CAFE", "trop cher\U0001f621lent… no_4", None, " \t", "İST ΣΑΣ กำลัง 가", customer * 3)
    ]
    assert_same_rows(rows_of_spark(churn_by_word(*frames(spark, texts, churned_at), AS_OF)), plain_counts(texts, churned_at))


def test_no_churner_and_no_text(spark):
    texts = [("a", dt.datetime(2024, 6, 1), "word")]
    assert rows_of_spark(churn_by_word(*frames(spark, texts, {"a": None}), AS_OF)) == [("word", 1, 0, 0.0, None)]
    assert rows_of_spark(churn_by_word(*frames(spark, [("a", dt.datetime(2024, 6, 1), "?")] * 2, {"a": None}), AS_OF)) == []


def test_stored_tables(spark, small_dir):
    tickets, responses, customers = (read_table(spark, small_dir, n) for n in ("support_tickets", "nps_responses", "customers"))
    texts = [(r[0], r[1], text) for r in tickets.select("customer_id", "created_at", "subject", "description").collect() for text in r[2:]]
    texts += [tuple(r) for r in responses.select("customer_id", "responded_at", "comment").collect()]
    churned_at = dict(map(tuple, customers.select("customer_id", "churned_at").collect()))
    assert_same_rows(rows_of_spark(complaint_words(spark, small_dir)), plain_counts(texts, churned_at))
