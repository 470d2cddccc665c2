"""What customers write, against whether they leave."""

from __future__ import annotations

import datetime as _dt
import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from churnscope.functions.columns import ts_literal
from churnscope.operators.rollups import churn_label
from churnscope.session import ensure_checkpoint_dir

WORD = r"[\p{L}\p{M}\p{N}]+"
SETTLED = r"[^\x{0}-\x{2FF}]"  # characters up to here never combine with others
ANY = ""  # stands for any word at all


def words_of(text: Column) -> Column:
    """The distinct words of a text: runs of letters, marks and numbers in lower case, accents composed.

    Spark has no function that composes accents, so texts that may need it, and only
    those, pass through Python.
    """

    @F.pandas_udf(StringType())
    def compose(texts: pd.Series) -> pd.Series:
        return texts.map(lambda text: unicodedata.normalize("NFC", text), na_action="ignore")

    composed = F.coalesce(compose(F.when(text.rlike(SETTLED), text)), text)
    return F.array_distinct(F.regexp_extract_all(F.lower(composed), F.lit(WORD), F.lit(0)))


def churn_by_word(tickets: DataFrame, responses: DataFrame, customers: DataFrame, as_of: _dt.datetime) -> DataFrame:
    """For every word the customers who used it, how many of them left, and that rate over the rate of all who wrote.

    Texts count up to ``as_of`` and only from before the customer left.  A customer
    counts once per word: rows are reduced per word and customer before they are
    counted per word, so a word that everybody uses is spread over tasks.
    """
    ensure_checkpoint_dir(customers.sparkSession)
    texts = tickets.select("customer_id", F.col("created_at").alias("at"), F.explode(F.array("subject", "description")).alias("text"))
    texts = texts.union(responses.select("customer_id", F.col("responded_at").alias("at"), F.col("comment").alias("text")))
    written = texts.filter((F.col("at") <= ts_literal(as_of)) & F.col("text").rlike(WORD))
    authors = customers.select("customer_id", "churned_at").distinct()
    before = F.col("churned_at").isNull() | (F.col("at") < F.col("churned_at"))
    words = F.explode(F.array_append(words_of(F.col("text")), F.lit(ANY)))
    used = written.join(authors, "customer_id").filter(before).select("customer_id", churn_label(F.col("churned_at"), as_of).alias("left"), words.alias("word"))
    counts = used.distinct().groupBy("word").agg(F.count(F.lit(1)).alias("n_customers"), F.sum("left").alias("n_churners")).checkpoint()
    rate = F.col("n_churners") / F.col("n_customers")
    overall = counts.filter(F.col("word") == ANY).select(F.when(rate > 0, rate)).scalar()
    return counts.filter(F.col("word") != ANY).select("word", "n_customers", "n_churners", rate.alias("churn_rate"), (rate / overall).alias("lift"))
