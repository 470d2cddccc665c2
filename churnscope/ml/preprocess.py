"""Preprocessing statistics for the churn models and their application.

Fitting is a handful of DataFrame aggregates, so it scales with the data
and has a plain-SQL meaning: medians (exact, by selection),
means and population deviations after filling, most frequent categories and
sorted category lists.  The fitted statistics form a small table (one row
per model input) that is saved with the model and turned into literal
column expressions when applied, so new data is encoded exactly like the
training data.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from churnscope.constants import CATEGORY_FEATURES, NUMERIC_FEATURES
from churnscope.operators.selection import exact_quantiles

STATS_SCHEMA = T.StructType(
    [
        T.StructField("column_name", T.StringType()),
        T.StructField("kind", T.StringType()),
        T.StructField("fill_number", T.DoubleType()),
        T.StructField("mean", T.DoubleType()),
        T.StructField("scale", T.DoubleType()),
        T.StructField("fill_text", T.StringType()),
        T.StructField("categories", T.ArrayType(T.StringType())),
    ]
)


def _long_form(df: DataFrame, columns: list[str], value_type: str) -> DataFrame:
    items = F.explode(
        F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast(value_type).alias("value")) for c in columns])
    )
    return df.select("customer_id", items.alias("p")).select("customer_id", "p.column_name", "p.value")


def fit_preprocessor(train: DataFrame) -> DataFrame:
    """Fit the statistics table on training rows; all-NULL inputs get no row."""
    spark = train.sparkSession
    numeric = [c for c in NUMERIC_FEATURES if c in train.columns]
    categories = [c for c in CATEGORY_FEATURES if c in train.columns]
    medians = exact_quantiles(train, numeric)
    kept = [c for c in numeric if medians.get(c) is not None]
    moments = train.agg(
        *[F.avg(F.coalesce(F.col(c).cast("double"), F.lit(medians[c]))).alias(f"m_{c}") for c in kept],
        *[F.stddev_pop(F.coalesce(F.col(c).cast("double"), F.lit(medians[c]))).alias(f"s_{c}") for c in kept],
    ).first()
    rows = []
    for c in kept:
        sd = moments[f"s_{c}"]
        rows.append((c, "numeric", float(medians[c]), float(moments[f"m_{c}"]), 1.0 if not sd else float(sd), None, None))
    if categories:
        counts = (
            _long_form(train, categories, "string")
            .filter(F.col("value").isNotNull())
            .groupBy("column_name", "value")
            .agg(F.count(F.lit(1)).alias("n"))
        )
        fitted = counts.groupBy("column_name").agg(
            F.min_by("value", F.struct((-F.col("n")).alias("neg"), F.col("value"))).alias("fill_text"),
            F.sort_array(F.collect_set("value")).alias("categories"),
        )
        by_name = {r.column_name: r for r in fitted.collect()}
        for c in categories:
            if c in by_name:
                r = by_name[c]
                rows.append((c, "category", None, None, None, r.fill_text, list(r.categories)))
    return spark.createDataFrame(rows, STATS_SCHEMA)


def model_inputs(stats: DataFrame | list) -> list[str]:
    """Model input names in encoder order: numeric inputs first, then categories."""
    rows = stats.collect() if isinstance(stats, DataFrame) else stats
    names = {r.column_name for r in rows}
    return [c for c in NUMERIC_FEATURES if c in names] + [c for c in CATEGORY_FEATURES if c in names]


def encoding_columns(stats_rows: list) -> list[Column]:
    """Column expressions that encode one input each, named as the input."""
    by_name = {r.column_name: r for r in stats_rows}
    cols = []
    for name in model_inputs(stats_rows):
        r = by_name[name]
        if r.kind == "numeric":
            filled = F.coalesce(F.col(name).cast("double"), F.lit(r.fill_number))
            cols.append(((filled - F.lit(r.mean)) / F.lit(r.scale)).alias(name))
        else:
            filled = F.coalesce(F.col(name), F.lit(r.fill_text))
            position = F.array_position(F.array(*[F.lit(v) for v in r.categories]), filled)
            cols.append((position - 1).cast("double").alias(name))
    return cols


def preprocess(df: DataFrame, stats: DataFrame | list) -> DataFrame:
    """customer_id, churned and the encoded model inputs (27 when nothing was dropped)."""
    rows = stats.collect() if isinstance(stats, DataFrame) else stats
    keep = [c for c in ("customer_id", "churned") if c in df.columns]
    return df.select(*keep, *encoding_columns(rows))
