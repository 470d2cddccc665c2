"""Personal data in texts: patterns propose spans, checks confirm them, nearby words decide doubtful ones.

All of it is column expressions: texts stay inside Spark's own engine.

The patterns are written to take linear time on any text: a run of characters is
consumed whole and tried from its start only, which finds the same spans as trying
every place in it.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from churnscope.llm.texts import read_table

NEAR = 48  # characters on either side that are searched for context words
CONTEXT = 0.4  # what a context word adds to a score
CERTAIN = 0.5  # least score of a reported span
BLOCK = 512


def code_at(text: Column, place: Column) -> Column:
    return F.ascii(F.substr(text, place, F.lit(1)))


def passes_luhn(digits: Column) -> Column:
    """Whether the last digit is the check digit of the others."""

    def add(total: Column, place: Column) -> Column:
        digit = code_at(digits, -place) - 48
        doubled = digit * 2 - F.when(digit > 4, 9).otherwise(0)
        return total + F.when(place % 2 == 0, doubled).otherwise(digit)

    return F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), add) % 10 == 0


def passes_mod_97(account: Column) -> Column:
    """Whether an account number without blanks has the right check digits in places three and four."""
    turned = F.concat(F.substr(account, F.lit(5)), F.substr(account, F.lit(1), F.lit(4)))

    def add(rest: Column, place: Column) -> Column:
        code = code_at(turned, place)  # letters count from A = 10
        return F.when(code < 58, rest * 10 + code - 48).otherwise(rest * 100 + code - 55) % 97

    return F.aggregate(F.sequence(F.lit(1), F.length(turned)), F.lit(0), add) == 1


def has_digits(least: int, most: int) -> Callable[[Column], Column]:
    return lambda found: F.length(F.translate(found, "+ ().-", "")).between(least, most)


def is_address(found: Column) -> Column:
    """Four numbers of at most 255 each; leading zeros don't matter."""

    def small(part: Column) -> Column:
        part = F.ltrim(part, F.lit("0"))
        return (F.length(part) < 3) | ((F.length(part) == 3) & (part <= "255"))

    return F.forall(F.split(found, r"\."), small)


@dataclass(frozen=True)
class Kind:
    """A kind of personal data; texts without a match of ``sign`` are not searched."""

    name: str
    sign: str
    pattern: str
    check: Callable[[Column], Column]
    score: float  # without context words
    words: str


LOCAL = "A-Za-z0-9._%+-"
PHONE_WORDS = "phone|call|tel|telephone|mobile|fax|telefon|anrufen|téléphone|appelez|teléfono|llame"
KINDS = [
    Kind("email", "@", rf"(?:\G|(?<![{LOCAL}]))[{LOCAL}]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++", lambda found: F.lit(True), 0.9, "mail|email|contact"),
    Kind("ip", r"[0-9]\.[0-9]", r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}", is_address, 0.6, "ip|host|server|address"),
    # 16 to 19 digits with single blanks or dashes between, and no further digit on either side
    Kind(
        "card", "[0-9][ -]?[0-9][ -]?[0-9]", r"(?<![0-9])(?<![0-9][ -])[0-9](?:[ -]?[0-9]){15,18}+(?![ -]?[0-9])",
        lambda found: passes_luhn(F.translate(found, " -", "")), 0.7, "card|visa|credit|karte|carte|tarjeta",
    ),
    Kind("phone", r"\+[0-9]", r"\+[0-9][ ().0-9-]+[0-9]", has_digits(8, 15), 0.6, PHONE_WORDS),
    Kind(
        "iban", "[A-Z]{2}[0-9]{2}", r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?:[A-Z0-9]{11,30}+|(?: [A-Z0-9]{4}){2,7}+(?: [0-9]{1,3})?+)(?![A-Za-z0-9])",
        lambda found: passes_mod_97(F.translate(found, " ", "")), 0.8, "iban|account|konto|compte|cuenta",
    ),
    # these could be any number: only context words make them certain
    Kind(
        "local_phone", "[0-9][ -][0-9]", r"(?<![0-9+(-])(?<![0-9)][ .-])[0-9]{2,5}+(?:[ -][0-9]{2,5}+){1,4}+(?![ -]?[0-9])",
        has_digits(7, 12), 0.2, PHONE_WORDS,
    ),
    Kind("social_security", "[0-9]-[0-9]", r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])", lambda found: F.lit(True), 0.2, "ssn|social security"),
]
BASE = [kind.name for kind in KINDS[:4]]  # reported whatever stands nearby


def totals_before(lengths: Column) -> Column:
    """For each length the sum of those before it.

    Sums are worked out for blocks first, then inside each: appending to one long
    array would copy it each time.
    """

    def sums(values: Column, start: Column) -> Column:
        grown = F.aggregate(values, F.array(start), lambda all_, value: F.concat(all_, F.array(F.element_at(all_, -1) + value)))
        return F.slice(grown, 1, F.size(values))

    blocks = F.transform(F.sequence(F.lit(0), F.floor((F.size(lengths) - 1) / BLOCK).cast("int")), lambda i: F.slice(lengths, i * BLOCK + 1, BLOCK))
    whole = F.transform(blocks, lambda values: F.aggregate(values, F.lit(0), lambda total, value: total + value))
    return F.flatten(F.zip_with(blocks, sums(whole, F.lit(0)), sums))


def certain_spans(kind: Kind, found: Column, gaps: Column, offsets: Column) -> Column:
    """Spans of the matches ``found`` that pass the check of their kind and score enough.

    ``gaps`` is the text around the matches, one more than there are; ``offsets`` is the
    length of all gaps and matches before each gap.
    """
    words = rf"(?iu)(?<!\p{{L}})(?:{kind.words})(?!\p{{L}})"

    def span(match: Column, place: Column) -> Column:
        before, after = F.get(gaps, place), F.get(gaps, place + 1)
        start = F.get(offsets, place) + F.length(before)
        nearby = F.right(before, F.lit(NEAR)).rlike(words) | F.left(after, F.lit(NEAR)).rlike(words)
        score = F.lit(kind.score) + F.when(nearby, CONTEXT).otherwise(0.0)
        return F.struct(
            F.lit(kind.name).alias("kind"), start.alias("start"), (start + F.length(match)).alias("end"),
            F.least(score, F.lit(1.0)).alias("score"), kind.check(match).alias("valid"),
        )

    spans = F.filter(F.transform(found, span), lambda s: s["valid"] & (s["score"] >= CERTAIN))
    return F.transform(spans, lambda s: s.dropFields("valid"))


def find_personal_data(rows: DataFrame, text: str = "text") -> DataFrame:
    """Add ``spans``: kind, start, end (code points from 0, end exclusive) and score, in order of ``KINDS``, then start.

    Matches of a kind don't overlap; those that fail their check are dropped.  Context
    words count up to the next match of the kind.  A null or empty text has no spans.
    A column ``spans`` of ``rows`` is replaced.
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    out = rows.drop("spans")
    found, gaps, offsets = F.col("_found"), F.col("_gaps"), F.col("_offsets")
    for kind in KINDS:
        # each step on its own, so that no search runs twice
        out = out.withColumn("_found", F.when(whole.rlike(kind.sign), F.regexp_extract_all(whole, F.lit(kind.pattern), F.lit(0))))
        out = out.withColumn("_gaps", F.when(F.size(found) > 0, F.split(whole, kind.pattern, -1)))
        lengths = F.zip_with(F.slice(gaps, 1, F.size(found)), found, lambda gap, match: F.length(gap) + F.length(match))
        out = out.withColumn("_lengths", F.when(gaps.isNotNull(), lengths))
        out = out.withColumn("_offsets", F.when(gaps.isNotNull(), totals_before(F.col("_lengths"))))
        out = out.withColumn(f"_{kind.name}", F.when(gaps.isNotNull(), certain_spans(kind, found, gaps, offsets)))
    none = F.array().cast("array<struct<kind:string,start:int,end:int,score:double>>")
    names = [f"_{kind.name}" for kind in KINDS]
    every = F.concat(*(F.coalesce(name, none) for name in names))
    return out.withColumn("spans", every).drop("_found", "_gaps", "_lengths", "_offsets", *names)


def written(spans: Column) -> Column:
    """Spans as kind:start:end, joined by commas."""
    return F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])))


def personal_data_in_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where every document holds personal data, and how often each common kind."""
    found = find_personal_data(read_table(spark, folder, "documents").select("doc_id", "text"))
    kinds = F.transform("spans", lambda s: s["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, name))).cast("long") for name in BASE]
    base = F.filter("spans", lambda s: s["kind"].isin(BASE))
    return found.select("doc_id", *(count.alias(f"n_{name}") for name, count in zip(BASE, counts)), F.sha2(written(base), 256).alias("base_sha256"), written(F.col("spans")).alias("spans"))
