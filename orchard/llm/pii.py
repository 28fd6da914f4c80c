"""Personal data in texts: patterns propose spans, checksums and ranges confirm
them, and words nearby adjust their score. SQL functions only.

The patterns use possessive loops, which never give back what they have taken,
so that long runs of digits or dots take linear time and constant stack.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KINDS = ("email", "ip", "card", "phone", "iban")
BASE_KINDS = KINDS[:4]

_LOCAL = "[A-Za-z0-9._%+-]"
PATTERNS = {
    # A search that fails from the start of a run of characters would fail from
    # inside it too, so it starts only there or where the last match ended.
    "email": rf"(?:\G|(?<!{_LOCAL})){_LOCAL}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    # Digits with single spaces or hyphens between them, 14 digits or more.
    "card": r"(?<![0-9])(?<![0-9][ -])(?=(?:[0-9][ -]?){13}[0-9])[0-9](?:[ -]?[0-9])++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
    "iban": r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]){11,30}(?![A-Za-z0-9])",
}
# A cheap test that every text with a match passes.
HINTS = {"email": "@", "ip": ".", "card": "[0-9][0-9 -]{12}", "phone": "+", "iban": "[A-Z]{2}[0-9]{2}[ A-Z0-9]{11}"}

BASE_SCORE = {"email": 0.9, "ip": 0.6, "card": 0.8, "phone": 0.6, "iban": 0.9}
CONTEXT_WORDS = {
    "email": "mail|contact|write|reply",
    "ip": "ip|address|host|server|client",
    "card": "card|visa|master|credit|debit|pay",
    "phone": "phone|call|tel|mobile|fax|contact",
    "iban": "iban|bank|account|transfer",
}
COUNTER_WORDS = "version|release|isbn|serial|order|example"


def find_personal_data(docs: DataFrame, context: int = 40) -> DataFrame:
    """The documents' id with ``found``, an array of (start, kind, end, score)
    by start, then in the order of KINDS; start and end are code points, end
    exclusive.

    Matches of one kind don't overlap and are taken from the left; those of
    different kinds may overlap. An ip has no part over 255, a card passes Luhn,
    a phone has 10 to 15 digits, an IBAN passes mod-97. The score starts at
    BASE_SCORE and moves by 0.1 for a word of CONTEXT_WORDS and by −0.3 for one
    of COUNTER_WORDS within ``context`` code points before the span; no span is
    dropped for its score. A missing text is an empty one and gives an empty
    array; repeated rows give repeated results.
    """
    d = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("_text"))
    for kind in KINDS:
        d = d.withColumn(f"_{kind}", _spans(F.col("_text"), kind, context))
    return d.select("doc_id", F.array_sort(F.concat(*[f"_{k}" for k in KINDS])).alias("_all")).select(
        "doc_id", F.transform("_all", lambda s: F.struct(
            s["start"].alias("start"), F.element_at(F.array(*map(F.lit, KINDS)), s["rank"] + 1).alias("kind"),
            s["end"].alias("end"), s["score"].alias("score"))).alias("found"))


def span_list(found: Column) -> Column:
    """Spans as kind:start:end, joined by commas."""
    return F.array_join(F.transform(found, lambda s: F.concat_ws(
        ":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def _spans(text: Column, kind: str, context: int) -> Column:
    """The confirmed matches of one kind. What lies between the matches gives
    their positions."""
    pattern = F.lit(PATTERNS[kind])
    between = F.split(text, PATTERNS[kind], -1)
    hits = F.regexp_extract_all(text, pattern, F.lit(0))
    none = F.expr("cast(array() as array<struct<start: int, rank: int, end: int, hit: string>>)")

    def step(state: Column, x: Column) -> Column:
        start = state["at"] + F.length(x["gap"])
        end = start + F.length(x["hit"])
        span = F.struct(start.alias("start"), F.lit(KINDS.index(kind)).alias("rank"), end.alias("end"),
                        x["hit"].alias("hit"))
        return F.struct(
            F.coalesce(end, start).alias("at"),
            F.when(x["hit"].isNotNull() & _confirmed(kind, x["hit"]), F.concat(state["kept"], F.array(span)))
             .otherwise(state["kept"]).alias("kept"))

    kept = F.aggregate(F.arrays_zip(between.alias("gap"), hits.alias("hit")),
                       F.struct(F.lit(0).alias("at"), none.alias("kept")), step, lambda s: s["kept"])

    def scored(s: Column) -> Column:
        near = F.lower(F.substring(text, F.greatest(s["start"] - context, F.lit(0)) + 1,
                                   F.least(s["start"], F.lit(context))))
        score = (F.lit(BASE_SCORE[kind]) + F.when(near.rlike(CONTEXT_WORDS[kind]), 0.1).otherwise(0.0)
                 - F.when(near.rlike(COUNTER_WORDS), 0.3).otherwise(0.0))
        return F.struct(s["start"].alias("start"), s["rank"].alias("rank"), s["end"].alias("end"),
                        F.round(score, 2).alias("score"))

    hint = HINTS[kind]
    likely = F.contains(text, F.lit(hint)) if len(hint) == 1 else text.rlike(hint)
    empty = F.expr("cast(array() as array<struct<start: int, rank: int, end: int, score: double>>)")
    return F.when(likely, F.transform(kept, scored)).otherwise(empty)


def _confirmed(kind: str, hit: Column) -> Column:
    digits = F.regexp_replace(hit, "[^0-9]", "")
    if kind == "ip":
        return F.forall(F.split(hit, r"\."), lambda p: F.coalesce(
            F.regexp_replace(p, "^0+", "").try_cast("int") <= 255, F.regexp_replace(p, "^0+", "") == ""))
    if kind == "card":
        return F.length(digits).between(14, 19) & F.expr("true").eqNullSafe(F.call_function("luhn_check", digits))
    if kind == "phone":
        return F.length(digits).between(10, 15)
    if kind == "iban":
        return _mod97(F.regexp_replace(hit, " ", "")) == 1
    return F.lit(True)


def _mod97(iban: Column) -> Column:
    """The number an IBAN stands for, modulo 97: its first four characters go
    to the end, and letters count as 10 to 35."""
    turned = F.concat(F.substring(iban, 5, 64), F.substring(iban, 1, 4))
    return F.aggregate(F.regexp_extract_all(turned, F.lit("."), F.lit(0)), F.lit(0), lambda acc, c: F.when(
        c.rlike("[0-9]"), (acc * 10 + F.ascii(c) - 48) % 97).otherwise((acc * 100 + F.ascii(c) - 55) % 97))
