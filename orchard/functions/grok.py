"""Grok patterns compiled to one Spark regular expression.

`%{NAME:field}` refers to a named sub-pattern and captures its text as the
string column `field`; `%{NAME}` matches without capturing. Sub-patterns may
refer to others and users may add their own. The whole pattern becomes a
single expression evaluated by `regexp_extract`, so parsing runs inside
Spark's generated code instead of a per-row library call.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Named sub-patterns (Java regular-expression syntax, no capturing groups).
BASE_PATTERNS = {
    "INT": r"[+-]?[0-9]+",
    "NUMBER": r"[0-9]+(?:\.[0-9]+)?",
    "WORD": r"\w+",
    "NOTSPACE": r"\S+",
    "SPACE": r"\s*",
    "DATA": r".*?",
    "GREEDYDATA": r".*",
    "QUOTEDSTRING": r'"[^"]*"',
    "IP": r"[0-9]{1,3}(?:\.[0-9]{1,3}){3}",
    "MONTH": r"[A-Za-z]{3}",
    "HTTPDATE": r"[0-9]{2}/[A-Za-z]{3}/[0-9]{4}:[0-9]{2}:[0-9]{2}:[0-9]{2} [+-][0-9]{4}",
    "TIMESTAMP_ISO8601": r"[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(?:\.[0-9]+)?",
    "LOGLEVEL": r"(?:TRACE|DEBUG|INFO|WARN|WARNING|ERROR|FATAL)",
}

GROK_ACCESS_PATTERN = (r'%{IP:client} %{NOTSPACE:ident} %{NOTSPACE:auth} \[%{HTTPDATE:timestamp}\] '
                       r'"%{WORD:verb} %{NOTSPACE:request} HTTP/%{NUMBER:httpversion}" '
                       r'%{INT:response} (?:%{INT:bytes}|-)')

_REF = re.compile(r"%\{(\w+)(?::(\w+))?\}")


def compile_grok(pattern: str, extra: dict[str, str] | None = None,
                 _depth: int = 0) -> tuple[str, list[str]]:
    """Expand a grok pattern to (regex, field names in group order)."""
    if _depth > 20:
        raise ValueError("grok patterns nest too deeply or refer to themselves")
    library = {**BASE_PATTERNS, **(extra or {})}
    fields: list[str] = []
    out, pos = [], 0
    for m in _REF.finditer(pattern):
        out.append(pattern[pos:m.start()])
        name, field = m.group(1), m.group(2)
        if name not in library:
            raise KeyError(f"unknown grok pattern {name}")
        inner, inner_fields = compile_grok(library[name], extra, _depth + 1)
        if field:
            out.append(f"({inner})")
            fields.append(field)
        else:
            out.append(f"(?:{inner})")
        fields.extend(inner_fields)
        pos = m.end()
    out.append(pattern[pos:])
    return "".join(out), fields


_SEP = "\u0001"


def grok_extract(df: DataFrame, col: str, pattern: str, extra: dict[str, str] | None = None,
                 keep: bool = False) -> DataFrame:
    """One string column per named field. The match is unanchored (leftmost,
    greedy); a row that does not match gets NULL in every field, and so does
    a field whose group took no part in the match.

    The expression runs once per row: a lazy prefix finds the leftmost
    match, one regexp_replace rewrites the row into its captures joined by a
    control character, and a split yields the fields."""
    regex, fields = compile_grok(pattern, extra)
    anchored = f"(?s)^.*?(?:{regex}).*$"
    rewritten = F.regexp_replace(F.col(col), anchored, _SEP.join(f"${i}" for i in range(1, len(fields) + 1)))
    parts = F.split(rewritten, _SEP, -1)
    hit = (F.size(parts) == len(fields)) & ~F.col(col).contains(_SEP)
    if len(fields) == 1:
        hit = F.col(col).rlike(regex)
    cols = []
    for i, name in enumerate(fields):
        text = F.get(parts, i)
        cols.append(F.when(F.coalesce(hit, F.lit(False)) & (text != ""), text).alias(name))
    return df.select(*(df.columns if keep else []), *cols)
