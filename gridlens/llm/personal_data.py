"""Finding personal data in whole texts: e-mail and IP addresses, card and phone numbers, links, account ids.

One Aho-Corasick pass finds the anchors of a text (at-signs, plus signs, digits, schemes, identifier cues).
From each anchor a small parser of that kind reads outward to the span's bounds and checks it. Parsers read a
stretch of text once, so the time is linear however long a run of digits or letters is.

Spans of one kind don't overlap and are the leftmost possible. A candidate that fails its check is dropped whole.
Null and empty texts have no spans.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridlens.llm.tables import read_table

KINDS = ("email", "ip", "card", "phone", "link", "account")
#: Kinds with an exact definition; the others depend on the cues below.
EXACT_KINDS = KINDS[:4]
CUES = ("account", "iban", "passport", "ssn", "token", "password", "api_key")
SPANS = "array<struct<kind: string, start: int, end: int>>"

LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
DIGITS = re.compile(r"[0-9]+")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
LINK = re.compile(r"://[^\s<>\"']+")
ACCOUNT = re.compile(r"""[\s:=#"']{1,5}([A-Za-z0-9][A-Za-z0-9_-]{5,})""")


def _automaton() -> ahocorasick.Automaton:
    anchors = ahocorasick.Automaton()
    for kind, words in (("email", "@"), ("phone", "+"), ("digit", "0123456789"), ("link", ["://"]), ("account", [f(c) for c in CUES for f in (str.lower, str.upper, str.capitalize)])):
        for word in words:
            anchors.add_word(word, (kind, len(word)))
    anchors.make_automaton()
    return anchors


def luhn(digits: str) -> bool:
    """Whether the last digit is the check digit of a card number."""
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def find_spans(text: str, anchors: ahocorasick.Automaton) -> Iterator[tuple[int, int, int]]:
    """(start, index of the kind, end) of every span, in no order."""
    ends = dict.fromkeys(KINDS, 0)
    for last, (kind, length) in anchors.iter(text):
        at = last + 1 - length
        if kind == "digit":
            if at >= ends["ip"]:
                ends["ip"] = yield from _addresses(text, at)
            if at >= ends["card"]:
                number = CARD.match(text, at)
                ends["card"] = number.end() if number else at + 1
                if number and 12 <= len(digits := re.sub("[ -]", "", number[0])) <= 19 and luhn(digits):
                    yield at, 2, number.end()
        elif at < ends[kind]:
            continue
        elif kind == "email":
            domain, start = DOMAIN.match(text, at + 1), at
            while start > ends[kind] and text[start - 1] in LOCAL:
                start -= 1
            if domain and start < at:
                ends[kind] = domain.end()
                yield start, 0, domain.end()
        elif kind == "phone":
            if number := PHONE.match(text, at):
                ends[kind] = number.end()
                if 9 <= sum(map(str.isdigit, number[0])) <= 15:
                    yield at, 3, number.end()
        elif kind == "link":
            start = at
            while start > ends[kind] and text[start - 1].isascii() and text[start - 1].isalpha():
                start -= 1
            if start < at and (rest := LINK.match(text, at)):
                ends[kind] = rest.end()
                yield start, 4, at + len(rest[0].rstrip(".,;:!?)]}"))
        elif (value := ACCOUNT.match(text, last + 1)) and any(map(str.isdigit, value[1])):
            ends[kind] = value.end()
            yield value.start(1), 5, value.end()


def _addresses(text: str, at: int) -> Iterator[tuple[int, int, int]]:
    """The IP addresses in the run of digit groups, joined by single dots, that starts at `at`; returns its end."""
    groups, end = [], at
    while group := DIGITS.match(text, end):
        groups.append(group)
        end = group.end() + 1
        if text[group.end() : end] != ".":
            break
    for first in range(0, len(groups) - 3, 4):
        parts = groups[first : first + 4]
        if all(len(value := p[0].lstrip("0")) <= 3 and int(value or 0) <= 255 for p in parts):
            yield parts[0].start(), 1, parts[3].end()
    return groups[-1].end()


def with_personal_data(docs: DataFrame, text: str | Column = "text", spans: str = "spans") -> DataFrame:
    """`docs` with the spans of each text by start, then kind; offsets count code points and ends are exclusive."""
    kept: list[ahocorasick.Automaton] = []

    @F.arrow_udf(SPANS)
    def find(texts: pa.Array) -> pa.Array:
        if not kept:
            kept.append(_automaton())
        rows = (sorted(find_spans(t.as_py() or "", kept[0])) for t in texts)
        found = [[{"kind": KINDS[kind], "start": start, "end": end} for start, kind, end in row] for row in rows]
        return pa.array(found, pa.list_(pa.struct({"kind": pa.string(), "start": pa.int32(), "end": pa.int32()})))

    return docs.withColumn(spans, find(text))


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: how many addresses and numbers it holds, and where, as `kind:start:end` joined by commas."""

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")

    found = with_personal_data(read_table(spark, data_dir, "documents", "doc_id", "text"))
    exact = F.filter("spans", lambda s: s.kind.isin(*EXACT_KINDS))
    kinds = F.transform("spans", lambda s: s.kind)
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, kind))).cast("long").alias(f"n_{kind}") for kind in EXACT_KINDS]
    return found.select("doc_id", *counts, F.sha2(listed(exact), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))
