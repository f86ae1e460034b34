"""Personal data in texts, found by expanding anchors.

One Aho-Corasick pass over a text finds the marks that every kind of personal data
must hold: at-signs, plus signs, digits, URL schemes and words such as "account".
From each mark a small parser reads outwards to the boundaries of the address or
number, and a check (digit count, Luhn, octet range, IBAN remainder) keeps or drops
it. Text without marks costs nothing beyond the pass.
"""

from __future__ import annotations

import re
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rinkcast.llm.words import with_id

#: What is found, in the order of its number in ``spans``.
KINDS = ("email", "ip", "card", "phone", "login", "account")
#: Words that announce an account or identity number.
CUES = ("account", "acct", "iban", "passport", "ssn", "customer", "member", "policy")

LOCAL_PART = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++").match
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]").match
DIGITS = re.compile(r"[0-9]++").match
DIGIT_GROUPS = re.compile(r"[0-9]++(?:[ -][0-9]++)*+").match
OCTETS = re.compile(r"[0-9]++(?:\.[0-9]++){3}").match
USER_INFO = re.compile(r"[^\s/?#@\"'<>]++@(?=[A-Za-z0-9\[])").match
IDENTIFIER = re.compile(r"(?:[ _-]?(?:number|no\.?|nr\.?|id))?[ ]?[:=#][ ]?([A-Za-z0-9]++(?:[ -][A-Z0-9]++){0,9}+)", re.I).match
IBAN = re.compile(r"[A-Z]{2}[0-9]{2}[A-Z0-9]{11,30}").fullmatch


@lru_cache(maxsize=1)
def _anchors() -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    for digit in "0123456789":
        found.add_word(digit, "digit")
    for mark, parser in (("@", "email"), ("+", "phone"), ("://", "login")):
        found.add_word(mark, parser)
    for cue in CUES:
        for form in (cue, cue.capitalize(), cue.upper()):
            found.add_word(form, form)
    found.make_automaton()
    return found


def passes_luhn(digits: str) -> bool:
    """Whether the last digit is the Luhn check digit of the others."""
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def _octet(part: str) -> bool:
    part = part.lstrip("0")
    return len(part) < 4 and int(part or 0) <= 255


def _account(text: str, end: int) -> tuple[int, int] | None:
    """The identifier that follows a cue: a valid IBAN, or one word with six digits or more."""
    found = IDENTIFIER(text, end)
    if not found:
        return None
    start, words = found.start(1), found[1].split(" ")
    for n in range(len(words), 0, -1):
        spaced = " ".join(words[:n])
        code = spaced.replace(" ", "").replace("-", "")
        if IBAN(code) and int("".join(str(int(c, 36)) for c in code[4:] + code[:4])) % 97 == 1:
            return start, start + len(spaced)
    if 6 <= len(words[0]) <= 34 and sum(map(str.isdigit, words[0])) >= 6:
        return start, start + len(words[0])
    return None


def personal_spans(text: str) -> list[tuple[int, int, int]]:
    """(kind, start, end) of all personal data in ``text``, in order."""
    found = []
    email_from = card_from = ip_from = 0
    for last, mark in _anchors().iter(text):
        if mark == "digit":
            if last >= card_from:
                run = DIGIT_GROUPS(text, last)
                card_from = run.end()
                if card_from - last >= 13:
                    digits = run[0].replace(" ", "").replace("-", "")
                    if 13 <= len(digits) <= 19 and passes_luhn(digits):
                        found.append((2, last, card_from))
            if last >= ip_from:
                run = OCTETS(text, last)
                ip_from = (run or DIGITS(text, last)).end()
                if run and all(map(_octet, run[0].split("."))):
                    found.append((1, last, ip_from))
        elif mark == "email":
            domain = DOMAIN(text, last + 1)
            name = text[email_from:last]
            start = email_from + len(name.rstrip(LOCAL_PART))
            email_from = last + 1
            if domain and start < last:
                email_from = domain.end()
                found.append((0, start, email_from))
        elif mark == "phone":
            run = PHONE(text, last)
            if run and 9 <= sum(map(str.isdigit, run[0])) <= 15:
                found.append((3, last, run.end()))
        elif mark == "login":
            run = USER_INFO(text, last + 1)
            if run:
                found.append((4, last + 1, run.end() - 1))
        elif last < len(mark) or not text[last - len(mark)].isalnum():
            span = _account(text, last + 1)
            if span:
                found.append((5, *span))
    found.sort()
    return found


SPANS = "array<struct<kind: int, start: int, end: int>>"


def _scanned(batches):
    for batch in batches:
        spans, ends = [], [0]
        for text in batch.column(1):
            spans += personal_spans(text.as_py() or "")
            ends.append(len(spans))
        columns = np.array(spans, np.int32).reshape(-1, 3).T
        listed = pa.StructArray.from_arrays([pa.array(c) for c in columns], names=["kind", "start", "end"])
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.ListArray.from_arrays(pa.array(ends, pa.int32()), listed)],
                                         names=["id", "spans"])


def find_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Personal data in every whole text.

    Returns one row per input row: the id and ``spans``, an array of (kind, start, end)
    sorted by these. ``kind`` is a position in ``KINDS``; start and end count code
    points, end exclusive. Spans of one kind don't overlap, those of different kinds may.

    - ``email``: a local part, an at-sign and a domain with a dot
    - ``ip``: four numbers of at most 255 with dots between
    - ``card``: 13 to 19 digits that pass the Luhn check, single spaces or hyphens between
    - ``phone``: a plus sign and 9 to 15 digits
    - ``login``: user name and password in a URL
    - ``account``: the number after a cue such as "account no.:", or a valid IBAN there

    A NULL or empty text has no spans. Repeated rows and ids are scanned like any
    others. Other columns are ignored.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    return rows.mapInArrow(_scanned, with_id(rows, f"spans {SPANS}")).withColumnRenamed("id", id_col)


def listed_spans(spans: Column) -> Column:
    """``kind:start:end`` of all spans, comma-joined."""
    names = F.array(*[F.lit(k) for k in KINDS])
    return F.array_join(F.transform(spans, lambda x: F.concat_ws(
        ":", F.element_at(names, x["kind"] + 1), x["start"].cast("string"), x["end"].cast("string"))), ",")
