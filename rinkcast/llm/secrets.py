"""Credentials in text: fixed patterns, and random-looking strings by character Markov models.

Everything here is a Spark SQL expression. Positions are code points, end exclusive.
"""

from __future__ import annotations

from math import log

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Kind, pattern and least length of the counted part: of group 1 for assignments, else of the match.
PATTERNS = {
    "assign": (r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 6),
    "access": (r"AKIA[A-Z0-9]+", 20),
    "hex": (r"[0-9a-f]{24,}", 24),
}
KINDS = [*PATTERNS, "random"]
#: Strings that the Markov models judge, and the characters that they know; others share one state.
STRING = r"[A-Za-z0-9+/_=-]{20,}"
LETTERS = "abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789+/_=-"
STATES = len(LETTERS) + 1
SPAN = "array<struct<start:int,kind:int,end:int,value:string>>"


def _matches(text: Column, pattern: str, kind: str) -> Column:
    """Leftmost non-overlapping matches with their positions.

    The pieces between matches and the matches themselves alternate, so running
    sums of their lengths are the positions.
    """
    zipped = F.arrays_zip(F.split(text, pattern, -1).alias("gap"), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("hit"))
    empty = F.struct(F.lit(0).alias("at"), F.expr("array()").cast(SPAN).alias("spans"))

    def add(seen: Column, x: Column) -> Column:
        start = seen["at"] + F.char_length(x["gap"])
        end = start + F.char_length(x["hit"])
        span = F.struct(start.alias("start"), F.lit(KINDS.index(kind)).alias("kind"), end.alias("end"), x["hit"].alias("value"))
        return F.struct(end.alias("at"), F.concat(seen["spans"], F.array(span)).alias("spans"))

    # The last piece has no match after it.
    hits = F.filter(zipped, lambda x: x["hit"].isNotNull())
    found = F.aggregate(hits, empty, add, lambda x: x["spans"])
    return F.when(text.rlike(pattern), found).otherwise(F.expr("array()").cast(SPAN))


def _counted(kind: str, value: Column) -> Column:
    """The part of a match whose length counts."""
    return F.regexp_extract(value, PATTERNS[kind][0], 1) if kind == "assign" else value


def pattern_spans(text: Column) -> dict[str, Column]:
    """Spans of each fixed pattern that are long enough."""
    def of(kind: str, pattern: str, least: int) -> Column:
        return F.filter(_matches(text, pattern, kind), lambda x: F.char_length(_counted(kind, x["value"])) >= least)

    return {kind: of(kind, *rule) for kind, rule in PATTERNS.items()}


def _state(value: Column, at: Column) -> Column:
    """0-based state of one character: its place in LETTERS, the last state for others."""
    place = F.instr(F.lit(LETTERS), F.substring(value, at, F.lit(1)))
    return F.when(place > 0, place - 1).otherwise(STATES - 1)


def _pairs(value: Column) -> Column:
    """The numbers of all neighbouring character pairs."""
    return F.transform(F.sequence(F.lit(1), F.char_length(value) - 1),
                       lambda i: _state(value, i) * STATES + _state(value, i + 1))


def random_string_weights(samples: DataFrame) -> list[float]:
    """Log-likelihood ratio of every character pair, from columns ``value`` and ``secret``.

    Two first-order Markov models are trained, one on random strings (secret is
    true) and one on ordinary identifiers, each smoothed by one half. Counts are
    summed in Spark; the driver gets one number for each pair and class. Without
    samples of both classes every weight is 0, so that nothing is added.
    """
    usable = samples.filter(F.col("secret").isNotNull() & (F.char_length("value") > 1))
    rows = usable.select("secret", F.explode(_pairs(F.col("value"))).alias("pair")).groupBy("secret", "pair").count().collect()
    counts = {True: [0.5] * STATES ** 2, False: [0.5] * STATES ** 2}
    for r in rows:
        counts[r["secret"]][r["pair"]] += r["count"]
    if {r["secret"] for r in rows} != {True, False}:
        return [0.0] * STATES ** 2
    totals = {k: [sum(c[i:i + STATES]) for i in range(0, len(c), STATES)] for k, c in counts.items()}
    return [log(counts[True][i] / totals[True][i // STATES]) - log(counts[False][i] / totals[False][i // STATES])
            for i in range(STATES ** 2)]


def corpus_samples(docs: DataFrame, text_col: str = "text", most: int = 20_000) -> DataFrame:
    """Labelled strings from about ``most`` documents: pattern matches, and words of 12 characters or more.

    Documents are chosen by a hash of the text. Words with a digit are left out,
    as they may be secrets that no pattern knows.
    """
    text = F.col(text_col).cast("string")
    share = max(1, docs.count() // most)
    part = docs.filter(F.pmod(F.xxhash64(text), F.lit(share)) == 0).select(text.alias("text"))
    known = pattern_spans(F.col("text"))
    secret = F.concat(F.transform(known["assign"], lambda x: _counted("assign", x["value"])),
                      F.transform(F.concat(known["access"], known["hex"]), lambda x: x["value"]))
    word = F.regexp_extract_all("text", F.lit(r"(?<![A-Za-z0-9+/_=-])[A-Za-z_-]{12,}(?![A-Za-z0-9+/_=-])"), F.lit(0))
    return part.select(F.explode(secret).alias("value"), F.lit(True).alias("secret")).unionByName(
        part.select(F.explode(word).alias("value"), F.lit(False).alias("secret")))


def find_secrets(docs: DataFrame, weights: list[float], id_col: str = "doc_id", text_col: str = "text",
                 least_ratio: float = 12.0) -> DataFrame:
    """Spans of credentials in every text, in order of position.

    ``weights`` come from ``random_string_weights``. A string of 20 or more
    characters whose summed weights reach ``least_ratio`` (natural logarithm) is
    a span of kind 'random', unless it overlaps a pattern's span.

    Returns one row per input row: the id, the text and ``spans``, an array of
    (start, kind, end, value) with ``kind`` a position in ``KINDS``. A NULL text
    counts as empty and has none.
    """
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    table = F.array(*[F.lit(round(w, 4)) for w in weights])
    found = docs.select(F.col(id_col).alias("id"), text.alias("text"))
    found = found.withColumns(pattern_spans(F.col("text")))
    found = found.withColumn("fixed", F.concat(*PATTERNS))
    apart = F.filter(_matches(F.col("text"), STRING, "random"), lambda x: ~F.exists(
        F.col("fixed"), lambda y: (y["start"] < x["end"]) & (x["start"] < y["end"])))
    ratio = lambda x: F.aggregate(_pairs(x["value"]), F.lit(0.0), lambda s, p: s + F.element_at(table, p.cast("int") + 1))
    found = found.withColumn("random", F.filter(apart, lambda x: ratio(x) >= least_ratio))
    return found.select("id", "text", F.array_sort(F.concat("fixed", "random")).alias("spans"))


def listed(spans: Column) -> Column:
    """``kind:start:end`` of all spans, comma-joined."""
    names = F.array(*[F.lit(k) for k in KINDS])
    return F.array_join(F.transform(spans, lambda x: F.concat_ws(
        ":", F.element_at(names, x["kind"] + 1), x["start"].cast("string"), x["end"].cast("string"))), ",")


def masked(text: Column, spans: Column, mask: str = "[SECRET]") -> Column:
    """``text`` with every span replaced; overlapping spans share one mask."""
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("text"))

    def step(seen: Column, x: Column) -> Column:
        gap = F.substring(text, seen["at"] + 1, F.greatest(x["start"] - seen["at"], F.lit(0)))
        joined = F.when(x["start"] >= seen["at"], F.concat(seen["text"], gap, F.lit(mask))).otherwise(seen["text"])
        return F.struct(F.greatest(seen["at"], x["end"]).alias("at"), joined.alias("text"))

    rest = lambda x: F.concat(x["text"], F.substring(text, x["at"] + 1, F.char_length(text)))
    return F.when(F.size(spans) > 0, F.aggregate(spans, start, step, rest)).otherwise(text)
