"""Spelling variants of words, found with a bidirectional FM-index.

If two words differ by one letter, the halves of either tell where to look: the other
word starts with the first half or ends with the second. So each word is searched
twice. One search matches the first half exactly and extends to the right with one
error, the other matches the second half and extends to the left. Both narrow an
interval of sorted suffixes letter by letter, in one index of the words read forwards
and one of the words read backwards.

Words that share such a half are dealt to the same task. A task indexes its own part
of the vocabulary, so no machine holds all of it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rinkcast.session import stash

#: A word: a run of the letters A to Z, in either case, and of those from U+00C0 to U+00FF.
LETTERS = "[A-Za-zÀ-ÿ]+"
#: Expected entries in one index, and the most words with a common half that stay together.
INDEX_WORDS, GROUP_WORDS = 100_000, 25_000
CAPITALS, SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


class Letters:
    """Letter codes from 1 on of many words, end to end."""

    def __init__(self, codes: np.ndarray, sizes: np.ndarray):
        self.codes, self.sizes = codes, sizes
        self.starts = np.cumsum(sizes) - sizes

    @classmethod
    def of(cls, words: list[str]) -> Letters:
        letters = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32)
        return cls(np.unique(letters, return_inverse=True)[1].astype(np.int64) + 1, np.array([len(w) for w in words], np.int64))

    def reversed(self) -> Letters:
        """The words read backwards."""
        ends = np.repeat(2 * self.starts + self.sizes - 1, self.sizes)
        return Letters(self.codes[ends - np.arange(len(self.codes))], self.sizes)

    def chosen(self, which: np.ndarray) -> Letters:
        """Only the words numbered in ``which``."""
        sizes = self.sizes[which]
        place = np.repeat(self.starts[which] - np.cumsum(sizes) + sizes, sizes)
        return Letters(self.codes[place + np.arange(len(place))], sizes)

    def letter(self, word: np.ndarray, at: int) -> np.ndarray:
        return self.codes[self.starts[word] + at]


class SuffixIndex:
    """An FM-index of delimited words, searched for many patterns at once.

    Patterns are matched from a word's last letter to its first.
    """

    def __init__(self, words: Letters):
        text = np.zeros(len(words.codes) + len(words.sizes) + 1, np.int64)
        text[np.arange(len(words.codes)) + np.repeat(np.arange(len(words.sizes)) + 1, words.sizes)] = words.codes
        self.size, self.letters = len(text), int(text.max()) + 1
        self.suffixes = self._sorted_suffixes(text)
        self.before = text[self.suffixes - 1]
        # Sorted (letter, place) pairs: the rank of any letter up to any place is one search.
        self.places = np.sort(self.before * self.size + np.arange(self.size))
        self.word_at = np.cumsum(text == 0) - 1

    @staticmethod
    def _sorted_suffixes(text: np.ndarray) -> np.ndarray:
        """Places of all rotations in order, by doubling the compared length."""
        size, step = len(text), 1
        rank = np.unique(text, return_inverse=True)[1].astype(np.int64)
        while True:
            key = rank * size + np.roll(rank, -step)
            order = np.argsort(key, kind="stable")
            changed = np.diff(key[order], prepend=key[order[0]]) != 0
            rank[order] = np.cumsum(changed)
            if rank[order[-1]] == size - 1 or step >= size:
                return order
            step *= 2

    def extend(self, low: np.ndarray, high: np.ndarray, letter: np.ndarray | int) -> tuple[np.ndarray, np.ndarray]:
        """The intervals after one more letter; empty where nothing matches."""
        return (np.searchsorted(self.places, letter * self.size + low), np.searchsorted(self.places, letter * self.size + high))

    def next_letters(self, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All letters that can follow in each interval: (interval number, letter)."""
        sizes = high - low
        wide, narrow = np.flatnonzero(sizes > self.letters), np.flatnonzero(sizes <= self.letters)
        few = sizes[narrow]
        places = np.repeat(low[narrow] - np.cumsum(few) + few, few)
        places += np.arange(len(places))
        seen = np.unique(np.repeat(narrow, few) * self.letters + self.before[places])
        every = (wide[:, None] * self.letters + np.arange(self.letters)).ravel()
        both = np.concatenate([seen, every])
        both = both[both % self.letters > 0]
        return both // self.letters, both % self.letters

    def near(self, patterns: Letters, exact: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pairs (pattern, word) one edit apart, the edit lying after ``exact`` letters.

        ``patterns`` hold their letters in the order of matching.
        """
        sizes = patterns.sizes
        who = np.arange(len(sizes))
        state = (who, *self.extend(np.zeros(len(who), np.int64), np.full(len(who), self.size), 0))
        edited, found = tuple(np.empty(0, np.int64) for _ in state), [np.empty((0, 2), np.int64)]
        for at in range(int(sizes.max(initial=-1)) + 1):
            may_differ = exact[state[0]] <= at
            w, low, high = (x[may_differ] for x in state)
            part, letter = self.next_letters(low, high)
            put_in = (w[part], *self.extend(low[part], high[part], letter))
            # A letter put in before this one leaves this one to be matched.
            edited = self._matched(tuple(map(np.concatenate, zip(edited, put_in))), patterns, at, found)
            # A letter in place of this one, or this one left out, goes on with the next.
            open_ = sizes[put_in[0]] > at
            swapped = tuple(x[open_] for x in put_in)
            differs = patterns.letter(swapped[0], at) != letter[open_]
            left_out = sizes[w] > at
            edited = tuple(map(np.concatenate, zip(edited, (x[differs] for x in swapped), (x[left_out] for x in (w, low, high)))))
            state = self._matched(state, patterns, at)
            if at % 16 == 15:
                # In long runs of one letter, edits at different places come to the same.
                edited = tuple(np.unique(np.stack(edited), axis=1))
        pairs = np.unique(np.concatenate(found), axis=0)
        return pairs[:, 0], pairs[:, 1]

    def _matched(self, state: tuple, patterns: Letters, at: int, found: list | None = None) -> tuple:
        """The states that also match letter ``at``. Patterns at their end are ``found`` if a word ends there too."""
        who, low, high = state
        done = patterns.sizes[who] <= at
        if found is not None and done.any():
            first, last = self.extend(low[done], high[done], 0)
            hit = first < last
            found.append(np.stack([who[done][hit], self.word_at[self.suffixes[first[hit]]]], axis=1))
        who, low, high = who[~done], low[~done], high[~done]
        low, high = self.extend(low, high, patterns.letter(who, at))
        live = low < high
        return who[live], low[live], high[live]


def near_words(words: list[str], listed: np.ndarray, asks: np.ndarray, forwards: bool) -> tuple[np.ndarray, np.ndarray]:
    """Pairs (asking word, listed word) one edit apart, with the edit in one half of the asking word.

    That is the second half if ``forwards``, else the first.
    """
    ahead = Letters.of(words)
    back = ahead.reversed()
    indexed, patterns = (back, ahead) if forwards else (ahead, back)
    listed, asks = np.flatnonzero(listed), np.flatnonzero(asks)
    patterns = patterns.chosen(asks)
    exact = patterns.sizes // 2
    who, other = SuffixIndex(indexed.chosen(listed)).near(patterns, exact if forwards else patterns.sizes - exact)
    return asks[who], listed[other]


def _searched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Index the words of one bucket after another, and search them."""
    def finish(held):
        table = pa.Table.from_batches(held)
        for forwards in (True, False):
            mine = table.filter(pc.equal(table["forwards"], forwards)).group_by("word").aggregate(
                [("listed", "any"), ("asks", "any"), ("n", "max")]).combine_chunks()
            if mine.num_rows:
                who, other = near_words(mine["word"].to_pylist(), mine["listed_any"].to_numpy(), mine["asks_any"].to_numpy(), forwards)
                yield from pa.table([mine["word"].take(who), mine["word"].take(other), mine["n_max"].take(other)],
                                    names=["word", "near", "near_n"]).to_batches(max_chunksize=50_000)

    held, at = [], None
    for batch in batches:
        buckets = batch.column(0).to_numpy()
        cuts = [0, *(np.flatnonzero(np.diff(buckets)) + 1), len(buckets)]
        for a, b in zip(cuts[:-1], cuts[1:]):
            if a < b:
                if held and buckets[a] != at:
                    yield from finish(held)
                    held = []
                at = buckets[a]
                held.append(batch.slice(a, b - a))
    if held:
        yield from finish(held)


def _halves(word: Column) -> Column:
    """The halves by which a word can be found, and whether it is also searched by them."""
    size = F.char_length(word)
    own = F.floor(size / 2).cast("int")
    options = []
    # Searching words are up to one letter shorter or longer than the word they find.
    for shift in (0, 1, -1):
        first = F.floor((size + shift) / 2).cast("int")
        last = size + shift - first
        options += [F.struct(F.lit(True).alias("forwards"), F.xxhash64(F.lit(1), F.substring(word, F.lit(1), first)).alias("half"),
                             (first == own).alias("asks")),
                    F.struct(F.lit(False).alias("forwards"), F.xxhash64(F.lit(2), F.right(word, last)).alias("half"),
                             (last == size - own).alias("asks"))]
    return F.array_distinct(F.array(*options))


def near_pairs(words: DataFrame) -> DataFrame:
    """All ordered pairs of distinct ``word`` values one edit apart: word, near, near_n (its ``n``).

    Many words with a common half are dealt into parts, and each part is searched for
    the words of every part, a part at a time.
    """
    halves = stash(words.select("word", "n", F.explode(_halves(F.col("word"))).alias("h")).select("word", "n", "h.*"), "halves")
    crowded = halves.groupBy("half").agg(F.count(F.lit(1)).alias("members")).filter(F.col("members") > GROUP_WORDS)
    parts = F.coalesce(F.ceil(F.col("members") / GROUP_WORDS).cast("int"), F.lit(1))
    dealt = halves.join(crowded, "half", "left").withColumns({"parts": parts, "own": F.pmod(F.xxhash64("word"), parts).cast("int")})

    def cell(asking: Column, searched: Column, listed: bool, asks: Column) -> Column:
        return F.struct(asking.alias("asking"), searched.alias("searched"), F.lit(listed).alias("listed"), asks.alias("asks"))

    every, own = F.sequence(F.lit(0), F.col("parts") - 1), F.col("own")
    as_listed = F.transform(every, lambda i: cell(i, own, True, F.col("asks") & (i == own)))
    as_asking = F.transform(F.filter(every, lambda i: F.col("asks") & (i != own)), lambda i: cell(own, i, False, F.lit(True)))
    dealt = dealt.select("half", "word", "n", "forwards", F.explode(F.concat(as_listed, as_asking)).alias("cell"))
    buckets = max(words.sparkSession.sparkContext.defaultParallelism, halves.count() // INDEX_WORDS + 1)
    bucket = F.pmod(F.xxhash64("half", "cell.asking", "cell.searched"), F.lit(buckets)).cast("int")
    sent = dealt.select(bucket.alias("bucket"), "word", "n", "forwards", "cell.listed", "cell.asks")
    return sent.repartition(buckets, "bucket").sortWithinPartitions("bucket").mapInArrow(
        _searched, "word string, near string, near_n long").distinct()


def text_words(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every word of every whole text, with the id: one row per occurrence.

    A word is a longest run of letters (``LETTERS``); only A to Z are lower-cased. A
    NULL text has no words.
    """
    words = docs.select(F.col(id_col), F.explode(F.regexp_extract_all(F.col(text_col), F.lit(f"({LETTERS})"))).alias("word"))
    plain = F.octet_length("word") == F.char_length("word")
    return words.withColumn("word", F.when(plain, F.lower("word")).otherwise(F.translate("word", CAPITALS, SMALL)))


def spelling_variants(words: DataFrame, word_col: str = "word", least_length: int = 5, least_count: int = 3,
                      ratio: int = 2) -> DataFrame:
    """The usual form of every word that looks like a misspelling.

    ``words`` has one row per occurrence. Words with fewer than ``least_length`` code
    points (4 at least) or ``least_count`` occurrences are left out, as are NULLs. Two
    words are near if one inserted, deleted or replaced code point turns one into the
    other. A word's form is its most frequent near word, ties going to the first in
    code-point order, if it is ``ratio`` times as frequent (2 or more).

    Returns per word: ``word``, ``form`` (or NULL), ``root`` (where its forms lead to in
    the end; itself without a form), ``n``, ``n_near`` and ``form_n``.
    """
    if least_length < 4 or ratio < 2:
        raise ValueError("words need 4 letters and forms twice the count")
    known = stash(words.groupBy(F.col(word_col).alias("word")).agg(F.count(F.lit(1)).alias("n")).filter(
        (F.col("n") >= least_count) & (F.char_length("word") >= least_length)), "vocabulary")
    best = near_pairs(known).groupBy("word").agg(
        F.count(F.lit(1)).alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("down"), "near")).alias("best"))
    joined = known.join(best, "word", "left")
    fits = -F.col("best.down") >= ratio * F.col("n")
    table = stash(joined.select("word", F.when(fits, F.col("best.near")).alias("form"), "n",
                                F.coalesce("n_near", F.lit(0)).cast("bigint").alias("n_near"),
                                F.when(fits, -F.col("best.down")).alias("form_n")), "forms")
    return table.join(_roots(table), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def _roots(table: DataFrame) -> DataFrame:
    """Where the forms of each word lead: (word, root), for words with a form.

    Each pass doubles the steps taken. Counts double with every step, so there are few.
    """
    up = stash(table.filter(F.col("form").isNotNull()).select("word", F.col("form").alias("root")), "roots")
    while True:
        after = up.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = up.join(after, "root", "left")
        up = stash(moved.select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "roots")
        if not up.filter("moved").limit(1).count():
            return up.select("word", "root")
        up = up.select("word", "root")
