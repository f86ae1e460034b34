"""Language shares of documents, as mixtures of n-gram models fitted by expectation-maximisation."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rinkcast.llm.grams import gram_codes, letter_bytes
from rinkcast.llm.words import text_bytes, with_id

SIZE, BITS = 3, 15
PASSES = 12
#: A further language must raise the log-likelihood by this much for each n-gram, and by as much
#: for each log of their number.
PENALTY, LOG_PENALTY = 0.02, 4.0
UNKNOWN = "und"
LETTER = regex.compile(r"\p{L}")


def _counted(batches):
    """Counts of (language, n-gram) in one partition."""
    counts: dict[str, np.ndarray] = {}
    table = letter_bytes(keep_marks=False)
    for batch in batches:
        data, offsets = text_bytes(batch.column(1))
        for lang, a, b in zip(batch.column(0).to_pylist(), offsets[:-1].tolist(), offsets[1:].tolist()):
            seen = counts.setdefault(lang, np.zeros(1 << BITS, np.int64))
            seen += np.bincount(gram_codes(table[data[a:b]], SIZE, BITS), minlength=1 << BITS)
    for lang, seen in counts.items():
        grams = np.flatnonzero(seen)
        yield pa.RecordBatch.from_arrays([pa.array([lang] * len(grams), pa.string()), pa.array(grams), pa.array(seen[grams])],
                                         names=["lang", "gram", "n"])


def language_models(labelled: DataFrame, lang_col: str = "lang", text_col: str = "text") -> tuple[list[str], np.ndarray]:
    """Learned languages and the probability of each n-gram (rows) in each of them (columns).

    Counts cover every row whose language and text aren't NULL. They are summed
    in Spark; the driver gets at most 32,768 numbers for each language.
    """
    rows = labelled.select(F.col(lang_col).cast("string").alias("lang"), F.col(text_col).cast("string").alias("text")).dropna()
    found = rows.mapInArrow(_counted, "lang string, gram bigint, n bigint").groupBy("lang", "gram").agg(
        F.sum("n").alias("n")).toPandas()
    names = sorted(found["lang"].unique())
    counts = np.full((1 << BITS, len(names)), 0.5)
    counts[found["gram"].to_numpy(np.int64), np.searchsorted(names, found["lang"].to_numpy(str)) if names else []] += found["n"]
    return names, (counts / counts.sum(axis=0)).astype(np.float32)


def _shares(likely: np.ndarray) -> tuple[np.ndarray, float]:
    """Mixture shares of the columns of ``likely`` and the log-likelihood of all rows."""
    shares = np.full(likely.shape[1], 1 / likely.shape[1], np.float32)
    for _ in range(PASSES if likely.shape[1] > 1 else 0):
        shares = shares * ((1 / (likely @ shares)) @ likely) / len(likely)
    return shares, float(np.log(likely @ shares).sum(dtype=np.float64))


def mixture(likely: np.ndarray) -> tuple[list[int], np.ndarray, float]:
    """Languages of a text, their shares, and how sure the first is against its best rival.

    ``likely`` has the probability of each n-gram (rows) in each language. The
    languages with the largest shares of the full mixture are added one by one
    while the penalised likelihood rises.
    """
    single = np.log(likely).sum(axis=0, dtype=np.float64)
    order = np.argsort(-single, kind="stable")
    best, shares, level = [int(order[0])], np.ones(1, np.float32), float(single[order[0]])
    rival = float(single[order[1]]) if len(order) > 1 else -np.inf
    sure = 1 / (1 + np.exp(min(0.0, rival - level)))
    sure = 2 * sure - 1 if rival > -np.inf else 1.0
    if len(order) > 1:
        full = np.argsort(-_shares(likely)[0], kind="stable")
        rest = [int(k) for k in full if k != best[0]]
        for k in rest:
            tried, reached = _shares(likely[:, [*best, k]])
            if reached - level < PENALTY * len(likely) + LOG_PENALTY * np.log(len(likely) + 1):
                break
            best, shares, level = [*best, k], tried, reached
    turn = np.argsort(-shares, kind="stable")
    return [best[k] for k in turn], shares[turn], sure


def _identified(names: list[str], table: np.ndarray):
    def run(batches):
        letters = letter_bytes(keep_marks=False)
        for batch in batches:
            data, offsets = text_bytes(batch.column(1))
            found, scores, shares = [], [], []
            for i, (a, b) in enumerate(zip(offsets[:-1].tolist(), offsets[1:].tolist())):
                if not names or a == b or not LETTER.search(batch.column(1)[i].as_py()):
                    found.append(UNKNOWN), scores.append(0.0), shares.append([])
                    continue
                padded = np.full(b - a + 2, 32, np.uint8)
                padded[1:-1] = letters[data[a:b]]
                langs, parts, sure = mixture(table[gram_codes(padded, SIZE, BITS)])
                found.append(names[langs[0]])
                scores.append(float(min(1.0, max(0.0, parts[0] * sure))))
                shares.append([(names[k], float(p)) for k, p in zip(langs, parts)])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(found, pa.string()), pa.array(scores, pa.float64()),
                 pa.array(shares, pa.map_(pa.string(), pa.float64()))], names=["id", "lang_pred", "score", "shares"])
    return run


def identify_languages(docs: DataFrame, models: tuple[list[str], np.ndarray], id_col: str = "doc_id",
                       text_col: str = "text") -> DataFrame:
    """The main language of every whole text, and the share of each language in it.

    Returns one row per input row: the id, ``lang_pred``, ``score`` (0 to 1: the
    main language's share, lowered where its closest rival explains the text about
    as well) and ``shares``, a map. A text that is NULL or has no letter is 'und'
    with score 0, as is every text if no language was learned. Only the text is read.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    return rows.mapInArrow(_identified(*models), with_id(rows, "lang_pred string, score double, shares map<string,double>")) \
        .withColumnRenamed("id", id_col)
