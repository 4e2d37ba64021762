"""Name the language of texts by multinomial naive Bayes over hashed character n-grams.

Every letter gives two features: itself between its neighbours, and itself with the next
letter.  Anything that is no letter counts as one and the same boundary.  Spark adds up the
features per language; the matrix of log probabilities has a fixed number of rows and is
broadcast, and numpy scores whole batches of texts with it.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickhaven.llm.words import mix

BUCKETS = 1 << 16
UNKNOWN = "und"
SMOOTHING = 0.5
CHARS_AT_ONCE = 200_000
#: How far a text's mean log probability may at least lie below that of labelled texts.
LEAST_MARGIN = 1.0
#: Stands between texts; it is no letter, and none may hold it.
SEPARATOR = "\U0010ffff"


@dataclass
class LanguageModel:
    languages: list[str]
    #: One row per bucket, one column per language.
    log_probability: np.ndarray
    log_prior: np.ndarray


@cache
def _letters() -> np.ndarray:
    return np.array([chr(k).isalpha() for k in range(0x110000)])


def features(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Bucket of each feature, two for every letter, and the number of the text it is from."""
    joined = SEPARATOR + SEPARATOR.join(texts) + SEPARATOR
    if joined.count(SEPARATOR) != len(texts) + 1:
        joined = SEPARATOR + SEPARATOR.join(t.replace(SEPARATOR, " ") for t in texts) + SEPARATOR
    codes = np.frombuffer(joined.lower().encode("utf-32-le", "replace"), np.uint32)
    letter = _letters()[codes]
    text = np.cumsum(codes == ord(SEPARATOR), dtype=np.int32) - 1
    at = np.flatnonzero(letter)
    codes = np.where(letter, codes, 0).astype(np.uint64)
    pair = codes[at] | codes[at + 1] << np.uint64(21)
    triple = pair | codes[at - 1] << np.uint64(42)
    keys = np.stack((mix(pair + np.uint64(1 << 63)), mix(triple)), axis=1).ravel()
    return (keys >> np.uint64(48)).astype(np.int32), np.repeat(text[at], 2)


def _pieces(texts: list[str]) -> Iterator[tuple[int, int]]:
    first, size = 0, 0
    for k, text in enumerate(texts):
        size += len(text)
        if size >= CHARS_AT_ONCE:
            yield first, k + 1
            first, size = k + 1, 0
    if first < len(texts):
        yield first, len(texts)


def _cut(texts: list[str]) -> tuple[list[str], np.ndarray]:
    """Long texts in parts, and the number of the text that each part is from.

    A part ends at white space, which is a boundary anyway, so no feature is lost.  Only where
    a hundredth of its length has none, as in a script without spaces, is the cut itself one.
    """
    parts, owner = [], []
    for k, text in enumerate(texts):
        start = 0
        while len(text) - start > CHARS_AT_ONCE:
            end = start + CHARS_AT_ONCE
            tail = text[end - CHARS_AT_ONCE // 100: end]
            end -= next((n for n, c in enumerate(reversed(tail)) if c.isspace()), 0)
            parts.append(text[start: end])
            owner.append(k)
            start = end
        parts.append(text[start:] if start else text)
        owner.append(k)
    return parts, np.array(owner, np.int64)


def learn_languages(labelled: DataFrame) -> LanguageModel:
    """Learn from the columns text and lang; rows with a null in either teach nothing.

    What reaches the driver is one number for each language and bucket.
    """
    counts = (labelled.select("text", "lang").where("text is not null and lang is not null")
              .mapInArrow(_count, "lang string, bucket int, n long")
              .groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toArrow())
    languages = sorted(set(counts["lang"].to_pylist()))
    column = np.searchsorted(np.array(languages, object), np.array(counts["lang"].to_pylist(), object))
    table = np.zeros((BUCKETS + 1, len(languages)))
    table[counts["bucket"].to_numpy(), column.astype(int)] = counts["n"].to_numpy()
    texts, seen = table[BUCKETS], table[:BUCKETS] + SMOOTHING
    return LanguageModel(languages, np.log(seen / seen.sum(0)).astype(np.float32), np.log(texts / texts.sum()))


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    totals: dict[str, np.ndarray] = {}
    for batch in batches:
        texts, languages = np.array(batch.column(0).to_pylist(), object), np.array(batch.column(1).to_pylist(), object)
        for language in set(languages):
            own = texts[languages == language].tolist()
            total = totals.setdefault(language, np.zeros(BUCKETS + 1, np.int64))
            total[BUCKETS] += len(own)
            parts, _ = _cut(own)
            for a, b in _pieces(parts):
                total[:BUCKETS] += np.bincount(features(parts[a:b])[0], minlength=BUCKETS)
    for language, total in totals.items():
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays(
            [pa.array([language] * len(used), pa.string()), pa.array(used, pa.int32()), pa.array(total[used])],
            ["lang", "bucket", "n"])


def predict_languages(docs: DataFrame, model: LanguageModel, carry: Sequence[str] = (),
                      with_fit: bool = False) -> DataFrame:
    """doc_id, lang_pred and score, the probability of that language among those learned.

    A text that is null, or has no letter, is of language ``und`` with score 0, and so is every
    text if nothing was learned.  Ties go to the first language by name.  The columns named
    in ``carry`` are passed on after doc_id and others ignored; repeated rows are kept.
    ``with_fit`` adds fit, the mean log probability of the text's features in that language,
    which is null for ``und``.  Unlike score, it is low for a text in none of the languages.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    kept = docs.select("doc_id", *carry)
    schema = kept.schema.add("lang_pred", "string").add("score", "double")
    return docs.select("text", "doc_id", *carry).mapInArrow(
        _predict(shared, with_fit), schema.add("fit", "double") if with_fit else schema)


def least_fits(labelled: DataFrame, model: LanguageModel) -> dict[str, float]:
    """The fit that a text needs to count as being in each language.

    It lies below what all but a thousandth of the language's labelled texts reach, by as much
    again as that is below their median, or by ``LEAST_MARGIN``.
    """
    fits = predict_languages(labelled.select(F.lit(0).alias("doc_id"), "text", "lang"), model, ["lang"], with_fit=True)
    found = fits.where("lang is not null and fit is not null").groupBy("lang_pred").agg(
        F.percentile_approx("fit", [0.001, 0.5], 100_000).alias("fits")).collect()
    return {r.lang_pred: low - max(LEAST_MARGIN, median - low) for r in found for low, median in [r.fits]}


def _predict(shared, with_fit: bool) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model: LanguageModel = shared.value
        for batch in batches:
            texts = [t or "" for t in batch.column(0).to_pylist()]
            names, scores, fits = [UNKNOWN] * len(texts), np.zeros(len(texts)), np.full(len(texts), np.nan)
            parts, owner = _cut(texts)
            sums, seen = np.zeros((len(texts), len(model.languages))), np.zeros(len(texts), np.int64)
            for a, b in _pieces(parts) if model.languages else ():
                buckets, part = features(parts[a:b])
                if not len(part):
                    continue
                first = np.flatnonzero(np.concatenate(([True], part[1:] != part[:-1])))
                of = owner[a + part[first]]
                np.add.at(seen, of, np.diff(first, append=len(part)))
                np.add.at(sums, of, np.stack([np.add.reduceat(model.log_probability[:, k][buckets], first, dtype=np.float64)
                                              for k in range(len(model.languages))], axis=1))
            known = np.flatnonzero(seen)
            if len(known):
                total = sums[known] + model.log_prior
                best = total.argmax(1)
                share = 1 / np.exp(total - total.max(1, keepdims=True)).sum(1)
                fits[known] = (total.max(1) - model.log_prior[best]) / seen[known]
                for k, language, score in zip(known.tolist(), best.tolist(), share.tolist()):
                    names[k], scores[k] = model.languages[language], score
            columns = [*batch.columns[1:], pa.array(names, pa.string()), pa.array(scores), pa.array(fits, from_pandas=True)]
            names = [*batch.schema.names[1:], "lang_pred", "score", "fit"]
            wanted = len(names) if with_fit else -1
            yield pa.RecordBatch.from_arrays(columns[:wanted], names[:wanted])
    return run
