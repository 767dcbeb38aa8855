"""Toxicity scores from a factorization machine over hashed words.

Besides a weight per word the model has a short vector per word, whose inner
products weigh pairs of words that are harmful only together.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.llm import hashing
from riskframe.llm.tables import read_table, written

BUCKETS = 1 << 20
FACTORS = 4
#: The model is fitted on about this many labelled documents, picked by a hash of their id.
TRAINING_DOCUMENTS = 20_000
#: Only words whose share of toxic documents lies this many standard errors off the average carry
#: weight, and only from this many documents on; the rest would add noise to long texts.
MIN_DEVIATION = 5.0
MIN_DOCUMENTS = 4
#: Words also carry weight if texts with both words of a pair are toxic more or less often than the
#: words' own shares suggest, with a chance below exp(-25), less than one in all pairs of the sample.
PAIR_EVIDENCE = 25.0
EPOCHS = 12
#: A missed toxic text costs this many times a false alarm, as most texts are clean.
TOXIC_WEIGHT = 3.0


@dataclass
class FactorizationMachine:
    """``bias + sum of weights + sum over word pairs of <vector, vector>``, over the words present."""

    bias: float
    terms: np.ndarray
    weights: np.ndarray
    vectors: np.ndarray

    def probability(self, rows: np.ndarray, terms: np.ndarray, count: int) -> np.ndarray:
        if len(self.terms):
            at = np.minimum(np.searchsorted(self.terms, terms), len(self.terms) - 1)
            known = self.terms[at] == terms
            rows, at = rows[known], at[known]
            margin = self.bias + np.bincount(rows, self.weights[at], count)
            for column in self.vectors.T:
                value = column[at]
                margin += 0.5 * (np.bincount(rows, value, count) ** 2 - np.bincount(rows, value**2, count))
        else:
            margin = np.full(count, self.bias)
        return 1 / (1 + np.exp(-np.clip(margin, -30, 30)))


def hashed_terms(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct ``(row, bucket)`` of the lower-cased words made of letters."""
    words, rows, _, _ = hashing.hash_words(data, offsets, hashing.LETTER_WORDS)
    keys = np.unique(rows * BUCKETS + (words % np.uint64(BUCKETS)).astype(np.int64))
    return keys // BUCKETS, keys % BUCKETS


def _term_lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, end, data, offsets in hashing.text_slices(batch.column(1)):
            rows, terms = hashed_terms(data, offsets)
            lists = np.split(terms, np.searchsorted(rows, np.arange(1, end - first)))
            yield pa.RecordBatch.from_arrays([batch.column(0).slice(first, end - first), hashing.list_column(lists)],
                                             names=["toxic", "terms"])


def _texts_in_terms(texts: DataFrame, terms: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Labels, first places and, text by text, the positions in ``terms`` of the words of all texts."""
    def known(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = []
            for own in batch.column(1):
                own = own.values.to_numpy()
                at = np.searchsorted(terms, own)
                lists.append(at[np.append(terms, -1)[at] == own])
            yield pa.RecordBatch.from_arrays([batch.column(0), hashing.list_column(lists)], names=["toxic", "terms"])

    rows = texts.mapInArrow(known, "toxic double, terms array<long>").toArrow()
    lists = rows["terms"].combine_chunks()
    ends = np.concatenate([[0], np.cumsum(lists.value_lengths().to_numpy())])
    return rows["toxic"].to_numpy(), ends, lists.flatten().to_numpy()


def _telling_pairs(texts: DataFrame, counts: DataFrame, share: float) -> np.ndarray:
    """Words of pairs whose texts are toxic more or less often than both words' shares suggest."""
    least = PAIR_EVIDENCE / -np.log(min(share, 1 - share))  # fewer texts can't be evidence enough
    frequent = counts.where(F.col("texts") >= float(least)).toPandas().sort_values("term")
    terms = frequent["term"].to_numpy(dtype=np.int64)
    if not len(terms):
        return terms
    odds = np.log((frequent["toxic"].to_numpy() + 0.5) / (frequent["texts"] - frequent["toxic"] + 0.5).to_numpy())
    labels, ends, column = _texts_in_terms(texts, terms)
    column = column.astype(np.int32)
    places = np.argsort(column, kind="stable").astype(np.int32)
    firsts = np.concatenate([[0], np.cumsum(np.bincount(column, minlength=len(terms)))])
    spark = texts.sparkSession
    shared = spark.sparkContext.broadcast((labels > 0, ends, column, places, firsts, odds))
    base = np.log(share / (1 - share))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        toxic, ends, column, places, firsts, odds = shared.value

        def later_words(at: np.ndarray, row: np.ndarray) -> np.ndarray:
            sizes = ends[row + 1] - at - 1
            after = np.arange(sizes.sum()) + np.repeat(at + 1 - np.cumsum(sizes) + sizes, sizes)
            return np.bincount(column[after], minlength=len(odds))

        for batch in batches:
            found = [np.zeros(0, dtype=np.int64)]
            for term in batch.column(0).to_numpy():
                at = places[firsts[term]:firsts[term + 1]]
                row = np.searchsorted(ends, at, side="right") - 1
                harmful = later_words(at[toxic[row]], row[toxic[row]])
                both = harmful + later_words(at[~toxic[row]], row[~toxic[row]])
                others = np.flatnonzero(both >= least)
                expected = 1 / (1 + np.exp(base - odds[term] - odds[others]))
                seen = harmful[others] / both[others]
                evidence = both[others] * (seen * np.log(np.maximum(seen, 1e-12) / expected)
                                           + (1 - seen) * np.log(np.maximum(1 - seen, 1e-12) / (1 - expected)))
                others = others[evidence >= PAIR_EVIDENCE]
                found += [others, np.full(min(1, len(others)), term)]
            yield pa.RecordBatch.from_arrays([pa.array(np.unique(np.concatenate(found)))], names=["place"])

    found = spark.range(0, len(terms), 1, 64).mapInArrow(search, "place long").distinct().toPandas()
    return terms[found["place"].to_numpy(dtype=np.int64)]


def fit(labelled: DataFrame, seed: int = 7) -> FactorizationMachine:
    """Fit on ``labelled(text, toxic)``, see ``training_sample``.

    Spark counts in how many texts each word and each pair of words stands; only the telling words of
    each text are fitted. Without rows every score is 0; with one class
    only, scores stay near that class.
    """
    texts = written(labelled.select(F.col("toxic").cast("double"), "text")
                    .mapInArrow(_term_lists, "toxic double, terms array<long>"), "toxicity-terms")
    count, toxic = texts.agg(F.count("*"), F.sum("toxic")).first()
    if not count:
        return FactorizationMachine(-30.0, np.zeros(0), np.zeros(0), np.zeros((0, FACTORS)))
    share = (toxic + 0.5) / (count + 1)
    expected = F.col("texts") * share
    counts = written(texts.select("toxic", F.explode("terms").alias("term"))
                     .groupBy("term").agg(F.count("*").alias("texts"), F.sum("toxic").alias("toxic"))
                     .where(F.col("texts") >= MIN_DOCUMENTS), "toxicity-counts")
    telling = counts.where(F.abs(F.col("toxic") - expected) >= MIN_DEVIATION * F.sqrt(expected * (1 - share)))
    terms = np.union1d(telling.select("term").toPandas()["term"].to_numpy(dtype=np.int64),
                       _telling_pairs(texts, counts, share))
    size = len(terms)

    labels, ends, column = _texts_in_terms(texts, terms)
    draw = np.random.default_rng(seed)
    parameters = np.zeros((size + 1, 1 + FACTORS))  # the last row holds the bias
    parameters[:-1, 1:] = draw.normal(0, 0.01, (size, FACTORS))
    parameters[-1, 0] = np.log(share / (1 - share))
    squares = np.full(parameters.shape, 1e-6)
    for _ in range(EPOCHS):
        for batch in np.array_split(draw.permutation(len(labels)), max(1, len(labels) // 128)):
            at = np.concatenate([column[ends[i]:ends[i + 1]] for i in batch])
            row = np.repeat(np.arange(len(batch)), ends[batch + 1] - ends[batch])
            values = parameters[at]
            sums = np.stack([np.bincount(row, v, len(batch)) for v in values.T], axis=1)
            squared = np.stack([np.bincount(row, v**2, len(batch)) for v in values.T[1:]], axis=1)
            margin = parameters[-1, 0] + sums[:, 0] + 0.5 * (sums[:, 1:] ** 2 - squared).sum(axis=1)
            error = (1 / (1 + np.exp(-np.clip(margin, -30, 30))) - labels[batch]) / len(batch)
            error *= np.where(labels[batch] > 0, TOXIC_WEIGHT, 1)
            slope = np.empty_like(values)
            slope[:, 0] = error[row]
            slope[:, 1:] = error[row, None] * (sums[row, 1:] - values[:, 1:])
            gradient = np.stack([np.bincount(at, s, size + 1) for s in slope.T], axis=1)
            gradient[-1, 0] = error.sum()
            seen = np.unique(at)
            gradient[seen] += 1e-5 * parameters[seen]
            squares += gradient**2
            parameters -= 0.1 * gradient / np.sqrt(squares)
    return FactorizationMachine(float(parameters[-1, 0]), terms, parameters[:-1, 0], parameters[:-1, 1:])


def training_sample(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """About ``TRAINING_DOCUMENTS`` labelled texts; all of them where there are fewer."""
    known = labels.where("toxic is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    parts = 1_000_000
    kept = min(parts, parts * TRAINING_DOCUMENTS // max(1, known.count()))
    picked = known.where(F.pmod(F.xxhash64("doc_id", F.lit("sample")), F.lit(parts)) < kept)
    return documents.select("doc_id", "text").join(picked, "doc_id").select("text", "toxic")


def score(model: FactorizationMachine, text: Column, spark: SparkSession) -> Column:
    """Probability that a text is toxic; a null text scores as an empty one."""
    shared = spark.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def scores(texts: pa.Array) -> pa.Array:
        parts = [shared.value.probability(*hashed_terms(data, offsets), len(offsets) - 1)
                 for _, _, data, offsets in hashing.text_slices(texts)]
        return pa.array(np.concatenate([np.zeros(0), *parts]))

    return scores(text)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document; one in five is held out of the fit, by a hash of its id.

    Returns ``doc_id, held_out, score, predicted``. Labels are used only for
    fitting. Null and empty texts get the score of a text without known words.
    """
    documents = read_table(spark, data_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = fit(training_sample(documents.where(~held_out), read_table(spark, data_dir, "labels").where(~held_out)))
    return (documents.select("doc_id", held_out.alias("held_out"), score(model, F.col("text"), spark).alias("score"))
            .withColumn("predicted", (F.col("score") >= 0.5).cast("int")))
