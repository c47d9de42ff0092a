"""Document quality: kernel ridge regression on text statistics, calibrated to a probability.

A text is described by how often characters of one kind follow those of another.
Random Fourier features turn a Gaussian kernel over these statistics into a
linear model, whose normal equations are sums over partitions. The ridge score
is then mapped to the chance of label 1 by isotonic regression.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from playscope.llm.sampling import held_out, stratified_sample
from playscope.llm.text import byte_blocks
from playscope.sources.tables import read_table

#: Labelled rows of each class that a fit reads at most, and their share kept for the calibration.
ROWS_PER_LABEL = 8_000
CALIBRATION_SHARE = 0.25
#: Characters of a sampled row at most; longer ones are left out of the fit, not cut.
SAMPLE_CHARS = 100_000
N_FEATURES = 512
#: Tasks that sum the sample's normal equations; each sends about N_FEATURES squared numbers.
FIT_TASKS = 8
#: Width of the Gaussian kernel, in the unit of the statistics, and ridge penalty per row.
KERNEL_WIDTH = 0.5
RIDGE = 1e-4
#: A document is kept from this calibrated score on.
THRESHOLD = 0.7

# Kinds of bytes: every listed character group is one kind, everything else is "other".
_KINDS = [b"abcdefghijklmnopqrstuvwxyz", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b" \t", b"\r\n",
          b".,;:", b"!?", b"'\"()-", b"#$%&*@^~+=_", b"|<>{}[]/\\", bytes(range(128, 256))]
N_KINDS = len(_KINDS) + 1
N_STATISTICS = N_KINDS * N_KINDS + 3


def _kind_table() -> np.ndarray:
    table = np.full(256, N_KINDS - 1, np.int64)
    for kind, members in enumerate(_KINDS):
        table[list(members)] = kind
    return table


def text_statistics(texts: pa.Array) -> np.ndarray:
    """One row of ``N_STATISTICS`` numbers for each text; an empty text has no pairs.

    Square roots of the frequencies of pairs of neighbouring kinds, the
    logarithm of the length, the mean word length and the share of words that
    repeat the word before them, all scaled to about 0..1.
    """
    kinds, out = _kind_table(), np.zeros((len(texts), N_STATISTICS))
    marks = np.random.default_rng(1).integers(1, 1 << 40, 256)
    width = N_KINDS * N_KINDS
    for first, data, starts in byte_blocks(texts, pad=1):
        n = len(starts) - 1
        kind = kinds[data]
        row = np.repeat(np.arange(n), np.diff(starts))[:len(data) - 1]
        pairs = np.bincount(row * width + kind[:-1] * N_KINDS + kind[1:], minlength=n * width)
        pairs = pairs.reshape(n, width).astype(float)
        size = np.diff(starts) - 1
        spaces = pairs.reshape(n, N_KINDS, N_KINDS)[:, :, 3:5].sum((1, 2))
        block = out[first:first + n]
        block[:, :width] = np.sqrt(pairs / np.maximum(pairs.sum(1, keepdims=True), 1))
        block[:, width] = np.log1p(size) / 20
        block[:, width + 1] = np.minimum(size / (spaces + 1), 40) / 40
        # Words are told apart by the sum of their bytes' marks.
        gaps = np.flatnonzero((kind == 3) | (kind == 4))
        words = np.diff(np.cumsum(marks[data])[gaps] - marks[data[gaps]], append=0) - marks[data[gaps]]
        again = gaps[1:][(words[1:] == words[:-1]) & (np.diff(gaps) > 1)]
        repeats = np.bincount(np.searchsorted(starts, again, side="right") - 1, minlength=n)[:n]
        block[:, width + 2] = repeats / (spaces + 1)
    return out


@dataclass
class QualityModel:
    frequencies: np.ndarray  # [statistic, feature]
    phases: np.ndarray
    weights: np.ndarray
    scores: np.ndarray       # steps of the calibration: ridge scores and chances of label 1
    chances: np.ndarray

    def ridge(self, texts: pa.Array) -> np.ndarray:
        return fourier_features(text_statistics(texts), self.frequencies, self.phases) @ self.weights

    def predict(self, texts: pa.Array) -> np.ndarray:
        return np.interp(self.ridge(texts), self.scores, self.chances)


def draw_features(n: int = N_FEATURES, width: float = KERNEL_WIDTH, seed: int = 7) -> tuple[np.ndarray, np.ndarray]:
    """Random frequencies and phases whose cosines approximate a Gaussian kernel of that width."""
    rng = np.random.default_rng(seed)
    return rng.normal(0, 1 / width, (N_STATISTICS, n)), rng.uniform(0, 2 * np.pi, n)


def fourier_features(statistics: np.ndarray, frequencies: np.ndarray, phases: np.ndarray) -> np.ndarray:
    """Cosine features with a constant column at the end."""
    waves = np.sqrt(2 / len(phases)) * np.cos(statistics @ frequencies + phases)
    return np.concatenate([waves, np.ones((len(waves), 1))], 1)


def isotonic(scores: np.ndarray, labels: np.ndarray, weights: np.ndarray, smooth: float = 0.25
             ) -> tuple[np.ndarray, np.ndarray]:
    """Never-falling chances of label 1 by score: neighbours out of order are pooled to their mean.

    A row counts by its share of the mean weight. ``smooth`` pseudo-rows at the
    base rate keep pools of few rows off 0 and 1.
    """
    order = np.argsort(scores, kind="stable")
    weights = weights / weights.mean()
    base = (labels * weights).mean()
    pools: list[list[float]] = []  # sums of labels, weights and scores
    for score, label, weight in zip(scores[order], labels[order], weights[order]):
        pools.append([float(label * weight), float(weight), float(score * weight)])
        while len(pools) > 1 and pools[-2][0] * pools[-1][1] >= pools[-1][0] * pools[-2][1]:
            last = pools.pop()
            pools[-1] = [a + b for a, b in zip(pools[-1], last)]
    hits, rows, total = np.array(pools).T
    chances = np.maximum.accumulate((hits + smooth * base) / (rows + smooth))
    return total / rows, chances


def labelled_sample(docs: DataFrame, labels: DataFrame) -> tuple[DataFrame, dict[int, float]]:
    """A sample ``doc_id, label, text`` for fits, and how many documents a row of each label stands for.

    Takes about ``ROWS_PER_LABEL`` documents of each label that aren't held
    out, picked by a hash of the id. Only ids meet the labels by shuffle; the
    bounded sample of them is then sent to the texts. Repeated labels of a
    document count once, contradictory ones take the smaller; of several texts
    with one id the smallest is read.
    """
    spark = docs.sparkSession
    usable = docs.where(~held_out(F.col("doc_id")) & (F.length("text") <= SAMPLE_CHARS))
    marks = labels.groupBy("doc_id").agg(F.min("quality").alias("label")).where(F.col("label").isin(0, 1))
    known = usable.select("doc_id").distinct().join(marks, "doc_id")
    counts = {r["label"]: r["count"] for r in known.groupBy("label").count().collect()}
    picked = spark.createDataFrame(stratified_sample(known, "label", "doc_id", ROWS_PER_LABEL).toArrow())
    sample = (usable.select("doc_id", "text").join(F.broadcast(picked), "doc_id")
              .groupBy("doc_id", "label").agg(F.min("text").alias("text")))
    return sample, {label: max(1.0, n / ROWS_PER_LABEL) for label, n in counts.items()}


def fit_quality(docs: DataFrame, labels: DataFrame) -> QualityModel | None:
    """A model from documents and their labels (``doc_id, quality``); None unless both 0 and 1 occur.

    Reads a sample (see ``labelled_sample``), weighted back to the labels'
    shares. Partitions send sums of products of features, whose size doesn't
    depend on the rows; a quarter of the sample calibrates.
    """
    frequencies, phases = draw_features()
    sample, weight = labelled_sample(docs, labels)
    if len(weight) < 2:
        return None
    sample = sample.coalesce(FIT_TASKS).withColumn(
        "calibrates", F.pmod(F.xxhash64(F.lit("calibration"), "doc_id"), F.lit(1000)) < 1000 * CALIBRATION_SHARE)
    size = len(phases) + 1

    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        gram, moment = np.zeros((size, size)), np.zeros(size)
        for batch in batches:
            x = fourier_features(text_statistics(batch.column(0)), frequencies, phases)
            y = np.asarray(batch.column(1).to_pylist(), dtype=float)
            w = np.where(y == 1, weight[1], weight[0])
            gram += x.T @ (x * w[:, None])
            moment += x.T @ (w * y)
        yield pa.RecordBatch.from_arrays(
            [pa.array(range(size), pa.int32()), pa.array(list(np.column_stack([gram, moment])))], ["row", "sums"])

    sums = (sample.where(~F.col("calibrates")).select("text", "label")
            .mapInArrow(summarise, "row int, sums array<double>")
            .select("row", F.posexplode("sums").alias("col", "v"))
            .groupBy("row", "col").agg(F.sum("v").alias("v")).toArrow().to_pandas())
    equations = np.zeros((size, size + 1))
    equations[sums["row"], sums["col"]] = sums["v"]
    gram, moment = equations[:, :-1], equations[:, -1]
    weights = np.linalg.solve(gram + RIDGE * (1 + gram[-1, -1]) * np.eye(size), moment)
    model = QualityModel(frequencies, phases, weights, np.zeros(1), np.zeros(1))

    @F.arrow_udf("double")
    def ridge(texts: pa.Array) -> pa.Array:
        return pa.array(model.ridge(texts))

    held = sample.where("calibrates").select(ridge("text").alias("score"), "label").toArrow().to_pandas()
    if held["label"].nunique() < 2:
        model.scores, model.chances = np.array([0.0, 1.0]), np.array([0.0, 1.0])
        return model
    # Rows weigh as many as they stand for, so that chances are those of the corpus.
    model.scores, model.chances = isotonic(held["score"].to_numpy(), held["label"].to_numpy(float),
                                           held["label"].map(weight).to_numpy(float))
    return model


def quality_chance(text: Column, model: QualityModel | None) -> Column:
    """The chance of label 1 of a text; null counts as empty.

    Without a model every text gets 1: nothing is known against it.
    """
    if model is None:
        return F.lit(1.0)
    shared = SparkSession.getActiveSession().sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def chance(texts: pa.Array) -> pa.Array:
        return pa.array(shared.value.predict(texts))

    return chance(text)


def accepted(text: Column, model: QualityModel | None) -> Column:
    """Whether a text reaches ``THRESHOLD``."""
    return quality_chance(text, model) >= THRESHOLD


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quality score of every document, learned from the labels of those that are not held out."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    model = fit_quality(docs, read_table(spark, data_dir, "labels"))
    return (docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"),
                        quality_chance(F.col("text"), model).alias("score"))
            .withColumn("predicted", F.when(F.col("score") >= THRESHOLD, 1).otherwise(0)))
