"""Language identification by prediction by partial matching.

Every language has a tree of byte contexts of up to ``ORDER`` bytes with the
counts of the bytes that followed them. A byte not seen after a context escapes
to the next shorter one, down to a uniform byte. The counts are frozen after
the fit, so the code length of a text under a language is an exact sum, and the
language with the shortest code wins.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playscope.llm.sampling import held_out, stratified_sample
from playscope.llm.text import byte_blocks, free_name, sums_by_row
from playscope.sources.tables import read_table

#: Longest context in bytes.
ORDER = 3
#: Rows of each language, and characters of a row, that a fit reads at most.
ROWS_PER_LANGUAGE = 1500
SAMPLE_CHARS = 50_000
#: Contexts of each length kept in a language's tree, commonest first; the others escape at once.
MAX_CONTEXTS = 12_000
UNKNOWN = "und"


@dataclass
class ContextTree:
    """Code lengths in bits of every symbol after every kept context of one language."""

    language: str
    symbols: np.ndarray   # symbol of each byte; capitals A-Z share those of a-z
    n_symbols: int
    nodes: np.ndarray     # longest kept context for each ORDER symbols
    bits: np.ndarray      # [node * n_symbols + symbol]


def _grams(data: np.ndarray) -> np.ndarray:
    """The ORDER + 1 bytes that end at each position, as one number."""
    out = np.zeros(len(data) - ORDER, np.int64)
    for back in range(ORDER + 1):
        out = (out << 8) | data[back:len(data) - ORDER + back]
    return out


def _count_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        languages = np.asarray(batch.column(0).to_pylist(), dtype=object)
        for language in sorted(set(languages)):
            rows = batch.column(1).filter(pa.array(languages == language))
            for _, data, _ in byte_blocks(rows, pad=ORDER):
                folded = np.where((data >= 65) & (data <= 90), data + 32, data)
                grams, counts = np.unique(_grams(folded), return_counts=True)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([language] * len(grams)), pa.array(grams), pa.array(counts)],
                    ["label", "gram", "n"])


def _blend(counts: np.ndarray, shorter: np.ndarray) -> np.ndarray:
    """Probabilities after contexts with these counts; escapes go to ``shorter``.

    The escape probability is the share of distinct symbols among symbols plus
    occurrences, spread over the symbols not seen after the context.
    """
    seen = counts > 0
    total, kinds = counts.sum(-1, keepdims=True), seen.sum(-1, keepdims=True)
    rest = np.where(seen, 0.0, shorter)
    left = rest.sum(-1, keepdims=True)
    escape = np.where(left > 0, np.where(total > 0, kinds / np.maximum(total + kinds, 1), 1.0), 0.0)
    return np.where(seen, (1 - escape) * counts / np.maximum(total, 1), escape * rest / np.maximum(left, 1e-300))


def build_tree(language: str, grams: np.ndarray, n: np.ndarray, max_contexts: int = MAX_CONTEXTS) -> ContextTree:
    """The context tree of a language with ``n`` occurrences of each of ``grams`` (see ``_grams``)."""
    known = np.unique(np.concatenate([(grams >> (8 * k)) & 255 for k in range(ORDER + 1)] + [[10]]).astype(int))
    size = len(known) + 1  # the last symbol stands for every byte that was never seen
    symbols = np.full(256, size - 1, np.int64)
    symbols[known] = np.arange(len(known))
    symbols[65:91] = symbols[97:123]
    parts = [symbols[(grams >> (8 * k)) & 255] for k in range(ORDER, -1, -1)]

    tables, node_of, first = [], np.zeros(1, np.int64), 0
    for order in range(ORDER + 1):
        context = np.zeros(len(grams), np.int64)
        for part in parts[ORDER - order:ORDER]:
            context = context * size + part
        weight = np.bincount(context, n, size ** order)
        kept = np.flatnonzero(weight)
        if len(kept) > max_contexts:
            kept = np.sort(kept[np.argsort(-weight[kept], kind="stable")[:max_contexts]])
        row = np.full(size ** order, -1, np.int64)
        row[kept] = np.arange(len(kept))
        at = row[context] >= 0
        table = np.zeros((len(kept), size))
        np.add.at(table, (row[context[at]], parts[ORDER][at]), n[at])
        # A context without its first symbol is the shorter one it escapes to.
        parent = node_of[kept % max(1, size ** (order - 1))] if order else np.zeros(len(kept), np.int64)
        tables.append(_blend(table, (np.concatenate(tables) if tables else np.full((1, size), 1 / size))[parent]))
        longer = np.tile(node_of, size) if order else node_of
        node_of = np.where(row >= 0, row + first, longer)
        first += len(kept)
    bits = -np.log2(np.maximum(np.concatenate(tables), 1e-12)).astype(np.float32)
    # Alphabets differ in size, so the bytes behind the last symbol share its chance.
    bits[:, -1] += np.log2(max(1, 256 - len(known)))
    return ContextTree(language, symbols.astype(np.int32), size, node_of.astype(np.int32), bits.ravel())


def fit_languages(labelled: DataFrame, rows_per_language: int = ROWS_PER_LANGUAGE) -> list[ContextTree] | None:
    """A context tree for every language of rows ``doc_id, text, lang``, by name; None without any text.

    At most about ``rows_per_language`` rows of a language are read, and only
    rows of up to ``SAMPLE_CHARS`` characters, so the counts that reach the
    driver grow with the number of languages, not with the corpus.
    """
    usable = labelled.where(F.length("text").between(1, SAMPLE_CHARS)).select("doc_id", "text", "lang")
    sample = stratified_sample(usable, "lang", "doc_id", rows_per_language)
    counts = (sample.select("lang", "text").mapInArrow(_count_grams, "label string, gram long, n long")
              .groupBy("label", "gram").agg(F.sum("n").alias("n")).toArrow().to_pandas())
    return [build_tree(language, rows["gram"].to_numpy(np.int64), rows["n"].to_numpy(np.float64))
            for language, rows in counts.groupby("label")] or None


def code_lengths(texts: pa.Array, trees: list[ContextTree]) -> np.ndarray:
    """Bits that each language's tree needs for each text: [row, language]."""
    out = np.zeros((len(texts), len(trees)))
    for first, data, starts in byte_blocks(texts, pad=ORDER):
        # Position p of the block is entry p - ORDER; the padding between rows isn't summed.
        begin, end = starts[:-1] - ORDER, starts[1:] - 2 * ORDER
        for k, tree in enumerate(trees):
            symbols = tree.symbols[data]
            context = np.zeros(len(data) - ORDER, np.int32)
            for back in range(ORDER):
                context = context * tree.n_symbols + symbols[back:len(data) - ORDER + back]
            at = tree.nodes[context] * tree.n_symbols + symbols[ORDER:]
            total = np.concatenate(([0.0], np.cumsum(tree.bits[at], dtype=np.float64)))
            out[first:first + len(begin), k] = total[end] - total[begin]
    return out


def identify_languages(docs: DataFrame, trees: list[ContextTree] | None) -> DataFrame:
    """Add ``lang_pred`` and ``score`` (the language's share of the posterior, 0 to 1) to rows with ``text``.

    Texts that are null or have no letter get ``und`` and 0, as do all texts
    when there is no model. Of languages with equal code lengths the first by
    name wins. Other columns, lang included, are passed through unread; where
    one is named like a new column, the new one gets an underscore at its end.
    """
    lang_pred, score = free_name("lang_pred", docs), free_name("score", docs)
    if trees is None:
        return docs.withColumns({lang_pred: F.lit(UNKNOWN), score: F.lit(0.0)})
    model = docs.sparkSession.sparkContext.broadcast(trees)

    @F.arrow_udf("lang string, score double")
    def predict(texts: pa.Array) -> pa.Array:
        bits = code_lengths(texts, model.value)
        best = bits.argmin(1)
        odds = np.exp2(np.maximum(bits.min(1, keepdims=True) - bits, -1000))
        names = pa.array([tree.language for tree in model.value]).take(pa.array(best))
        return pa.StructArray.from_arrays([names, pa.array(1 / odds.sum(1))], ["lang", "score"])

    written = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    found = free_name("_language", docs)
    return (docs.withColumn(found, predict("text"))
            .withColumns({lang_pred: F.when(written, F.col(found)["lang"]).otherwise(UNKNOWN),
                          score: F.when(written, F.col(found)["score"]).otherwise(0.0)})
            .drop(found))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from the documents that are not held out."""
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang", "text")
    trees = fit_languages(docs.where(~F.col("held_out")))
    return identify_languages(docs.drop("lang"), trees).select("doc_id", "held_out", "lang_pred", "score")
