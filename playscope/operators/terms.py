"""Term tables and the term reports built on them.

A document-term table has one row per (document, distinct term). Counting
its rows by (group, term) gives the number of documents of a group that
contain a term, which is what both frequent-term and significant-term
reports rank.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playscope.functions.text import distinct_terms
from playscope.operators.joins import join_group_table
from playscope.operators.ranking import top_n_per_group

MIN_DOC_COUNT = 3


def document_terms(df: DataFrame, keep: Sequence[str], text_col: str) -> DataFrame:
    """One row per input row and distinct analyzed term of ``text_col``."""
    return df.select(*keep, F.explode(distinct_terms(text_col)).alias("term"))


def term_doc_counts(doc_terms: DataFrame, group_col: str) -> DataFrame:
    """(group, term, doc_count): documents of the group containing the term."""
    return doc_terms.groupBy(group_col, "term").agg(F.count(F.lit(1)).alias("doc_count"))


def top_terms(doc_terms: DataFrame, group_col: str, n: int) -> DataFrame:
    """The ``n`` terms in most documents of each group, ties by term."""
    counts = term_doc_counts(doc_terms, group_col)
    return top_n_per_group(counts, group_col, [F.col("doc_count").desc(), F.col("term").asc()], n)


def significant_terms(doc_terms: DataFrame, group_col: str, group_rows: DataFrame,
                      background_rows: int, n: int,
                      min_doc_count: int = MIN_DOC_COUNT) -> DataFrame:
    """Terms over-represented in chosen groups against all documents (JLH score).

    ``doc_terms`` holds the terms of every background document, each document
    in exactly one group, so a term's background count is the sum of its
    per-group counts and the text is exploded once. ``group_rows`` has
    (group, rows) for the groups to report, ``background_rows`` the number of
    background documents. fg = doc_count / rows, bg = bg_count /
    background_rows, score = (fg - bg) * fg / bg. Terms need fg > bg and
    ``min_doc_count`` documents; each group keeps its ``n`` best scores, ties
    by term.
    """
    counts = term_doc_counts(doc_terms, group_col)
    bg_counts = counts.groupBy("term").agg(F.sum("doc_count").alias("bg_count"))
    chosen = join_group_table(counts.where(F.col("doc_count") >= min_doc_count), group_rows, group_col)
    scored = (chosen.join(bg_counts, "term")
              .withColumn("_fg", F.col("doc_count") / F.col("rows"))
              .withColumn("_bg", F.col("bg_count") / F.lit(float(background_rows)))
              .where(F.col("_fg") > F.col("_bg"))
              .withColumn("score", (F.col("_fg") - F.col("_bg")) * F.col("_fg") / F.col("_bg")))
    ranked = top_n_per_group(scored, group_col, [F.col("score").desc(), F.col("term").asc()], n)
    return ranked.select(group_col, "term", "doc_count", F.col("bg_count").cast("bigint"), "score",
                         "rank")
