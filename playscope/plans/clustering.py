"""Tokens, mean word-vector embeddings and bisecting k-means clustering of reviews.

Only English, recommended reviews are embedded and clustered. Review text is
tokenized on the JVM, looked up in the word-vector table by a join, and
averaged per review by one aggregate; MLlib fits the clusters.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.ml.clustering import BisectingKMeans
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playscope.functions.text import blank_separators, embedding_tokens
from playscope.operators.clustering import label_centres, nearest_centre, silhouettes
from playscope.operators.embedding import mean_embeddings, vector_dimension
from playscope.operators.expand import expand_counts
from playscope.operators.joins import join_group_table
from playscope.operators.ranking import first_rows
from playscope.operators.records import latest_records, review_labels
from playscope.session import scratch_path
from playscope.sources import tables
from playscope.sources.exports import scan_reviews
from playscope.sources.sinks import write_csv
from playscope.sources.vectors import scan_word_vectors

N_CLUSTERS = 2
SEED = 1
#: Bisections stop when their centres stand still; this many rounds let them get there.
MAX_ITERATIONS = 100


def is_clusterable(language: str = "english"):
    return ((F.col("language") == language) & F.col("recommended")
            & F.col("review_id").isNotNull())


def with_dim(vectors: DataFrame) -> DataFrame:
    """Word vectors as stored plus ``dim``, after checking they share one length."""
    dim = vector_dimension(vectors)
    return vectors.select("word", "vector", F.lit(dim).cast("int").alias("dim"))


def tokenized(reviews: DataFrame) -> DataFrame:
    """(source_row, review_id, tokens) per distinct source_row."""
    rows = reviews.select("source_row", "review_id", "review").dropDuplicates(["source_row"])
    return rows.select("source_row", "review_id", embedding_tokens("review").alias("tokens"))


def clusterable_rows(reviews: DataFrame) -> DataFrame:
    """English, recommended rows with a review_id and the tokens of their text
    (commas and tabs read as spaces). Exact copies stay; ``embed`` folds them
    into one row with their number as ``copies``."""
    return reviews.where(is_clusterable()).select(
        "source_row", "review_id", embedding_tokens(blank_separators("review")).alias("tokens"))


def embed(rows: DataFrame, vectors: DataFrame, copies: bool = True) -> DataFrame:
    """Replace ``tokens`` by n_tokens, n_known and the mean vector ``features``,
    one row per distinct row (with ``copies``, the number of its copies).

    The other columns of ``rows`` depend on the row and ride along as
    grouping keys; see operators.embedding.mean_embeddings.
    """
    dim = vector_dimension(vectors)
    keys = [c for c in rows.columns if c != "tokens"]
    return mean_embeddings(rows, keys, "tokens", vectors, dim,
                           copies_as="copies" if copies else None)


def embedded_reviews(reviews: DataFrame, vectors: DataFrame) -> DataFrame:
    rows = clusterable_rows(reviews)
    return embed(rows, vectors).select("source_row", "review_id", "n_tokens", "n_known", "features")


def vocabulary(reviews: DataFrame, vectors: DataFrame) -> DataFrame:
    """Per distinct token of the clusterable reviews: occurrences, reviews, known.

    Copies are collapsed on the text first (one shuffle of the text), which
    is cheaper than collapsing the much longer token rows afterwards.
    """
    distinct = (reviews.where(is_clusterable()).select("source_row", "review")
                .dropDuplicates(["source_row"]))
    occurrences = (distinct
                   .select("source_row",
                           F.explode(embedding_tokens(blank_separators("review"))).alias("token"))
                   .groupBy("source_row", "token").agg(F.count(F.lit(1)).alias("_n")))
    counts = occurrences.groupBy("token").agg(F.sum("_n").alias("occurrences"),
                                              F.count(F.lit(1)).alias("reviews"))
    words = vectors.select(F.col("word").alias("token"), F.lit(True).alias("_known"))
    return (join_group_table(counts, words, "token", how="left")
            .select("token", "occurrences", "reviews",
                    F.coalesce(F.col("_known"), F.lit(False)).alias("known")))


def review_points(reviews: DataFrame, vectors: DataFrame) -> DataFrame:
    """One embedded point per review, from its latest clusterable row."""
    rows = reviews.where(is_clusterable()).select(
        "source_row", "review_id", "timestamp_updated", "review")
    latest = latest_records(rows, columns=["review"])
    latest = latest.withColumn("tokens", embedding_tokens(blank_separators("review"))).drop("review")
    return embed(latest, vectors, copies=False)


def labelled_points(reviews: DataFrame, assignments: DataFrame, vectors: DataFrame,
                    keep_unlabelled: bool = False) -> DataFrame:
    """One embedded point per review with its smallest label as ``label``."""
    points = review_points(reviews, vectors)
    labels = review_labels(assignments).withColumnRenamed("cluster_id", "label")
    return points.join(labels, "review_id", "left" if keep_unlabelled else "inner")


def silhouette_table(points: DataFrame, dim: int, weight_col: str | None = None) -> DataFrame:
    """Per cluster (and overall, cluster_id null): n and mean silhouette.
    With ``weight_col`` each row counts as that many points."""
    scored = silhouettes(points, "label", "features", dim, weight_col)
    w = F.col(weight_col) if weight_col else F.lit(1)
    return (scored.rollup("label")
            .agg(F.sum(w).cast("bigint").alias("n"),
                 (F.sum(F.col("silhouette") * w) / F.sum(w)).alias("silhouette"))
            .select(F.col("label").cast("int").alias("cluster_id"), "n", "silhouette"))


def nearest_label_centres(points: DataFrame, dim: int) -> DataFrame:
    """Reassign every point to the nearest centre of the labelled points."""
    centres = [(cid, vec) for cid, vec, _ in label_centres(points, "label", "features", dim)]
    best = nearest_centre("features", centres)
    return points.select("review_id", F.col("label").cast("int").alias("old_cluster_id"),
                         best["cluster_id"].alias("cluster_id"), best["distance"].alias("distance"))


def fit_clusters(points: DataFrame, k: int = N_CLUSTERS, seed: int = SEED,
                 weight_col: str | None = "copies"):
    """Fit bisecting k-means (Euclidean) on ``features``; returns the model."""
    data = points.select(array_to_vector("features").alias("_vec"),
                         *([weight_col] if weight_col else []))
    data = data.withColumn(weight_col, F.col(weight_col).cast("double")) if weight_col else data
    data = data.persist(StorageLevel.MEMORY_AND_DISK)
    algo = BisectingKMeans(k=k, seed=seed, maxIter=MAX_ITERATIONS, featuresCol="_vec", predictionCol="_cluster")
    if weight_col:
        algo = algo.setWeightCol(weight_col)
    try:
        return algo.fit(data)
    finally:
        data.unpersist()


def assign(model, points: DataFrame) -> DataFrame:
    """Add ``cluster_id`` from a fitted model."""
    out = model.transform(points.withColumn("_vec", array_to_vector("features")))
    return out.withColumn("cluster_id", F.col("_cluster").cast("int")).drop("_vec", "_cluster")


def centre_table(model, points: DataFrame) -> DataFrame:
    """(cluster_id, center, size): size counts the points nearest to each centre."""
    centres = [(i, [float(x) for x in c]) for i, c in enumerate(model.clusterCenters())]
    best = nearest_centre("features", centres)
    sizes = (points.select(best["cluster_id"].alias("cluster_id"), F.col("copies"))
             .groupBy("cluster_id").agg(F.sum("copies").cast("bigint").alias("size")))
    spark = points.sparkSession
    centre_df = spark.createDataFrame(centres, "cluster_id int, center array<double>")
    return centre_df.join(sizes, "cluster_id", "left").select(
        "cluster_id", "center", F.coalesce(F.col("size"), F.lit(0).cast("bigint")).alias("size"))


def record_clusters(reviews: DataFrame, clustered: DataFrame) -> DataFrame:
    """Every exported row paired with each clustered row of its review_id.

    A row whose review_id has no clustered row appears once with a null
    cluster_id. Pairs are produced from counts (rows per review_id times
    clustered rows per label), so repeated ids are never joined row by row.
    """
    row_counts = reviews.groupBy("review_id").agg(F.count(F.lit(1)).alias("_rows"))
    label_counts = (clustered.groupBy("review_id", "cluster_id")
                    .agg(F.sum("copies").alias("_clustered")))
    paired = (row_counts.join(label_counts, "review_id", "left")
              .select("review_id", "cluster_id",
                      (F.col("_rows") * F.coalesce(F.col("_clustered"), F.lit(1))).alias("_n")))
    return expand_counts(paired, "_n")


# --- queries over a data folder ---------------------------------------------------

def load_word_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    return with_dim(tables.word_vectors(spark, data_dir))


def tokenize_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    return tokenized(tables.game_reviews(spark, data_dir))


def embed_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    return embedded_reviews(tables.game_reviews(spark, data_dir), tables.word_vectors(spark, data_dir))


def token_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    return vocabulary(tables.game_reviews(spark, data_dir), tables.word_vectors(spark, data_dir))


def cluster_silhouette(spark: SparkSession, data_dir: str) -> DataFrame:
    vectors = tables.word_vectors(spark, data_dir)
    points = labelled_points(tables.game_reviews(spark, data_dir),
                             tables.cluster_assignments(spark, data_dir), vectors)
    return silhouette_table(points, vector_dimension(vectors))


def assign_nearest_centers(spark: SparkSession, data_dir: str) -> DataFrame:
    vectors = tables.word_vectors(spark, data_dir)
    points = labelled_points(tables.game_reviews(spark, data_dir),
                             tables.cluster_assignments(spark, data_dir), vectors,
                             keep_unlabelled=True)
    return nearest_label_centres(points, vector_dimension(vectors))


def written_points(reviews: DataFrame, vectors: DataFrame) -> DataFrame:
    """The embedded clusterable rows, written once to the shared scratch folder: fits and labels read them often."""
    path = scratch_path(reviews.sparkSession, "points")
    embed(clusterable_rows(reviews), vectors).write.parquet(path)
    return reviews.sparkSession.read.parquet(path)


def _clustered_points(spark, data_dir):
    reviews = tables.game_reviews(spark, data_dir)
    return reviews, written_points(reviews, tables.word_vectors(spark, data_dir))


def cluster_centers(spark: SparkSession, data_dir: str) -> DataFrame:
    _, points = _clustered_points(spark, data_dir)
    return centre_table(fit_clusters(points), points)


def cluster_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    reviews, points = _clustered_points(spark, data_dir)
    clustered = assign(fit_clusters(points), points)
    return record_clusters(reviews.select("review_id"), clustered)


def run_cluster_reviews(spark: SparkSession, reviews_path: str, vectors_path: str,
                        out_path: str, limit: int | None = None, history: str | None = None) -> dict:
    """Cluster the export and write (review_id, cluster_id) as CSV with a header.

    With ``limit`` only the first ``limit`` exported rows by source_row are
    used (before the language filter) and the output goes to
    ``<out_path>_sample``. Returns the output path, the number of clustered
    rows and the mean silhouette of the clustered rows, and adds them to the
    table of earlier runs at ``history``.
    """
    reviews = scan_reviews(spark, reviews_path)
    if limit:
        reviews = first_rows(reviews, "source_row", limit)
        out_path = out_path.rstrip("/") + "_sample"
    vectors = scan_word_vectors(spark, vectors_path)
    clustered = fitted_clusters(written_points(reviews, vectors))
    write_csv(record_clusters(reviews.select("review_id"), clustered), out_path)
    quality = run_quality(clustered, vector_dimension(vectors))
    if history:
        record_run(quality, history, out_path)
    overall = quality.where(F.col("cluster_id").isNull()).first()
    return {"output": out_path, "clustered_rows": overall["n"], "silhouette": overall["silhouette"]}


def fitted_clusters(points: DataFrame) -> DataFrame:
    """``points`` with the labels of a fresh fit; without points there is nothing to fit."""
    if points.isEmpty():
        return points.withColumn("cluster_id", F.lit(None).cast("int"))
    return assign(fit_clusters(points), points)


def run_quality(clustered: DataFrame, dim: int) -> DataFrame:
    """``cluster_id, n, center, silhouette`` of a run's clusters, and a row with null ``cluster_id`` for all rows.

    ``copies`` says how many rows a point stands for. Silhouettes are null when
    there is only one cluster.
    """
    if clustered.isEmpty():
        return clustered.sparkSession.createDataFrame([(None, 0, None, None)], "cluster_id int, n long, center array<double>, silhouette double")
    labelled = clustered.withColumnRenamed("cluster_id", "label")
    table = silhouette_table(labelled, dim, weight_col="copies")
    means = F.array(*[F.sum(F.col("features")[i] * F.col("copies")) / F.sum("copies") for i in range(dim)])
    centers = labelled.groupBy(F.col("label").cast("int").alias("cluster_id")).agg(means.alias("center"))
    return (table.join(centers, "cluster_id", "left")
            .select("cluster_id", "n", "center", "silhouette"))


def record_run(quality: DataFrame, history: str, output: str) -> None:
    """Add a run's overall silhouette and number of rows to the table of runs at ``history``."""
    (quality.where(F.col("cluster_id").isNull())
     .select(F.current_timestamp().alias("finished_at"), F.lit(output).alias("output"), "n", "silhouette")
     .coalesce(1).write.mode("append").parquet(history))


def cluster_reviews_silhouette(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quality of a fresh clustering of all clusterable rows."""
    vectors = tables.word_vectors(spark, data_dir)
    clustered = fitted_clusters(written_points(tables.game_reviews(spark, data_dir), vectors))
    return run_quality(clustered, vector_dimension(vectors))


def fixed_centres(reviews: DataFrame, assignments: DataFrame, vectors: DataFrame):
    """[(cluster_id, mean features)] of the labelled points: the centres of the
    earlier clustering, computed once and applied to new records."""
    points = labelled_points(reviews, assignments, vectors)
    dim = vector_dimension(vectors)
    return [(cid, vec) for cid, vec, _ in label_centres(points, "label", "features", dim)]
