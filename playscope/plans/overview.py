"""Volume, quality and summary queries over the review export."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playscope.operators.records import current_reviews, review_labels
from playscope.operators.ranking import top_n
from playscope.sources import tables


def _int(c):
    return F.col(c).cast("int") if isinstance(c, str) else c.cast("int")


# --- current records -------------------------------------------------------

def dedupe(reviews: DataFrame) -> DataFrame:
    """One current record per review with n_records, its number of rows."""
    return current_reviews(reviews, count_as="n_records")


def dedupe_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every column of each review's current record, plus n_records."""
    return dedupe(tables.game_reviews(spark, data_dir))


# --- validation ------------------------------------------------------------

def validation_status(reviews: DataFrame) -> DataFrame:
    """(source_row, review_id, app_id, status) per distinct source_row.

    status: 'null_review_id', else 'missing_playtime' (no playtime_forever
    to score with), else 'valid'.
    """
    status = (F.when(F.col("review_id").isNull(), "null_review_id")
              .when(F.col("author.playtime_forever").isNull(), "missing_playtime")
              .otherwise("valid"))
    rows = reviews.select("source_row", "review_id", "app_id", status.alias("status"))
    return rows.dropDuplicates(["source_row"])


def validate_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    return validation_status(tables.game_reviews(spark, data_dir))


def write_validated(reviews: DataFrame, valid_path: str, quarantine_path: str) -> dict[str, int]:
    """Write valid records (typed, copies collapsed) and quarantined ones with
    their reason, to new folders; return row counts per status and the copies
    removed."""
    status = (F.when(F.col("review_id").isNull(), "null_review_id")
              .when(F.col("author.playtime_forever").isNull(), "missing_playtime")
              .otherwise("valid"))
    distinct = reviews.dropDuplicates(["source_row"]).withColumn("status", status)
    distinct.where(F.col("status") == "valid").drop("status") \
        .write.parquet(valid_path)
    distinct.where(F.col("status") != "valid") \
        .withColumnRenamed("status", "reason") \
        .write.parquet(quarantine_path)
    spark = reviews.sparkSession
    valid = spark.read.parquet(valid_path).count()
    quarantined = spark.read.parquet(quarantine_path).groupBy("reason").count().collect()
    counts = {"valid": valid, **{r["reason"]: r["count"] for r in quarantined}}
    counts["copies_removed"] = reviews.count() - sum(v for k, v in counts.items())
    return counts


# --- versions and counts -----------------------------------------------------

def versions(reviews: DataFrame) -> DataFrame:
    """Reviews exported under two or more source rows and how their versions differ."""
    text_hash = F.xxhash64("review")
    grouped = (reviews.where(F.col("review_id").isNotNull())
               .groupBy("review_id")
               .agg(F.count_distinct("source_row").alias("n_rows"),
                    F.count_distinct("timestamp_updated").alias("n_versions"),
                    F.min("timestamp_updated").alias("first_updated"),
                    F.max("timestamp_updated").alias("last_updated"),
                    F.min(_int("recommended")).alias("_rec_lo"),
                    F.max(_int("recommended")).alias("_rec_hi"),
                    F.min(F.when(F.col("review").isNotNull(), text_hash)).alias("_h_lo"),
                    F.max(F.when(F.col("review").isNotNull(), text_hash)).alias("_h_hi"),
                    F.count("review").alias("_texts"),
                    F.count(F.lit(1)).alias("_rows")))
    text_changed = ((F.col("_h_lo") != F.col("_h_hi"))
                    | ((F.col("_texts") > 0) & (F.col("_texts") < F.col("_rows"))))
    return (grouped.where(F.col("n_rows") >= 2)
            .select("review_id", "n_rows", "n_versions", "first_updated", "last_updated",
                    (F.col("_rec_lo") != F.col("_rec_hi")).alias("recommended_changed"),
                    F.coalesce(text_changed, F.lit(False)).alias("text_changed")))


def review_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    return versions(tables.game_reviews(spark, data_dir))


def stage_counts(reviews: DataFrame) -> DataFrame:
    """One row with the export's size at each filtering stage of the jobs.

    Two combinable aggregates (by source_row, then by review_id) feed two
    global sums; no distinct-expansion of the rows is needed.
    """
    by_row = (reviews.groupBy("source_row")
              .agg(F.count(F.lit(1)).alias("copies"),
                   F.max(_int(F.col("review_id").isNull())).alias("null_id"),
                   F.max(_int(F.col("author.playtime_forever").isNull())).alias("no_play"))
              .agg(F.sum("copies").alias("rows"),
                   F.count(F.lit(1)).alias("distinct_rows"),
                   F.sum("null_id").alias("null_review_id"),
                   F.sum("no_play").alias("missing_playtime"))
              .first())
    english = F.col("language") == "english"
    by_review = (reviews.where(F.col("review_id").isNotNull())
                 .groupBy("review_id")
                 .agg(F.max(_int(english)).alias("en"),
                      F.max(_int(english & F.col("recommended"))).alias("en_rec"))
                 .agg(F.count(F.lit(1)).alias("reviews"),
                      F.sum("en").alias("english"),
                      F.sum("en_rec").alias("english_recommended"))
                 .first())
    row = [by_row["rows"] or 0, by_row["distinct_rows"] or 0, by_row["null_review_id"] or 0,
           by_review["reviews"] or 0, by_review["english"] or 0,
           by_review["english_recommended"] or 0, by_row["missing_playtime"] or 0]
    schema = ("rows bigint, distinct_rows bigint, null_review_id bigint, reviews bigint, "
              "english bigint, english_recommended bigint, missing_playtime bigint")
    return reviews.sparkSession.createDataFrame([tuple(int(v) for v in row)], schema)


def load_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return stage_counts(tables.game_reviews(spark, data_dir))


def name_variants(reviews: DataFrame) -> DataFrame:
    """(app_id, app_name) pairs where titles and ids do not map one to one."""
    pairs = reviews.groupBy("app_id", "app_name").agg(F.count(F.lit(1)).alias("n_rows"))
    names_per_app = pairs.groupBy("app_id").agg(F.count(F.lit(1)).alias("_names"))
    apps_per_name = (pairs.where(F.col("app_name").isNotNull())
                     .groupBy("app_name").agg(F.count(F.lit(1)).alias("_apps")))
    out = (pairs.join(names_per_app, "app_id")
           .join(apps_per_name, "app_name", "left")
           .withColumn("several_names", F.col("_names") >= 2)
           .withColumn("shared_name", F.coalesce(F.col("_apps") >= 2, F.lit(False))))
    return (out.where(F.col("several_names") | F.col("shared_name"))
            .select("app_id", "app_name", "n_rows", "several_names", "shared_name"))


def game_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    return name_variants(tables.game_reviews(spark, data_dir))


# --- per game, language and author -----------------------------------------

def _current(spark, data_dir, columns):
    return current_reviews(tables.game_reviews(spark, data_dir), columns=columns)


def game_language_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    cur = _current(spark, data_dir, ["app_id", "language"])
    return cur.groupBy("app_id", "language").agg(F.count(F.lit(1)).alias("n"))


def ranked_counts(df: DataFrame, key: str, n: int) -> DataFrame:
    counts = df.groupBy(key).agg(F.count(F.lit(1)).alias("n"))
    return top_n(counts, [F.col("n").desc(), F.col(key).asc()], n).select(
        key, "n", F.col("rank").cast("int").alias("rank"))


def top_games(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The n games with most current reviews, ties to the smaller app_id."""
    return ranked_counts(_current(spark, data_dir, ["app_id"]), "app_id", n)


def top_languages(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The n languages with most current reviews, ties by language."""
    return ranked_counts(_current(spark, data_dir, ["language"]), "language", n)


def summarize_games(current: DataFrame) -> DataFrame:
    return current.groupBy("app_id").agg(
        F.count(F.lit(1)).alias("n_reviews"),
        F.sum(F.col("recommended").cast("bigint")).alias("n_recommended"),
        (F.sum(F.col("recommended").cast("bigint")) / F.count(F.lit(1))).alias("recommended_share"),
        F.count_distinct("author.steamid").alias("n_authors"),
        F.avg("author.playtime_at_review").alias("avg_playtime_at_review"),
        F.min("timestamp_created").alias("first_created"),
        F.max("timestamp_updated").alias("last_updated"))


def game_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    cur = _current(spark, data_dir, ["app_id", "recommended", "author.steamid",
                                     "author.playtime_at_review", "timestamp_created"])
    return summarize_games(cur)


def summarize_authors(current: DataFrame) -> DataFrame:
    return (current.groupBy(F.col("author.steamid").alias("steamid")).agg(
        F.count(F.lit(1)).alias("n_reviews"),
        F.count_distinct("app_id").alias("n_games"),
        F.sum(F.col("recommended").cast("bigint")).alias("n_recommended"),
        F.min("timestamp_created").alias("first_created"),
        F.max("timestamp_updated").alias("last_updated")))


def author_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    cur = _current(spark, data_dir, ["app_id", "recommended", "author.steamid", "timestamp_created"])
    return summarize_authors(cur)


def recommendation_rates(df: DataFrame, key: str) -> DataFrame:
    n_rec = F.sum(F.col("recommended").cast("bigint"))
    return df.groupBy(key).agg(F.count(F.lit(1)).alias("n"), n_rec.alias("n_recommended"),
                               (n_rec / F.count(F.lit(1))).alias("recommended_share"))


def language_recommendation_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    return recommendation_rates(_current(spark, data_dir, ["language", "recommended"]), "language")


def coverage(current: DataFrame, assignments: DataFrame) -> DataFrame:
    """Per game: current reviews, those eligible for clustering, those labelled."""
    labelled = review_labels(assignments).select("review_id", F.lit(1).alias("_lab"))
    eligible = (F.col("language") == "english") & F.col("recommended")
    return (current.join(labelled, "review_id", "left")
            .groupBy("app_id")
            .agg(F.count(F.lit(1)).alias("n_reviews"),
                 F.count(F.when(eligible, F.lit(1))).alias("n_eligible"),
                 F.count("_lab").alias("n_labelled")))


def cluster_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    cur = _current(spark, data_dir, ["app_id", "language", "recommended"])
    return coverage(cur, tables.cluster_assignments(spark, data_dir))


# --- estimates ----------------------------------------------------------------

def approx_top_games(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The n games with most exported rows (copies included).

    A keyed count is already a combinable aggregate whose state is one
    counter per game, so the estimate is computed exactly: every error bound
    holds with zero error and no sketch is needed.
    """
    return ranked_counts(tables.game_reviews(spark, data_dir).select("app_id"), "app_id", n)


def approx_distinct_authors_per_game(spark: SparkSession, data_dir: str,
                                     relative_sd: float = 0.01) -> DataFrame:
    """Distinct reviewers per game by HyperLogLog++ sketches merged map-side."""
    reviews = tables.game_reviews(spark, data_dir)
    return reviews.groupBy("app_id").agg(
        F.approx_count_distinct("author.steamid", rsd=relative_sd).cast("bigint").alias("n_authors"))


# --- the same results in DuckDB SQL (tables as views named after them) -----------

CURRENT_REVIEWS_CTE = """
WITH cur AS (
  SELECT * FROM game_reviews WHERE review_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY review_id
                             ORDER BY timestamp_updated DESC, source_row DESC) = 1)
"""

DEDUPE_REVIEWS_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, count(*) OVER (PARTITION BY review_id) AS n_records,
         row_number() OVER (PARTITION BY review_id
                            ORDER BY timestamp_updated DESC, source_row DESC) AS rn
  FROM game_reviews WHERE review_id IS NOT NULL)
WHERE rn = 1
"""

VALIDATE_REVIEWS_SQL = """
SELECT DISTINCT source_row, review_id, app_id,
  CASE WHEN review_id IS NULL THEN 'null_review_id'
       WHEN author.playtime_forever IS NULL THEN 'missing_playtime'
       ELSE 'valid' END AS status
FROM game_reviews
"""

GAME_LANGUAGE_COUNTS_SQL = CURRENT_REVIEWS_CTE + """
SELECT app_id, language, count(*) AS n FROM cur GROUP BY app_id, language
"""

TOP_GAMES_SQL = CURRENT_REVIEWS_CTE + """
SELECT app_id, count(*) AS n,
       CAST(row_number() OVER (ORDER BY count(*) DESC, app_id) AS INTEGER) AS rank
FROM cur GROUP BY app_id ORDER BY n DESC, app_id LIMIT 10
"""

TOP_LANGUAGES_SQL = CURRENT_REVIEWS_CTE + """
SELECT language, count(*) AS n,
       CAST(row_number() OVER (ORDER BY count(*) DESC, language) AS INTEGER) AS rank
FROM cur GROUP BY language ORDER BY n DESC, language LIMIT 10
"""

GAME_SUMMARY_SQL = CURRENT_REVIEWS_CTE + """
SELECT app_id, count(*) AS n_reviews,
       sum(CAST(recommended AS BIGINT)) AS n_recommended,
       sum(CAST(recommended AS BIGINT)) / count(*) AS recommended_share,
       count(DISTINCT author.steamid) AS n_authors,
       avg(author.playtime_at_review) AS avg_playtime_at_review,
       min(timestamp_created) AS first_created, max(timestamp_updated) AS last_updated
FROM cur GROUP BY app_id
"""

AUTHOR_SUMMARY_SQL = CURRENT_REVIEWS_CTE + """
SELECT author.steamid AS steamid, count(*) AS n_reviews, count(DISTINCT app_id) AS n_games,
       sum(CAST(recommended AS BIGINT)) AS n_recommended,
       min(timestamp_created) AS first_created, max(timestamp_updated) AS last_updated
FROM cur GROUP BY author.steamid
"""

LANGUAGE_RECOMMENDATION_RATES_SQL = CURRENT_REVIEWS_CTE + """
SELECT language, count(*) AS n, sum(CAST(recommended AS BIGINT)) AS n_recommended,
       sum(CAST(recommended AS BIGINT)) / count(*) AS recommended_share
FROM cur GROUP BY language
"""

CLUSTER_COVERAGE_SQL = CURRENT_REVIEWS_CTE + """
, lab AS (SELECT DISTINCT review_id FROM cluster_assignments
          WHERE review_id IS NOT NULL AND cluster_id IS NOT NULL)
SELECT c.app_id, count(*) AS n_reviews,
       count(*) FILTER (WHERE c.language = 'english' AND c.recommended) AS n_eligible,
       count(l.review_id) AS n_labelled
FROM cur c LEFT JOIN lab l ON l.review_id = c.review_id GROUP BY c.app_id
"""

REVIEW_VERSIONS_SQL = """
SELECT review_id, count(DISTINCT source_row) AS n_rows,
       count(DISTINCT timestamp_updated) AS n_versions,
       min(timestamp_updated) AS first_updated, max(timestamp_updated) AS last_updated,
       count(DISTINCT recommended) > 1 AS recommended_changed,
       (count(DISTINCT review) + max(CASE WHEN review IS NULL THEN 1 ELSE 0 END)) > 1
         AS text_changed
FROM game_reviews WHERE review_id IS NOT NULL
GROUP BY review_id HAVING count(DISTINCT source_row) >= 2
"""

LOAD_COUNTS_SQL = """
SELECT count(*) AS rows,
       count(DISTINCT source_row) AS distinct_rows,
       count(DISTINCT source_row) FILTER (WHERE review_id IS NULL) AS null_review_id,
       count(DISTINCT review_id) AS reviews,
       count(DISTINCT review_id) FILTER (WHERE language = 'english') AS english,
       count(DISTINCT review_id) FILTER (WHERE language = 'english' AND recommended)
         AS english_recommended,
       count(DISTINCT source_row) FILTER (WHERE author.playtime_forever IS NULL)
         AS missing_playtime
FROM game_reviews
"""

GAME_NAME_VARIANTS_SQL = """
WITH pairs AS (SELECT app_id, app_name, count(*) AS n_rows FROM game_reviews
               GROUP BY app_id, app_name),
     per_app AS (SELECT app_id, count(*) AS k FROM pairs GROUP BY app_id),
     per_name AS (SELECT app_name, count(*) AS k FROM pairs WHERE app_name IS NOT NULL
                  GROUP BY app_name)
SELECT p.app_id, p.app_name, p.n_rows, a.k >= 2 AS several_names,
       coalesce(n.k >= 2, false) AS shared_name
FROM pairs p JOIN per_app a USING (app_id) LEFT JOIN per_name n USING (app_name)
WHERE a.k >= 2 OR coalesce(n.k >= 2, false)
"""

APPROX_TOP_GAMES_SQL = """
SELECT app_id, count(*) AS n,
       CAST(row_number() OVER (ORDER BY count(*) DESC, app_id) AS INTEGER) AS rank
FROM game_reviews GROUP BY app_id ORDER BY n DESC, app_id LIMIT 10
"""
