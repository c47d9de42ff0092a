"""Each query against DuckDB SQL stating the same result, on sf0.01 and on the odd tables."""

import pytest

from playscope.plans import overview, prepare, profiles, publish, recommend, reports, scoring, trends
from tests.helpers import compare_with_sql

CASES = [
    (overview.dedupe_reviews, overview.DEDUPE_REVIEWS_SQL),
    (overview.validate_reviews, overview.VALIDATE_REVIEWS_SQL),
    (overview.game_language_counts, overview.GAME_LANGUAGE_COUNTS_SQL),
    (overview.top_games, overview.TOP_GAMES_SQL),
    (overview.top_languages, overview.TOP_LANGUAGES_SQL),
    (overview.game_summary, overview.GAME_SUMMARY_SQL),
    (overview.author_summary, overview.AUTHOR_SUMMARY_SQL),
    (overview.language_recommendation_rates, overview.LANGUAGE_RECOMMENDATION_RATES_SQL),
    (overview.cluster_coverage, overview.CLUSTER_COVERAGE_SQL),
    (overview.review_versions, overview.REVIEW_VERSIONS_SQL),
    (overview.load_counts, overview.LOAD_COUNTS_SQL),
    (overview.game_name_variants, overview.GAME_NAME_VARIANTS_SQL),
    (overview.approx_top_games, overview.APPROX_TOP_GAMES_SQL),
    (scoring.game_score_stats, scoring.GAME_SCORE_STATS_SQL),
    (scoring.attach_game_stats, scoring.ATTACH_GAME_STATS_SQL),
    (profiles.game_maxima, profiles.GAME_MAXIMA_SQL),
    (profiles.game_ranges, profiles.GAME_RANGES_SQL),
    (profiles.normalize_by_game_max, profiles.NORMALIZE_BY_GAME_MAX_SQL),
    (profiles.normalize_min_max_by_game, profiles.NORMALIZE_MIN_MAX_BY_GAME_SQL),
    (profiles.author_class, profiles.AUTHOR_CLASS_SQL),
    (profiles.reviewer_profiles, profiles.REVIEWER_PROFILES_SQL),
    (profiles.author_class_recommendation, profiles.AUTHOR_CLASS_RECOMMENDATION_SQL),
    (profiles.review_relevancy, profiles.REVIEW_RELEVANCY_SQL),
    (profiles.profile_avg_relevancy, profiles.PROFILE_AVG_RELEVANCY_SQL),
    (profiles.relevancy_by_game, profiles.RELEVANCY_BY_GAME_SQL),
    (profiles.most_relevant_reviews_per_game, profiles.MOST_RELEVANT_REVIEWS_PER_GAME_SQL),
    (publish.publish_reviews, publish.PUBLISH_REVIEWS_SQL),
    (reports.cluster_avg_score, reports.CLUSTER_AVG_SCORE_SQL),
    (reports.max_score_reviews, reports.MAX_SCORE_REVIEWS_SQL),
    (reports.top_reviews, reports.TOP_REVIEWS_SQL),
    (reports.score_lookup, reports.SCORE_LOOKUP_SQL),
    (reports.top_reviews_per_game, reports.TOP_REVIEWS_PER_GAME_SQL),
    (reports.cluster_game_mix, reports.CLUSTER_GAME_MIX_SQL),
    (trends.co_reviewed_games, trends.CO_REVIEWED_GAMES_SQL),
    (trends.game_monthly_trend, trends.GAME_MONTHLY_TREND_SQL),
    (recommend.recommend_games, recommend.RECOMMEND_GAMES_SQL),
    (prepare.prepare_reviews, prepare.PREPARE_REVIEWS_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_query_matches_sql(spark, data_root, folder, query, sql):
    data_dir = f"{data_root}/{folder}"
    compare_with_sql(query(spark, data_dir), data_dir, sql)
