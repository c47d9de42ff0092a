"""Small typed review tables built by the tests (all values made up)."""

from playscope.schemas import REVIEW_SCHEMA

_DEFAULTS = dict(
    source_row=None, app_id=10, app_name="Alpha", review_id=None, language="english",
    review="fun game", timestamp_created=1000, timestamp_updated=1000, recommended=True,
    votes_helpful=0, votes_funny=0, weighted_vote_score=0.0, comment_count=0,
    steam_purchase=True, received_for_free=False, written_during_early_access=False,
)
_AUTHOR = dict(steamid=1, num_games_owned=1, num_reviews=1, playtime_forever=0.0,
               playtime_last_two_weeks=0.0, playtime_at_review=0.0, last_played=0)


def review(**kw):
    author = dict(_AUTHOR)
    author.update(kw.pop("author", {}))
    row = dict(_DEFAULTS)
    row.update(kw)
    if row["source_row"] is None:
        row["source_row"] = row["review_id"] if row["review_id"] is not None else 0
    names = [f.name for f in REVIEW_SCHEMA.fields if f.name != "author"]
    return tuple(row[n] for n in names) + (tuple(author[f.name] for f in
                                                 REVIEW_SCHEMA["author"].dataType.fields),)


def reviews_df(spark, rows):
    return spark.createDataFrame(rows, REVIEW_SCHEMA)
