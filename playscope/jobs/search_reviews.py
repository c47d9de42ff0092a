"""Print the ten published reviews that match some words best, one JSON line each.

    python -m playscope.jobs.search_reviews <published_table> <index> <words>

<index> is the output of index_reviews for the same table.
"""

from __future__ import annotations

import sys

from playscope.jobs._cli import check_args, report, session
from playscope.plans.search import search

USAGE = "python -m playscope.jobs.search_reviews <published_table> <index> <words>"


def main(argv=None) -> int:
    args = check_args(argv, USAGE, 3)
    if args is None:
        return 2
    spark = session("search_reviews")
    for row in search(spark.read.parquet(args[0]), args[1], args[2]).orderBy("rank").collect():
        report(row.asDict())
    return 0


if __name__ == "__main__":
    sys.exit(main())
