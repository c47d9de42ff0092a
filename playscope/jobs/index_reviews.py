"""Index a published table for text search, replacing an earlier index.

    python -m playscope.jobs.index_reviews <published_table> <index>
"""

from __future__ import annotations

import sys

from playscope.jobs._cli import check_args, report, session
from playscope.plans.search import write_index

USAGE = "python -m playscope.jobs.index_reviews <published_table> <index>"


def main(argv=None) -> int:
    args = check_args(argv, USAGE, 2)
    if args is None:
        return 2
    spark = session("index_reviews")
    write_index(spark.read.parquet(args[0]), args[1])
    report(spark.read.parquet(f"{args[1]}/corpus").first().asDict())
    return 0


if __name__ == "__main__":
    sys.exit(main())
