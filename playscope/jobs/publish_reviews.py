"""Publish scored English reviews with their cluster labels as the serving table.

    python -m playscope.jobs.publish_reviews <reviews> <assignments> <output> [limit]

<reviews> is Parquet or a CSV export, <assignments> Parquet or the cluster job's CSV. A limit of 0 publishes all.
"""

from __future__ import annotations

import sys

from playscope.jobs._cli import check_args, report, session
from playscope.plans.publish import PUBLISH_LIMIT, run_publish

USAGE = "python -m playscope.jobs.publish_reviews <reviews> <assignments> <output> [limit]"


def main(argv=None) -> int:
    args = check_args(argv, USAGE, (3, 4))
    if args is None:
        return 2
    limit = int(args[3]) or None if len(args) > 3 else PUBLISH_LIMIT
    spark = session("publish_reviews")
    report(run_publish(spark, args[0], args[1], args[2], limit))
    return 0


if __name__ == "__main__":
    sys.exit(main())
