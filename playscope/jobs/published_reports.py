"""Answer the five serving questions from a published table.

    python -m playscope.jobs.published_reports <published.parquet> <output> [app_id]

Writes (report, key, value) rows as Parquet to a new folder.
"""

from __future__ import annotations

import sys

from playscope.jobs._cli import check_args, report, session
from playscope.plans.reports import serving_reports

USAGE = "python -m playscope.jobs.published_reports <published> <output> [app_id]"


def main(argv=None) -> int:
    args = check_args(argv, USAGE, (2, 3))
    if args is None:
        return 2
    spark = session("published_reports")
    app_id = int(args[2]) if len(args) > 2 else None
    serving_reports(spark.read.parquet(args[0]), app_id).write.parquet(args[1])
    rows = spark.read.parquet(args[1]).groupBy("report").count().collect()
    report({r["report"]: r["count"] for r in rows})
    return 0


if __name__ == "__main__":
    sys.exit(main())
