"""Type prepared export lines and write them as a Parquet table.

    python -m playscope.jobs.parse_review_lines <input> <output>

Fails if <output> exists.
"""

from __future__ import annotations

import sys

from playscope.jobs._cli import check_args, report, session
from playscope.plans.lines import dropped_line_counts, parse_lines
from playscope.sources.delimited import scan_lines

USAGE = "python -m playscope.jobs.parse_review_lines <input> <output>"


def main(argv=None) -> int:
    args = check_args(argv, USAGE, 2)
    if args is None:
        return 2
    spark = session("parse_review_lines")
    lines = scan_lines(spark, args[0])
    parse_lines(lines).write.parquet(args[1])
    report({"records": spark.read.parquet(args[1]).count(), "dropped": dropped_line_counts(lines)})
    return 0


if __name__ == "__main__":
    sys.exit(main())
