"""Reviewer profile and relevancy of every prepared review.

    python -m playscope.jobs.profile_relevancy <input> <output>

<output> receives one tab-separated line per record: app_name, review_id,
profile, relevancy, profile_relevancy. The job fails if <output> exists.
"""

from __future__ import annotations

import sys

from playscope.jobs._cli import check_args, report, session
from playscope.plans.lines import dropped_line_counts, relevancy_lines, relevancy_text
from playscope.sources.delimited import scan_lines

USAGE = "python -m playscope.jobs.profile_relevancy <input> <output>"


def main(argv=None) -> int:
    args = check_args(argv, USAGE, 2)
    if args is None:
        return 2
    spark = session("profile_relevancy")
    lines = scan_lines(spark, args[0])
    rel, dropped = relevancy_lines(lines)
    relevancy_text(rel).select("line").write.text(args[1])
    report({"written": spark.read.text(args[1]).count(),
            "dropped_missing_input": dropped.count(),
            "dropped_lines": dropped_line_counts(lines)})
    return 0


if __name__ == "__main__":
    sys.exit(main())
