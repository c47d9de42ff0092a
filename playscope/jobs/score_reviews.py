"""Score prepared export lines and attach each game's mean, max and count.

    python -m playscope.jobs.score_reviews <input> <output>

<input> is a folder of prepared tab-separated files (or a Parquet lines
table); <output> receives headerless tab-separated lines: review_id,
review_text, app_id, review_score, app_avg_score, app_max_score,
total_reviews, scores with three decimals. The job fails if <output> exists.
"""

from __future__ import annotations

import sys

from playscope.jobs._cli import check_args, report, session
from playscope.plans.lines import dropped_line_counts, scored_lines, scored_text
from playscope.sources.delimited import scan_lines

USAGE = "python -m playscope.jobs.score_reviews <input> <output>"


def main(argv=None) -> int:
    args = check_args(argv, USAGE, 2)
    if args is None:
        return 2
    spark = session("score_reviews")
    lines = scan_lines(spark, args[0])
    scored, dropped = scored_lines(lines)
    scored_text(scored).write.text(args[1])
    report({"written": spark.read.text(args[1]).count(),
            "dropped_missing_input": dropped.count(),
            "dropped_lines": dropped_line_counts(lines)})
    return 0


if __name__ == "__main__":
    sys.exit(main())
