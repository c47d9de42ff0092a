"""Prepare the typed export: one language, cleaned text, first rows in export order.

    python -m playscope.jobs.prepare_reviews <reviews> <output> [language] [n]

<reviews> is the typed export as Parquet or the raw one as CSV.
Fails if <output> exists.
"""

from __future__ import annotations

import sys

from playscope.jobs._cli import check_args, report, session
from playscope.plans.prepare import PREPARE_LIMIT, prepare, write_prepared
from playscope.sources.exports import scan_reviews

USAGE = "python -m playscope.jobs.prepare_reviews <reviews> <output> [language] [n]"


def main(argv=None) -> int:
    args = check_args(argv, USAGE, (2, 3, 4))
    if args is None:
        return 2
    language = args[2] if len(args) > 2 else "english"
    n = int(args[3]) if len(args) > 3 else PREPARE_LIMIT
    spark = session("prepare_reviews")
    prepared = prepare(scan_reviews(spark, args[0]), language, n)
    write_prepared(prepared, args[1])
    report({"rows": prepared.count(), "language": language, "limit": n})
    return 0


if __name__ == "__main__":
    sys.exit(main())
