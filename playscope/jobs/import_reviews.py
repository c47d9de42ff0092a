"""Import raw comma-separated review exports as typed records; keep broken ones aside.

    python -m playscope.jobs.import_reviews <export> <output> <broken_output>

<export> is a folder of text files or a Parquet table of their lines. Fails if
an output exists.
"""

from __future__ import annotations

import sys

from playscope.jobs._cli import check_args, report, session
from playscope.plans.imports import import_reviews, scan_export_lines

USAGE = "python -m playscope.jobs.import_reviews <export> <output> <broken_output>"


def main(argv=None) -> int:
    args = check_args(argv, USAGE, 3)
    if args is None:
        return 2
    spark = session("import_reviews")
    report(import_reviews(spark, scan_export_lines(spark, args[0]), args[1], args[2]))
    return 0


if __name__ == "__main__":
    sys.exit(main())
