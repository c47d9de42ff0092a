"""Split the typed export into valid records and quarantined ones with a reason.

    python -m playscope.jobs.validate_reviews <reviews.parquet> <valid_out> <quarantine_out>

Both outputs must not exist yet.
"""

from __future__ import annotations

import sys

from playscope.jobs._cli import check_args, report, session
from playscope.plans.overview import write_validated

USAGE = "python -m playscope.jobs.validate_reviews <reviews> <valid_out> <quarantine_out>"


def main(argv=None) -> int:
    args = check_args(argv, USAGE, 3)
    if args is None:
        return 2
    spark = session("validate_reviews")
    report(write_validated(spark.read.parquet(args[0]), args[1], args[2]))
    return 0


if __name__ == "__main__":
    sys.exit(main())
