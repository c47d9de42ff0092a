"""Publish the lines of the scoring job with their cluster labels as the serving table.

    python -m playscope.jobs.publish_scores <scored> <assignments> <output> [limit]

<assignments> is Parquet or the cluster job's CSV. A limit of 0 publishes all.
"""

from __future__ import annotations

import sys

from playscope.jobs._cli import check_args, report, session
from playscope.plans.publish import PUBLISH_LIMIT, run_publish_scored

USAGE = "python -m playscope.jobs.publish_scores <scored> <assignments> <output> [limit]"


def main(argv=None) -> int:
    args = check_args(argv, USAGE, (3, 4))
    if args is None:
        return 2
    limit = int(args[3]) or None if len(args) > 3 else PUBLISH_LIMIT
    report(run_publish_scored(session("publish_scores"), args[0], args[1], args[2], limit))
    return 0


if __name__ == "__main__":
    sys.exit(main())
