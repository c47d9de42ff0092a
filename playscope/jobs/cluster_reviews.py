"""Embed and cluster English recommended reviews; write (review_id, cluster_id) CSV.

    python -m playscope.jobs.cluster_reviews <reviews> <word_vectors> <output> [--limit N] [--history TABLE]

<reviews> is Parquet or a CSV export, <word_vectors> Parquet or text lines.
With --limit only the first N exported rows (by source_row) are used and the
output goes to <output>_sample. Prints the mean silhouette, and with --history
adds it to a table of all runs.
"""

from __future__ import annotations

import sys

from playscope.jobs._cli import report, session
from playscope.plans.clustering import run_cluster_reviews

USAGE = ("python -m playscope.jobs.cluster_reviews <reviews> <word_vectors> <output> "
         "[--limit N] [--history TABLE]")


def main(argv=None) -> int:
    args = list(sys.argv[1:] if argv is None else argv)
    limit = None
    if "--limit" in args:
        i = args.index("--limit")
        if i + 1 >= len(args) or not args[i + 1].isdigit():
            print(f"usage: {USAGE}", file=sys.stderr)
            return 2
        limit = int(args[i + 1]) or None
        del args[i:i + 2]
    history = None
    if "--history" in args[:-1]:
        i = args.index("--history")
        history = args[i + 1]
        del args[i:i + 2]
    if len(args) != 3:
        print(f"usage: {USAGE}", file=sys.stderr)
        return 2
    spark = session("cluster_reviews")
    report(run_cluster_reviews(spark, args[0], args[1], args[2], limit, history))
    return 0


if __name__ == "__main__":
    sys.exit(main())
