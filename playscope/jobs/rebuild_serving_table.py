"""Build the serving table and its reports from raw exports and a word vector file in one run.

    python -m playscope.jobs.rebuild_serving_table <export> <word_vectors> <work> <published_table>

<export> and <word_vectors> are text files or Parquet tables of their lines.
<work> must be new and keeps what each stage wrote, the reports among it; an
earlier <published_table> is replaced.
"""

from __future__ import annotations

import sys

from playscope.jobs._cli import check_args, report, session
from playscope.plans.imports import scan_export_lines, scan_vector_lines
from playscope.plans.rebuild import rebuild

USAGE = "python -m playscope.jobs.rebuild_serving_table <export> <word_vectors> <work> <published_table>"


def main(argv=None) -> int:
    args = check_args(argv, USAGE, 4)
    if args is None:
        return 2
    spark = session("rebuild_serving_table")
    report(rebuild(spark, scan_export_lines(spark, args[0]), scan_vector_lines(spark, args[1]), args[2], args[3]))
    return 0


if __name__ == "__main__":
    sys.exit(main())
