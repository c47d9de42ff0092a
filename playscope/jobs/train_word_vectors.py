"""Learn word vectors from reviews, for the embedding jobs to use in place of pretrained ones.

    python -m playscope.jobs.train_word_vectors <reviews> <output>

<reviews> is Parquet or a CSV export, <output> a new folder.
"""

from __future__ import annotations

import sys

from playscope.jobs._cli import check_args, report, session
from playscope.plans.word_vectors import run_train_word_vectors

USAGE = "python -m playscope.jobs.train_word_vectors <reviews> <output>"


def main(argv=None) -> int:
    args = check_args(argv, USAGE, 2)
    if args is None:
        return 2
    report(run_train_word_vectors(session("train_word_vectors"), *args))
    return 0


if __name__ == "__main__":
    sys.exit(main())
