"""Argument checking and reporting shared by the command-line jobs."""

from __future__ import annotations

import json
import sys

from playscope.session import build_session


def check_args(argv, usage: str, count: int | tuple[int, ...]):
    """The arguments, or None after printing ``usage`` when their number is wrong."""
    args = list(sys.argv[1:] if argv is None else argv)
    allowed = (count,) if isinstance(count, int) else count
    if len(args) not in allowed:
        print(f"usage: {usage}", file=sys.stderr)
        return None
    return args


def session(name: str):
    return build_session(name)


def report(values: dict) -> None:
    print(json.dumps(values, default=str))
