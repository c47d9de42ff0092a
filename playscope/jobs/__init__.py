"""Command-line jobs, one module per job: ``python -m playscope.jobs.<job> ARGS``.

Each prints a one-line JSON report (row counts, drops) on standard output and
returns a non-zero exit code with a usage line when its arguments are wrong.
"""
