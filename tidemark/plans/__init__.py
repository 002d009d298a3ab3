"""Jobs and queries: each takes ``(spark, tables_dir)`` and returns a DataFrame.

``tables_dir`` holds the project's Parquet tables (``<name>.parquet``).
Jobs that write keep their output in a fresh folder under the session's
shared work folder (``spark.checkpoint.dir``) and return it read back.
"""

from __future__ import annotations

import functools

from tidemark.session import prepare


def job(fn):
    """Mark a ``(spark, tables_dir)`` job: apply the library's session settings first.

    Times are computed and shown in UTC, and partition overwrites are
    dynamic, whatever the caller's session defaults are.
    """

    @functools.wraps(fn)
    def run(spark, tables_dir, *args, **kwargs):
        prepare(spark)
        return fn(spark, tables_dir, *args, **kwargs)

    return run
