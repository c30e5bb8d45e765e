"""Ready-to-run jobs: each function takes a session and a folder of source
tables and returns the job's result as a DataFrame.

Beside the job modules, ``<job>.sql`` files state in DuckDB SQL what a job
returns, over views named like the source tables; the tests compare each job
with its statement.
"""

from __future__ import annotations

import functools
import re
from pathlib import Path

from starweave.session import apply_runtime_conf

_HERE = Path(__file__).parent


def result_statements() -> dict[str, str]:
    """Job name -> DuckDB SQL stating its result, for every job that has one.

    ``{job}`` in a statement stands for the result of that other job.
    """
    texts = {p.stem: p.read_text() for p in sorted(_HERE.glob("*.sql"))}

    def whole(text: str) -> str:
        return re.sub(r"\{(\w+)\}", lambda m: f"(\n{whole(texts[m[1]])})" if m[1] in texts else m[0], text)

    return {name: whole(text) for name, text in texts.items()}


def job(fn):
    """Mark a function of (spark, tables_folder) as a job: it sets the runtime
    options the jobs rely on (UTC clock, adaptive execution) before running."""
    @functools.wraps(fn)
    def run(spark, base):
        apply_runtime_conf(spark)
        return fn(spark, base)
    return run
