"""DuckDB SQL stating what some jobs return, used to test them.

Each ``NAME.sql`` file computes the result of the job ``NAME`` over the input
tables registered as views under their own names.  Run dates follow the jobs'
default: the newest pull date of the source in question.
"""

from __future__ import annotations

from importlib import resources


def query(name: str) -> str:
    return resources.files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")


def all_queries() -> dict[str, str]:
    out = {}
    for f in resources.files(__name__).iterdir():
        if f.name.endswith(".sql"):
            out[f.name[:-4]] = f.read_text(encoding="utf-8")
    return dict(sorted(out.items()))
