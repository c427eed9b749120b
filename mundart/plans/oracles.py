"""Reference SQL (DuckDB dialect) for the jobs whose result plain SQL can state.

Each ``sql/<job>.sql`` file computes one job's result from the corpus tables
registered as views under their own names. Files whose name starts with an
underscore are shared building blocks; ``{name}`` inside a file is replaced
by the SQL of that block or job, so every statement is self-contained.
"""

from __future__ import annotations

import os
import re

SQL_DIR = os.path.join(os.path.dirname(__file__), "sql")

# Python's str.strip() white space, as an RE2 character class.
WHITE_SPACE = r"[\t-\r\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"


def _raw() -> dict[str, str]:
    out = {}
    for name in sorted(os.listdir(SQL_DIR)):
        if name.endswith(".sql"):
            with open(os.path.join(SQL_DIR, name), encoding="utf-8") as f:
                out[name[:-4].lstrip("_")] = f.read().strip().rstrip(";")
    return out


def _expand(name: str, raw: dict[str, str], depth: int = 0) -> str:
    if depth > 20:
        raise ValueError(f"reference SQL for {name} nests too deeply")

    def sub(m: re.Match) -> str:
        key = m.group(1)
        if key == "ws":
            return WHITE_SPACE
        return _expand(key, raw, depth + 1)
    return re.sub(r"\{([a-z_]+)\}", sub, raw[name])


def oracle_queries() -> dict[str, str]:
    """Job name to self-contained DuckDB SQL, for every job with a reference statement."""
    raw = _raw()
    jobs = [n[:-4] for n in os.listdir(SQL_DIR) if n.endswith(".sql") and not n.startswith("_")]
    return {name: _expand(name, raw) for name in sorted(jobs)}
