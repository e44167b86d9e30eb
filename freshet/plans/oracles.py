"""DuckDB statements that state independently what some jobs return.

Each ``sql/<job>.sql`` file holds one SELECT over the raw tables (registered as views under
their table names).  They are test oracles: the Spark jobs must return the same rows.
Files whose name starts with ``_`` are shared parts that other statements include; they
state no job of their own.
"""

from __future__ import annotations

import os
import re

SQL_DIR = os.path.join(os.path.dirname(__file__), "sql")
_INCLUDE = re.compile(r"/\*@(\w+)\*/")


def _raw() -> dict[str, str]:
    out = {}
    for name in sorted(os.listdir(SQL_DIR)):
        if name.endswith(".sql"):
            with open(os.path.join(SQL_DIR, name), encoding="utf-8") as fh:
                out[name[:-4]] = fh.read()
    return out


def _expand(text: str, raw: dict[str, str], depth: int = 0) -> str:
    """Replace ``/*@name*/`` with ``(<statement of name>)`` so one oracle can build on
    another."""
    if depth > 8:
        raise ValueError("oracle includes nest too deep")
    for match in set(_INCLUDE.findall(text)):
        body = _expand(_strip(raw[match]), raw, depth + 1)
        text = text.replace(f"/*@{match}*/", f"({body})")
    return text


def _strip(text: str) -> str:
    lines = [ln for ln in text.splitlines() if not ln.lstrip().startswith("--")]
    return "\n".join(lines).strip().rstrip(";")


def expand(text: str) -> str:
    """Resolve ``/*@name*/`` references of a statement against the library's oracles."""
    return _expand(text, _raw())


def all_sql() -> dict[str, str]:
    raw = _raw()
    return {name: _expand(text, raw) for name, text in raw.items() if not name.startswith("_")}
