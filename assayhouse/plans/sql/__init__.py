"""What the queries return, stated a second time in plain DuckDB SQL. The tests compare the two.

A statement reads the input tables by name. ``{{name}}`` stands for the text of another file here or in
``parts/``, which holds the pieces that several statements share.
"""

import re
from importlib import resources

_SQL_DIR = resources.files(__package__)


def names() -> set[str]:
    """The queries that have a statement."""
    return {
        entry.name.removesuffix(".sql")
        for entry in _SQL_DIR.iterdir()
        if entry.name.endswith(".sql")
    }


def load_sql(name: str) -> str:
    """The complete statement of a query."""
    text = _SQL_DIR.joinpath(f"{name}.sql").read_text(encoding="utf-8").strip()
    return re.sub(r"\{\{([\w/]+)\}\}", lambda include: load_sql(include[1]), text)
