"""Reference DuckDB SQL for the queries, written for clarity rather than speed.

Each statement is in the ``sql`` folder next to its query and reads a dataset's tables by name. The
tests compare every query with its reference SQL. ``${name}`` is a placeholder for a shared subquery
from this package's own ``sql`` folder.
"""

import re
from collections.abc import Callable
from importlib.resources import files

_SUBQUERY = re.compile(r"\$\{(\w+)\}")


def _expand_subqueries(sql: str) -> str:
    def load_subquery(match: re.Match) -> str:
        return f"(\n{_expand_subqueries((files(__package__) / 'sql' / f'{match[1]}.sql').read_text())})"

    return _SUBQUERY.sub(load_subquery, sql)


def plain_sql(query: Callable) -> str | None:
    """Return the reference SQL for a ``queries`` function, or None if SQL cannot express it."""
    package = query.__module__.rpartition(".")[0]
    sql_file = files(package) / "sql" / f"{query.__name__}.sql"
    return _expand_subqueries(sql_file.read_text()) if sql_file.is_file() else None
