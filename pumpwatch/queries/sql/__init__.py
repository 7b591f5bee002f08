"""Reference implementations of the queries in DuckDB SQL, used by the tests to verify results.

A statement references raw tables and other statements by name. A ``{name}`` placeholder inlines that
statement in full, so its table references resolve to any CTEs that shadow them in the enclosing scope.
"""

import re
from graphlib import TopologicalSorter
from importlib.resources import files


def load_query(name: str) -> str:
    """Load ``name``.sql as a self-contained query over the raw tables, with its dependencies as CTEs."""
    sql_by_name = {}
    dependencies = {}
    pending = [name]
    while pending:
        current = pending.pop()
        sql_by_name[current] = (files(__name__) / f"{current}.sql").read_text(
            encoding="utf-8"
        )
        tables = sorted(set(re.findall(r"(?:FROM|JOIN) (\w+)", sql_by_name[current])))
        dependencies[current] = [
            table for table in tables if (files(__name__) / f"{table}.sql").is_file()
        ]
        pending += [
            table for table in dependencies[current] if table not in sql_by_name
        ]
    ctes = ",\n".join(
        f"{cte_name} AS (\n{sql_by_name[cte_name]})"
        for cte_name in TopologicalSorter(dependencies).static_order()
    )
    query = f"WITH {ctes}\nSELECT * FROM {name}"
    return re.sub(
        r"\{([a-z_]+)\}", lambda placeholder: load_query(placeholder[1]), query
    )
