"""What the queries return, stated a second time in plain DuckDB SQL. The tests hold the queries to it.

Each file in the folder `sql` is one SELECT, named for what it computes. It may read the input tables and,
by name, the result of any other file. A first line such as `-- Read shop_weeks for property_weeks.` swaps
an input table for such a result, in all the files that it builds on.
"""

import re
from graphlib import TopologicalSorter
from importlib.resources import files

_SQL_DIR = files("weekglass.plans") / "sql"


def has_statement(name: str) -> bool:
    """Whether SQL exists under this name."""
    return (_SQL_DIR / f"{name}.sql").is_file()


def build_statement(name: str) -> str:
    """One self-contained statement, with all the files that it builds on as common table expressions."""
    texts, pending = {}, [name]
    while pending:
        current = pending.pop()
        texts[current] = (
            (_SQL_DIR / f"{current}.sql").read_text(encoding="utf-8").strip()
        )
        if swap := re.match(r"-- Read (\w+) for (\w+)\.", texts[current]):
            texts[swap[2]] = f"SELECT * FROM {swap[1]}"
            pending.append(swap[1])
        pending.extend(
            table
            for table in _tables(texts[current])
            if table not in texts and has_statement(table)
        )
    order = TopologicalSorter(
        {
            step: [table for table in _tables(text) if table in texts]
            for step, text in texts.items()
        }
    )
    steps = ",\n".join(
        f"{step} AS (\n{texts[step]}\n)" for step in order.static_order()
    )
    return f"WITH {steps}\nSELECT * FROM {name}"


def _tables(text: str) -> list[str]:
    return re.findall(r"\b(?:FROM|JOIN)\s+(\w+)", text)
