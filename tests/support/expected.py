"""Expected query results, computed from reference SQL or a pure-Python reference implementation."""

import json
from functools import cache

from tests.support.compare import assert_same_rows, run_sql
from tests.support.plain_events import ReferenceEvents
from tests.support.plain_lookups import ReferenceLookups
from weekglass.plans.statements import has_statement, build_statement


def has_expected_rows(query_name: str) -> bool:
    """Return whether an exact reference result is available for the query."""
    return (
        has_statement(query_name)
        or hasattr(ReferenceEvents, query_name)
        or hasattr(ReferenceLookups, query_name)
    )


def expected_rows(query_name: str, data_dir: str) -> list[dict]:
    """Compute the query's expected rows for the input tables in `data_dir`."""
    if has_statement(query_name):
        return run_sql(data_dir, build_statement(query_name))
    return list(
        getattr(
            (
                ReferenceEvents(data_dir)
                if hasattr(ReferenceEvents, query_name)
                else _get_reference_lookups(data_dir)
            ),
            query_name,
        )()
    )


def assert_matches_expected(query_name: str, rows: list[dict], data_dir: str) -> None:
    """Assert that `rows` match the query's expected rows. JSON is parsed first because its whitespace may vary."""
    parsed_rows = [
        (
            {**row, "object_json": json.loads(row["object_json"])}
            if row.get("object_json")
            else row
        )
        for row in rows
    ]
    assert_same_rows(parsed_rows, expected_rows(query_name, data_dir))


@cache
def _get_reference_lookups(data_dir: str) -> ReferenceLookups:
    return ReferenceLookups(data_dir)
