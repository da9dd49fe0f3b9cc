"""Test oracles that compute the expected output of each exact query from its input tables."""

from datetime import date

from adresar.queries import search, text
from tests.brute import dump, register
from tests.brute.register import ENTITY_TABLES, TYPE_TABLES
from tests.brute.search import Searcher


def make_search_oracle(method, *args, **searcher_kwargs):
    return lambda tables: method(Searcher(tables, **searcher_kwargs), *args)


def imported_search_rows(tables):
    return register.search_rows(
        tables | {t: dump.valid_rows(tables, t) for t in dump.ROUTES}
    )


def current_houses(tables):
    versions = register.current_versions(
        dump.tables_after_merge(tables, with_dump=False)
    )
    return [version for version in versions if version["kind"] == "house"]


def ambiguous_addresses(tables):
    address_groups = register.entities_sharing_value(tables, "fulladdress")
    return [row for row in address_groups if row["object_count"] > 1]
