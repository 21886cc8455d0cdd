"""All query plans by name, with their reference SQL where available."""

import importlib

from tallyhouse.cli import get_query_registry

PLANS = get_query_registry()
SQL = {
    name: statement
    for name, plan in PLANS.items()
    if (
        statement := getattr(
            importlib.import_module(f"{plan.__module__}_sql"), name.upper(), None
        )
    )
}
