"""DuckDB SQL stating what some jobs return, over the input tables as views.

Only queries that plain SQL can state without unzipping archives have one:
the register-only jobs and the loose-file record assembly. Each statement is
its own file in ``ledgerflow/operators/sql``, beside the operators it
describes; the tests compare the Spark jobs with them.
"""

from __future__ import annotations

from importlib import resources

ORACLE_QUERIES = (
    "typed_register",
    "register_validation_errors",
    "account_suffix_mismatch",
    "duplicate_register_ids",
    "client_commission_audit",
    "loose_file_records",
)


def sql_text(name: str) -> str:
    """The SQL file ``name`` from ``ledgerflow/operators/sql``."""
    return resources.files("ledgerflow.operators").joinpath("sql", f"{name}.sql").read_text()


def oracle_sql() -> dict[str, str]:
    return {name: sql_text(name) for name in ORACLE_QUERIES}
