"""Job registry and the reference SQL queries that define the expected results."""

import inspect
import re
from collections.abc import Callable
from importlib.resources import files

from pyspark.sql import DataFrame

from hearthledger.plans import (
    audits,
    dashboard,
    distribution,
    households,
    ingest,
    markets,
    marts,
    models,
    questions,
    revisions,
    sampling,
    waves,
)
from hearthledger.streaming import (
    fieldwork,
    level_ingest,
    mart_refresh,
    revision_activity,
)

JOB_MODULES = (
    *(
        ingest,
        households,
        marts,
        questions,
        audits,
        distribution,
        dashboard,
        markets,
        waves,
    ),
    *(
        sampling,
        models,
        revisions,
        level_ingest,
        fieldwork,
        revision_activity,
        mart_refresh,
    ),
)
SQL_PACKAGES = ("hearthledger.plans", "hearthledger.streaming")
USES_DIRECTIVE = "-- uses:"


def jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions in `JOB_MODULES` that take `(spark, data_dir)`, keyed by name."""
    return {
        name: function
        for module in JOB_MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }


def load_reference_queries() -> dict[str, str]:
    """Load a DuckDB reference query over the input tables for each job with an exact result.

    A file's `-- uses:` directive lists the SQL files it depends on, which are included as CTEs.
    `${name}` expands to another complete query, which can reference the enclosing CTEs.
    The queries share no code with the jobs, so the two serve as independent cross-checks.
    """
    sql_by_name = {
        file.name.removesuffix(".sql"): file.read_text(encoding="utf-8")
        for package in SQL_PACKAGES
        for file in (files(package) / "sql").iterdir()
    }

    def resolve_dependencies(name: str) -> list[str]:
        lines = (
            line
            for line in sql_by_name[name].splitlines()
            if line.startswith(USES_DIRECTIVE)
        )
        deps = [
            part.strip()
            for line in lines
            for part in line.removeprefix(USES_DIRECTIVE).split(",")
        ]
        return list(
            dict.fromkeys(
                cte for dep in deps for cte in [*resolve_dependencies(dep), dep]
            )
        )

    def build_query(name: str) -> str:
        ctes = ",\n".join(
            f"{cte} AS (\n{sql_by_name[cte]})"
            for cte in [*resolve_dependencies(name), name]
        )
        query = f"WITH {ctes}\nSELECT * FROM {name}"
        return re.sub(r"\$\{(\w+)\}", lambda match: build_query(match[1]), query)

    return {name: build_query(name) for name in jobs() if name in sql_by_name}
