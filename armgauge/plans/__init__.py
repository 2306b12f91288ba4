"""Named queries: each takes a SparkSession and a dataset directory, and returns one DataFrame.

Queries that write tables also take `warehouse`, the output directory. If it is omitted, they use a
temporary directory that exists until the application exits.

Most queries have an adjacent `<name>.sql` file with a straightforward DuckDB reference
implementation. These files share the CTEs in `terms.sql`, and the tests compare each query's result
with its reference.
"""

import inspect
import pkgutil
from collections.abc import Callable
from importlib import import_module, resources

from pyspark.sql import DataFrame

Query = Callable[..., DataFrame]


def get_named_queries() -> dict[str, Query]:
    """Return all queries defined in the subpackages, keyed by name."""
    modules = [
        import_module(f"{__name__}.{info.name}")
        for info in pkgutil.iter_modules(__path__)
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def with_shared_ctes(statement: str) -> str:
    """Prepend the shared CTEs to a statement so it can run against views of the input tables."""
    shared_ctes = (
        resources.files(__name__).joinpath("terms.sql").read_text(encoding="utf-8")
    )
    return f"{shared_ctes}\nSELECT * FROM (\n{statement}\n)"


def get_reference_sql(query: Query) -> str | None:
    """Return the runnable DuckDB reference SQL for a query, or None if it has none."""
    sql_file = resources.files(query.__module__).joinpath(f"{query.__name__}.sql")
    return (
        with_shared_ctes(sql_file.read_text(encoding="utf-8"))
        if sql_file.is_file()
        else None
    )
