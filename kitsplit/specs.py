"""Reference SQL for validating query results with DuckDB.

Each package has one spec per query in its `sql` directory. Specs read the input tables by name,
may use the shared definitions in `terms.sql`, and favour clear correctness over performance.
A spec named `<query>.partial.sql` covers only the deterministic columns of a query that also
returns estimates, wall-clock timestamps or arbitrarily assigned keys.
"""

from importlib.resources import files


def load_spec_sql(package: str, name: str) -> str:
    """Load `<package>/sql/<name>.sql` as a self-contained SQL statement."""
    return with_shared_definitions(
        (files("kitsplit") / package / "sql" / f"{name}.sql").read_text()
    )


def with_shared_definitions(statement: str) -> str:
    """Prepend the shared definitions in `terms.sql` to a SQL statement."""
    shared_sql = (files("kitsplit") / "terms.sql").read_text()
    return f"{shared_sql}SELECT * FROM (\n{statement}\n)"
