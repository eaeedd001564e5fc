"""Reference SQL definitions of the jobs' results, for DuckDB.

Each job with an exact result has an equivalent query in its package's `sql` folder, written for clarity rather
than scale. The tests compare the job's output with that query. The queries expect the raw datasets to be
registered as views under their own names, and may use the views in `sources/shared_views.sql`.
"""

import re
from functools import cache
from importlib.resources import files

from cardlens.functions.money import MONEY_PATTERN

PACKAGES = ("sources", "plans", "maintenance", "graph", "streaming", "learning")

_PARSE_MONEY_SQL = (
    rf"CASE WHEN regexp_full_match(trim(\1, ' '), '{MONEY_PATTERN}') "
    r"THEN try_cast(regexp_replace(\1, '[ $,]', '', 'g') AS DECIMAL(18,2)) END AS \1"
)


def load_sql_definitions() -> dict[str, str]:
    """Load the reference queries, with their shared views included, keyed by job name."""
    return {
        file.name.removesuffix(".sql"): prepend_shared_views(file.read_text())
        for package in PACKAGES
        for file in files(f"cardlens.{package}").joinpath("sql").iterdir()
    }


def prepend_shared_views(statement: str) -> str:
    """Prepend the shared views that the statement depends on as CTEs."""
    ctes: list[str] = []
    for name, body in reversed(_load_shared_views().items()):
        if re.search(rf"\b{name}\b", re.sub("--.*", "", "\n".join([statement, *ctes]))):
            ctes.insert(0, f"{name} AS (\n{body.strip()}\n)")
    return (
        f"WITH {', '.join(ctes)}\nSELECT * FROM (\n{statement})" if ctes else statement
    )


@cache
def _load_shared_views() -> dict[str, str]:
    sql = files("cardlens.sources").joinpath("shared_views.sql").read_text()
    parts = re.split(
        r"(?m)^-- view (\w+):", re.sub(r"MONEY\((\w+)\)", _PARSE_MONEY_SQL, sql)
    )
    return {name: f"--{body}" for name, body in zip(parts[1::2], parts[2::2])}
