"""Reference SQL, one file per job, stating what the job returns over the input tables.

Each file reads the input tables by their names and can be run by any SQL
engine with the usual functions (the tests use DuckDB), so a job's result can
be checked against an independent formulation.
"""

from __future__ import annotations

import re
from importlib import resources


def reference_sql(name: str) -> str:
    """Text of ``<name>.sql`` from this package."""
    return resources.files(__package__).joinpath(f"{name}.sql").read_text()


# Derived tables that other files may read by name, in dependency order.
DERIVED = ("training_table", "scoring_table", "commute_feature", "area_exposure", "enriched_training_table",
           "enriched_scoring_table", "harmonize_levels", "design_matrix")


def _body(text: str) -> str:
    """The statement without its leading comment lines."""
    return "\n".join(line for line in text.splitlines() if not line.lstrip().startswith("--")).strip()


def _uses(text: str, name: str) -> bool:
    return re.search(rf"\b(FROM|JOIN)\s+{name}\b", text) is not None


def composed_sql(name: str) -> str:
    """``<name>.sql`` with every derived table it reads (directly or not) defined as a CTE before it."""
    return compose(reference_sql(name))


def compose(text: str) -> str:
    """A statement over input and derived tables, made runnable over the input tables alone."""
    body = _body(text)
    needed: list[str] = []

    def visit(text: str) -> None:
        for dep in DERIVED:
            if dep not in needed and _uses(text, dep):
                visit(_body(reference_sql(dep)))
                needed.append(dep)

    visit(body)
    if not needed:
        return body
    ctes = ",\n".join(f"{dep} AS (\n{_body(reference_sql(dep))}\n)" for dep in needed)
    return f"WITH {ctes}\nSELECT * FROM (\n{body}\n)"


def available() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files(__package__).iterdir() if p.name.endswith(".sql"))
