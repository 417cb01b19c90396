"""DuckDB reference queries over the input tables. Tests compare each job's output against its query.

A file's ``-- uses:`` line lists the definitions in ``shared`` that it depends on.
"""

import re
from importlib.resources import files


def list_sql_jobs() -> list[str]:
    return sorted(
        file.name.removesuffix(".sql")
        for file in files(__name__).iterdir()
        if file.name.endswith(".sql")
    )


def load_job_sql(job_name: str) -> str:
    """Return a job's query as one self-contained statement, with its shared dependencies included as CTEs."""
    ctes = {}

    def load_sql(path: str) -> str:
        sql = files(__name__).joinpath(f"{path}.sql").read_text(encoding="utf-8")
        uses_match = re.search(r"^-- uses: (.*)$", sql, re.MULTILINE)
        for name in uses_match[1].split(", ") if uses_match else ():
            if name not in ctes:
                ctes[name] = load_sql(f"shared/{name}")
        return sql

    query = load_sql(job_name)
    definitions = ",\n".join(
        f"{name} AS MATERIALIZED (\n{sql})" for name, sql in ctes.items()
    )
    return f"WITH {definitions}\nSELECT * FROM (\n{query})" if ctes else query
