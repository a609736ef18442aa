"""Reference SQL implementations of the named queries, in DuckDB's dialect.

Each ``.sql`` file sits next to the query it describes and is written for clarity rather than
scale, so tests can validate the Spark jobs against it. A ``-- uses:`` directive lists the other
statements it reads as tables, and an ``-- insert:`` directive inlines another statement's SQL.
Timestamps are timezone-naive UTC.
"""

import re
from pathlib import Path

_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)
_INSERT_PATTERN = re.compile(r"^-- insert: (.+)$", re.MULTILINE)
_HAVERSINE_CALL_PATTERN = re.compile(
    r"haversine_m\(([\w.]+), ([\w.]+), ([\w.]+), ([\w.]+)\)"
)
_HAVERSINE_SQL_TEMPLATE = (
    r"(CASE WHEN isfinite(\1 + \2 + \3 + \4) THEN 12742000 * asin(sqrt(greatest(0, least(1,"
    r" sin(radians(\3 - \1) / 2) ** 2"
    r" + cos(radians(\1)) * cos(radians(\3)) * sin(radians(\4 - \2) / 2) ** 2))))"
    r" WHEN \1 + \2 + \3 + \4 IS NOT NULL THEN 'NaN'::DOUBLE END)"
)


def render_statement(name: str) -> str:
    """Render the named statement as a self-contained query over the input tables."""
    sql_files = {path.stem: path for path in Path(__file__).parent.glob("*/*.sql")}
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        sql = sql_files[cte_name].read_text()
        for dependencies in _USES_PATTERN.findall(sql):
            for dependency in dependencies.split(", "):
                add_cte(dependency)
        sql = _INSERT_PATTERN.sub(lambda match: sql_files[match[1]].read_text(), sql)
        ctes.setdefault(
            cte_name, _HAVERSINE_CALL_PATTERN.sub(_HAVERSINE_SQL_TEMPLATE, sql)
        )

    add_cte(name)
    cte_sql = ",\n".join(
        f"{cte_name} AS MATERIALIZED (\n{sql})" for cte_name, sql in ctes.items()
    )
    return f"WITH {cte_sql}\nSELECT * FROM {name}"
