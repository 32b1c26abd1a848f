"""DuckDB reference query for recommendations from rows that satisfy the database constraints."""

from reelmill.plans.facts_sql import FACTS_CTES_TEMPLATE
from reelmill.plans.recommendations_sql import RECOMMENDED_CTES
from reelmill.schema import SPECS, TableSpec


def _accepted_rows_cte(spec: TableSpec) -> str:
    predicates = [f"{column} IS NOT NULL" for column in spec.key]
    predicates += [
        f"length(concat({f.name})) <= {f.max_length}" for f in spec.limited_fields
    ]
    return f"""accepted_{spec.name} AS (
        SELECT DISTINCT ON ({", ".join(spec.key)}) * FROM {spec.name}
        WHERE {" AND ".join(predicates)})"""


RECOMMENDATIONS_FROM_ACCEPTED_ROWS = f"""
WITH {", ".join(map(_accepted_rows_cte, SPECS))}, {FACTS_CTES_TEMPLATE.format(prefix="accepted_")}, {RECOMMENDED_CTES}
FROM recommended"""
