"""Audit of the raw visit rows discarded by deduplication."""

from pyspark.sql import DataFrame

from carelake.cleaning.visits import parse_visits, visit_version_key
from carelake.functions.text import quoted, to_sql_literals
from carelake.operators.joins import null_safe_join
from carelake.operators.ranking import latest_per_key
from carelake.sources.scratch import materialize


def find_discarded_duplicates(raw_visits: DataFrame) -> DataFrame:
    """Return each discarded duplicate with the retained row's number, the columns that differ and the reason.

    The reason is `identical` if no columns differ, `tie` if the timestamps are equal and `older` otherwise.
    """
    visits = parse_visits(raw_visits)
    latest = latest_per_key(
        visits, ["id_atencion"], visit_version_key(), count_as="versions"
    ).filter("versions > 1")
    all_columns = ", ".join(map(quoted, visits.columns))
    retained = materialize(
        latest.selectExpr("id_atencion", f"struct({all_columns}) AS kept")
    )
    diff_exprs = ", ".join(
        f"if({quoted(name)} <=> kept.{quoted(name)}, NULL, {to_sql_literals([name])})"
        for name in visits.columns
        if name != "fila"
    )
    return (
        null_safe_join(visits, retained, ["id_atencion"])
        .filter("fila <> kept.fila")
        .selectExpr("*", f"array_compact(array({diff_exprs})) AS changed_columns")
        .selectExpr(
            "fila",
            "id_atencion",
            "kept.fila AS kept_fila",
            """CASE WHEN size(changed_columns) = 0 THEN 'identical'
                    WHEN fecha_atencion <=> kept.fecha_atencion THEN 'tie'
                    ELSE 'older' END AS reason""",
            "changed_columns",
        )
    )
