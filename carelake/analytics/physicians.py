"""Workload metrics and entity resolution for physicians, who appear in visits only as free-text names."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carelake.cleaning.detail import is_known
from carelake.functions.amounts import billed
from carelake.functions.text import collapse_spaces, fold_accents
from carelake.functions.times import utc_date
from carelake.operators.joins import lookup_join
from carelake.sources.scratch import materialize


def normalize_physician_name(raw_name: Column) -> Column:
    """Lowercase a name and remove accents, periods, extra spaces and a leading Dr or Dra title."""
    cleaned_name = collapse_spaces(
        F.translate(fold_accents(F.lower(raw_name)), ".", " ")
    )
    return F.regexp_replace(cleaned_name, r"\Adra?(?: |\z)", "")


def physician_workload(facts: DataFrame) -> DataFrame:
    """Aggregate spelling variants, visits, customers, active days and billing per normalized name.

    Physicians who share a name are counted together.
    """
    name_lookup = _build_name_lookup(facts)
    totals = name_lookup.groupBy("physician").agg(
        F.count("*").alias("spellings"),
        F.sum("visits").alias("visits"),
        F.sum("billed").alias("billed"),
    )
    distinct_counts = (
        facts.join(name_lookup, "medico")
        .groupBy("physician")
        .agg(
            F.count_distinct("id_cliente").alias("customers"),
            F.count_distinct(utc_date("fecha_atencion")).alias("active_days"),
        )
    )
    columns = ["physician", "spellings", "visits", "customers", "active_days", "billed"]
    return totals.join(distinct_counts, "physician").select(*columns)


def identify_physicians(
    facts: DataFrame, min_share: float = 0.3, min_visits: int = 20
) -> DataFrame:
    """Assign each visit a stable `physician_id`, a `specialty` and a count of same-name physicians (`namesakes`).

    Specialties are clusters of procedures performed by the same physicians, labeled with a representative code.
    A name resolves to one physician in its primary specialty, plus one for each other specialty whose visits
    meet both `min_share` and `min_visits`. Each visit is assigned to the physician whose specialty includes its
    procedure, falling back to the primary one. Physicians with the same name and specialty are indistinguishable.

    Physicians who share a name are numbered by their first visit ID, so IDs don't depend on specialty labels.
    """
    visits = facts.join(
        _build_name_lookup(facts).select("medico", "physician"), "medico", "left"
    )
    procedure_counts = visits.filter("physician IS NOT NULL").groupBy(
        "physician", "codigo_cups"
    )
    procedure_counts = materialize(
        procedure_counts.agg(
            F.count("*").alias("count"), F.min("id_atencion").alias("first_visit")
        )
    )
    specialties = _infer_procedure_specialties(
        procedure_counts.filter("codigo_cups IS NOT NULL")
    )

    over_clause = "OVER (PARTITION BY physician)"
    identities = (
        procedure_counts.join(specialties, "codigo_cups", "left")
        .groupBy("physician", "specialty")
        .agg(F.sum("count").alias("visits"), F.min("first_visit").alias("first_visit"))
        .selectExpr(
            "*",
            f"(max(struct(specialty IS NOT NULL AS is_known, visits, specialty)) {over_clause}).specialty AS main",
            f"visits >= greatest({min_visits}, {min_share} * sum(visits) {over_clause}) AS is_person",
        )
        .filter("specialty <=> main OR (is_person AND specialty IS NOT NULL)")
        .groupBy("physician", "main")
        .agg(
            F.expr(
                "sort_array(collect_list(struct(first_visit, specialty))).specialty AS persons"
            )
        )
    )
    return (
        lookup_join(
            visits.join(specialties, "codigo_cups", "left"), identities, ["physician"]
        )
        .withColumn(
            "specialty",
            F.expr("if(array_contains(persons, specialty), specialty, main)"),
        )
        .selectExpr(
            "id_atencion",
            "codigo_cups",
            "medico",
            "physician",
            "md5(concat(physician, '|', coalesce(array_position(persons, specialty), 1))) AS physician_id",
            "specialty",
            "array_size(persons) AS namesakes",
        )
    )


def match_physician_registry(facts: DataFrame, registry: DataFrame) -> DataFrame:
    """Match each visit to a physician registration number (`id_medico`) and record the match type in `basis`.

    A normalized name that is unique in the registry matches directly (`name`). Those matches provide diagnosis
    counts per specialty, and a shared name resolves to the candidate whose specialty has the highest count for the
    visit's diagnosis (`specialty`). Otherwise `id_medico` is null and `basis` is `ambiguous`, `unregistered` or
    `unnamed`.
    """
    physicians = registry.groupBy(
        normalize_physician_name(F.col("nombre")).alias("physician"), "especialidad"
    )
    physicians = physicians.agg(
        F.min("id_medico").alias("id_medico"), F.count("*").alias("people")
    )
    physicians = materialize(
        physicians.withColumn(
            "namesakes", F.sum("people").over(Window.partitionBy("physician"))
        )
    )
    visits = facts.join(
        _build_name_lookup(facts).select("medico", "physician"), "medico", "left"
    )
    diagnosis_counts = materialize(
        visits.filter(is_known("diagnostico"))
        .groupBy("physician", "diagnostico")
        .count()
    )

    candidates = diagnosis_counts.join(physicians, "physician")
    specialty_counts = (
        candidates.filter("namesakes = 1")
        .groupBy("especialidad", "diagnostico")
        .agg(F.sum("count").alias("seen"))
    )
    scored = lookup_join(
        candidates.filter("namesakes > 1"),
        specialty_counts,
        ["especialidad", "diagnostico"],
        "inner",
    )
    rank = F.rank().over(
        Window.partitionBy("physician", "diagnostico").orderBy(F.desc("seen"))
    )
    top_candidates = (
        scored.withColumn("place", rank)
        .filter("place = 1")
        .groupBy("physician", "diagnostico")
    )
    by_specialty = top_candidates.agg(
        F.expr("if(sum(people) = 1, min(id_medico), NULL) AS by_specialty")
    )
    by_name = physicians.groupBy("physician", "namesakes").agg(
        F.min("id_medico").alias("by_name")
    )
    return lookup_join(
        lookup_join(visits, by_name, ["physician"]),
        by_specialty,
        ["physician", "diagnostico"],
    ).selectExpr(
        "id_atencion",
        "medico",
        "diagnostico",
        "if(namesakes = 1, by_name, by_specialty) AS id_medico",
        """CASE WHEN physician IS NULL THEN 'unnamed'
                WHEN namesakes IS NULL THEN 'unregistered'
                WHEN namesakes = 1 THEN 'name'
                WHEN by_specialty IS NULL THEN 'ambiguous'
                ELSE 'specialty' END AS basis""",
    )


def _build_name_lookup(facts: DataFrame) -> DataFrame:
    """Map raw names to normalized names, normalizing once per distinct spelling rather than once per visit."""
    by_raw_name = facts.filter(is_known("medico")).groupBy("medico")
    totals = by_raw_name.agg(F.count("*").alias("visits"), billed().alias("billed"))
    return materialize(
        totals.withColumn(
            "physician", normalize_physician_name(F.col("medico"))
        ).filter("physician <> ''")
    )


def _infer_procedure_specialties(procedure_counts: DataFrame) -> DataFrame:
    """Infer specialties by label propagation on the bipartite physician-procedure graph (Barber and Clark, 2009).

    Each physician's label is initialized to their most frequent procedure code. Codes and physicians then
    alternately adopt the neighboring label whose observed count most exceeds the count expected by chance.
    """
    total = procedure_counts.agg(F.sum("count")).first()[0] or 1

    def propagate(labels: DataFrame, source_col: str, target_col: str) -> DataFrame:
        labeled_edges = lookup_join(procedure_counts, labels, [source_col], "inner")
        label_counts = labeled_edges.groupBy(target_col, "specialty").agg(
            F.sum("count").alias("count")
        )
        label_shares = labeled_edges.groupBy("specialty").agg(
            (F.sum("count") / total).alias("share")
        )
        residual = F.col("count") - F.col("share") * F.sum("count").over(
            Window.partitionBy(target_col)
        )
        scored = lookup_join(
            label_counts, label_shares, ["specialty"], "inner"
        ).withColumn("surplus", residual)
        return materialize(
            scored.groupBy(target_col).agg(
                F.expr("max(struct(surplus, specialty)).specialty AS specialty")
            )
        )

    seed_labels = procedure_counts.groupBy("physician").agg(
        F.expr("max(struct(count, codigo_cups)).codigo_cups AS specialty")
    )
    code_labels = propagate(seed_labels, "physician", "codigo_cups")
    return propagate(
        propagate(code_labels, "codigo_cups", "physician"), "physician", "codigo_cups"
    )
