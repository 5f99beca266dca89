"""Schemas for the source files, the warehouse and the knowledge base.

Column names come from the health service: atención is a visit, cliente a customer, documento an identity
number, fecha_proceso the processing date, valor_facturado the billed amount, codigo_cups the procedure
code, canal_ingreso the intake channel and fila the row number in the source file.
"""

Schema = dict[str, str]

RAW_VISITS: Schema = {
    "fila": "bigint",
    "id_atencion": "bigint",
    "id_cliente": "bigint",
    "documento_cliente": "string",
    "fecha_atencion": "string",
    "fecha_proceso": "date",
    "valor_facturado": "double",
    "estado": "string",
    "codigo_cups": "string",
    "canal_ingreso": "string",
    "json_detalle": "string",
}
RAW_CUSTOMERS: Schema = {
    "fila": "bigint",
    "id_cliente": "bigint",
    "documento": "string",
    "segmento": "string",
    "ciudad": "string",
}
RAW_EVENTS: Schema = {
    "id_evento": "bigint",
    "id_cliente": "string",
    "fecha_evento": "string",
    "tipo_evento": "string",
}

CLEAN_VISITS: Schema = {
    "id_atencion": "bigint",
    "id_cliente": "bigint",
    "documento_cliente": "string",
    "fecha_atencion": "timestamp",
    "fecha_proceso": "date",
    "valor_facturado": "double",
    "estado": "string",
    "codigo_cups": "string",
    "canal_ingreso": "string",
    "diagnostico": "string",
    "medico": "string",
}
CLEAN_EVENTS: Schema = RAW_EVENTS | {
    "fecha_evento": "timestamp",
    "fecha_proceso": "date",
}

VISIT_FACTS: Schema = CLEAN_VISITS | {"etled_at": "timestamp"}
EVENT_FACTS: Schema = CLEAN_EVENTS | {"id_cliente": "bigint"}
DAILY_BILLING: Schema = {"fecha": "date", "total_facturado": "double"}
PROCEDURE_CATALOGUE: Schema = {
    "codigo_cups": "string",
    "descripcion": "string",
    "vigente_desde": "date",
    "vigente_hasta": "date",
}
PHYSICIAN_REGISTER: Schema = {
    "id_medico": "bigint",
    "nombre": "string",
    "especialidad": "string",
}

FOLDER_LISTING: Schema = {
    "ruta": "string",
    "contenido": "binary",
    "modificado": "timestamp",
}
PASSAGES: Schema = {
    "id_fragmento": "bigint",
    "archivo": "string",
    "texto": "string",
    "embedding": "array<float>",
    "tema": "string",
}
QUESTIONS: Schema = {
    "id_pregunta": "bigint",
    "pregunta": "string",
    "embedding": "array<float>",
    "tipo": "string",
    "tema": "string",
}
LEXICON: Schema = {"forma": "string", "lema": "string", "clase": "string"}

TABLES: dict[str, Schema] = {
    "atenciones": RAW_VISITS,
    "clientes": RAW_CUSTOMERS,
    "eventos_app": RAW_EVENTS,
    "fct_atenciones": VISIT_FACTS,
    "fct_eventos_app": EVENT_FACTS,
    "kpi_table": DAILY_BILLING,
    "catalogo_cups": PROCEDURE_CATALOGUE,
    "medicos": PHYSICIAN_REGISTER,
    "kb_archivos": FOLDER_LISTING,
    "kb_indice": PASSAGES,
    "preguntas": QUESTIONS | {"fecha_pregunta": "timestamp"},
    "preguntas_prueba": QUESTIONS,
    "lexico": LEXICON,
    "documents": {"doc_id": "bigint", "text": "string", "lang": "string"},
}


class SchemaError(ValueError):
    """Raised when a declared column is missing from the input or has the wrong type."""


def to_ddl(schema: Schema) -> str:
    """Convert the schema to a DDL string for Spark readers."""
    return ", ".join(f"`{name}` {data_type}" for name, data_type in schema.items())
