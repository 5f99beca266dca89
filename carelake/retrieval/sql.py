"""Brute-force DuckDB reference queries for retrieval. Tests validate the Spark jobs against them."""

from carelake.cleaning.sql import NOT_SPACE, SPACE, strip_whitespace


def decode_documents_sql(listing: str) -> str:
    return rf"""
    SELECT ruta AS archivo, if(utf8 IS NULL, 'latin-1', 'utf-8') AS encoding,
           regexp_replace(coalesce(utf8, array_to_string(
               [chr(('0x' || pair)::INT) FOR pair IN regexp_extract_all(hex(contenido), '..')], '')),
               '\r\n?', chr(10), 'g') AS texto
    FROM (SELECT *, try(decode(contenido)) AS utf8 FROM {listing})
    WHERE ruta LIKE '%.md' AND ruta NOT LIKE '%/%' AND ruta NOT LIKE '.%' AND octet_length(contenido) > 0
    """


def chunk_documents_sql(documents: str) -> str:
    return rf"""
    WITH split AS (SELECT archivo, string_split(texto, chr(10)) AS parts FROM ({documents})),
    lines AS (SELECT archivo, generate_subscripts(parts, 1) AS n, {strip_whitespace("unnest(parts)")} AS line FROM split),
    marked AS (
        SELECT *, coalesce(last_value(if(line LIKE '#%', trim(line, '# '), NULL) IGNORE NULLS) OVER so_far, '') AS head,
               sum(regexp_matches(line, '^($|#|\* |- |¿|•|\p{{Nd}}\..)')::INT) OVER so_far AS block
        FROM lines WINDOW so_far AS (PARTITION BY archivo ORDER BY n)
    ), blocks AS (
        SELECT archivo, block, string_agg(line, ' ' ORDER BY n) AS body,
               if(starts_with(body, head), body, head || ': ' || body) AS chunk
        FROM marked WHERE line <> '' AND line NOT LIKE '#%' GROUP BY archivo, block, head
    )
    SELECT archivo, (row_number() OVER (PARTITION BY archivo ORDER BY block) - 1)::INT AS chunk_no,
           trim(regexp_replace(chunk, '{SPACE}+', ' ', 'g'), ' ') AS texto
    FROM blocks WHERE length(chunk) > 15
    """


def _lemmatise_sql(table: str, key: str, text: str) -> str:
    return rf"""
    WITH split AS (SELECT {key}, regexp_extract_all(lower({text}), '[\pL\pM\p{{Nd}}_]+') AS parts FROM {table}),
    tokens AS (SELECT {key}, generate_subscripts(parts, 1) AS n, unnest(parts) AS forma FROM split),
    kept AS (
        SELECT {key}, list(strip_accents(coalesce(lema, forma)) ORDER BY n) AS found
        FROM tokens LEFT JOIN lexico USING (forma) WHERE length(forma) > 1 AND clase IS DISTINCT FROM 'vacia'
        GROUP BY ALL
    )
    SELECT * EXCLUDE (found), coalesce(found, []) AS lemmas, strip_accents(lower({text})) AS folded,
           regexp_extract_all(lower(coalesce({text}, '')), '{NOT_SPACE}+') AS plain_terms
    FROM {table} LEFT JOIN kept USING ({key})
    """


def _domain_gate_sql(table: str) -> str:
    return f"""
    WITH worded AS (
        SELECT id_pregunta, lemmas,
               list_sort(list_distinct([strip_accents(w) FOR w IN [trim(p, '?,.¿()¡!') FOR p IN plain_terms]
                                        IF length(w) > 1])) AS words,
               (SELECT coalesce(list(forma), []) FROM lexico WHERE clase = 'dominio') AS vocabulary,
               (SELECT coalesce(list(forma), []) FROM lexico WHERE clase = 'ruido') AS noise
        FROM ({_lemmatise_sql(table, "id_pregunta", "pregunta")})
    )
    SELECT id_pregunta, words,
           list_sort(list_intersect(if(list_has_any(lemmas, vocabulary), lemmas, words), vocabulary)) AS terms,
           len(terms) > 0 AS is_technical, len(terms) = 0 AND list_has_any(words, noise) AS blocked
    FROM worded
    """


def _valid_embeddings_sql(table: str) -> str:
    return f"FROM {table} WHERE len(embedding) = 64 AND len([x FOR x IN embedding IF isfinite(x)]) = 64"


_LEMMATISED_PASSAGES = _lemmatise_sql("kb_indice", "id_fragmento", "texto")

CORPUS_INGEST = decode_documents_sql("kb_archivos")
MARKDOWN_CHUNKS = chunk_documents_sql(CORPUS_INGEST)
EXTRACT_TERMS = (
    f"SELECT id_fragmento, lemmas, plain_terms FROM ({_LEMMATISED_PASSAGES})"
)
DOMAIN_GATE = _domain_gate_sql("preguntas")

KNN_JOIN = f"""
SELECT id_pregunta, (row_number() OVER (PARTITION BY id_pregunta ORDER BY distance, id_fragmento))::INT AS knn_rank,
       id_fragmento, archivo, distance
FROM (SELECT id_pregunta, id_fragmento, archivo,
             list_distance(q.embedding::DOUBLE[], p.embedding::DOUBLE[]) ** 2 AS distance
      FROM ({_valid_embeddings_sql("preguntas_prueba")}) AS q, ({_valid_embeddings_sql("kb_indice")}) AS p)
QUALIFY knn_rank <= 15
"""

LEXICAL_RERANK = f"""
WITH scored AS (
    SELECT n.*, len([t FOR t IN terms IF list_contains(lemmas, t) OR contains(folded, t)]) > 0 AS has_term,
           greatest(0, distance - CASE WHEN NOT has_term THEN 0
               WHEN regexp_matches(n.archivo, '^(definiciones|glosario)') THEN 0.6
               WHEN regexp_matches(n.archivo, '^(faq|politicas|instrucciones)') THEN 0.3 ELSE 0 END) AS adjusted
    FROM ({KNN_JOIN}) AS n JOIN ({_domain_gate_sql("preguntas_prueba")}) USING (id_pregunta)
    JOIN ({_LEMMATISED_PASSAGES}) USING (id_fragmento)
)
SELECT id_pregunta, (row_number() OVER (PARTITION BY id_pregunta ORDER BY adjusted, knn_rank))::INT AS new_rank,
       id_fragmento, knn_rank, distance, has_term, adjusted
FROM scored
"""

ANSWER_FROM_INDEX = f"""
WITH candidates AS ({LEXICAL_RERANK}),
winners AS (
    SELECT id_pregunta AS answers, id_fragmento, archivo, texto, distance,
           round(100 / (1 + greatest(distance, 0.01)))::INT AS confidence
    FROM candidates JOIN kb_indice USING (id_fragmento) WHERE adjusted <= if(has_term, 1.7, 1.15)
    QUALIFY new_rank = min(new_rank) OVER (PARTITION BY id_pregunta)
)
SELECT id_pregunta,
       CASE WHEN NOT searched THEN 'no_results' WHEN blocked THEN 'out_of_domain'
            WHEN answers IS NULL THEN 'below_threshold' ELSE 'answered' END AS status,
       winners.* EXCLUDE (answers),
       CASE status
           WHEN 'no_results' THEN 'No se encontró ningún pasaje para la pregunta.'
           WHEN 'out_of_domain' THEN 'La pregunta no trata de los temas de esta base de conocimiento.'
           WHEN 'below_threshold' THEN 'Ningún documento responde a la pregunta con suficiente certeza.'
           ELSE texto || chr(10) || chr(10) || 'Fuente: ' || archivo || ' (confianza: ' || confidence || '%)'
       END AS answer
FROM (SELECT *, id_pregunta IN (SELECT id_pregunta FROM candidates) AS searched FROM ({_domain_gate_sql("preguntas_prueba")}))
LEFT JOIN winners ON answers = id_pregunta AND NOT blocked
"""

RETRIEVAL_SCORECARD = f"""
SELECT tipo, count(*) AS total, count(*) FILTER ((tipo = 'dominio') = (status = 'answered')) AS passed,
       passed / total AS pass_rate, count(*) FILTER (status = 'answered') AS answered,
       count(*) FILTER (status = 'out_of_domain') AS out_of_domain,
       count(*) FILTER (status = 'below_threshold') AS below_threshold,
       count(*) FILTER (status = 'no_results') AS no_results
FROM preguntas_prueba JOIN ({ANSWER_FROM_INDEX}) USING (id_pregunta) WHERE tipo IN ('dominio', 'ruido') GROUP BY tipo
"""

THRESHOLD_SWEEP = f"""
WITH grid AS (
    SELECT term_limit, unnest([75, 95, 115, 135, 155]) AS plain_limit
    FROM (SELECT unnest([130, 150, 170, 190]) AS term_limit)
), answered AS (
    SELECT DISTINCT term_limit, plain_limit, id_pregunta, true AS cited
    FROM ({LEXICAL_RERANK}) JOIN ({_domain_gate_sql("preguntas_prueba")}) USING (id_pregunta)
    JOIN grid ON adjusted <= if(has_term, term_limit, plain_limit) / 100 WHERE NOT blocked
)
SELECT term_limit, plain_limit,
       count(*) FILTER (tipo = 'dominio') AS domain_total, count(cited) FILTER (tipo = 'dominio') AS domain_answered,
       count(*) FILTER (tipo = 'ruido') AS noise_total,
       count(*) FILTER (tipo = 'ruido' AND cited IS NULL) AS noise_refused
FROM grid LEFT JOIN preguntas_prueba ON true LEFT JOIN answered USING (term_limit, plain_limit, id_pregunta)
GROUP BY ALL
"""

RANKING_QUALITY = f"""
WITH rankings AS (SELECT unnest(['knn', 'reranked']) AS ranking),
firsts AS (
    SELECT ranking, id_pregunta, min(if(ranking = 'knn', knn_rank, new_rank)) FILTER (p.tema = q.tema) AS place
    FROM rankings JOIN preguntas_prueba AS q ON q.tema IS NOT NULL
    LEFT JOIN ({LEXICAL_RERANK}) USING (id_pregunta) LEFT JOIN kb_indice AS p USING (id_fragmento) GROUP BY ALL
)
SELECT ranking, count(id_pregunta) AS questions, count(*) FILTER (place <= 1) AS hits_at_1,
       count(*) FILTER (place <= 3) AS hits_at_3, count(*) FILTER (place <= 15) AS hits_at_15,
       coalesce(sum(1 / place), 0) / nullif(questions, 0) AS mrr
FROM rankings LEFT JOIN firsts USING (ranking) GROUP BY ranking
"""

KNOWLEDGE_GAPS = f"""
WITH asked AS (SELECT term, count(*) AS n FROM (SELECT unnest(terms) AS term FROM ({DOMAIN_GATE})) GROUP BY ALL)
SELECT forma AS term, coalesce(max(n), 0) AS questions, count(archivo) AS passages,
       count(DISTINCT archivo) AS file_count,
       count(*) FILTER (regexp_matches(archivo, '^(definiciones|glosario)')) AS glossary_passages,
       questions > 0 AND glossary_passages = 0 AS is_gap
FROM (FROM lexico WHERE clase = 'dominio') LEFT JOIN asked ON asked.term = forma
LEFT JOIN ({_LEMMATISED_PASSAGES}) ON list_contains(lemmas, forma) OR contains(folded, forma) GROUP BY forma
"""
