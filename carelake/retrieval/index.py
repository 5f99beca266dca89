"""Persistent index of chunks, terms and embeddings, incrementally synced with a document folder."""

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.operators.neighbours import nearest_neighbours
from carelake.operators.sizing import repartition_if_small
from carelake.retrieval.chunks import chunk_texts
from carelake.retrieval.encoders import DEFAULT_ENCODER, Encoder, embed
from carelake.retrieval.terms import PLAIN_LEMMATISER, Lemmatiser, sorted_set
from carelake.schemas import Schema
from carelake.sources.parquet_table import ParquetTable
from carelake.sources.scratch import materialize

CHUNK_KEY = ("archivo", "chunk_no")
CHUNKS: Schema = {
    "archivo": "string",
    "chunk_no": "int",
    "texto": "string",
    "terms": "array<string>",
    "embedding": "array<float>",
}
_INDEX_SCHEMA: Schema = CHUNKS | {
    "fingerprint": "string",
    "lemmatiser": "string",
    "generation": "int",
    "kind": "string",
}
_CHUNK, _DELETION = "chunk", "deletion"


@dataclass(frozen=True)
class ChunkIndex:
    """A chunk index stored in a single Parquet table that is append-only between compactions.

    Each chunk row stores a fingerprint of its document and encoder, and a document with no chunks gets a placeholder
    row, so change detection needs no external state. A refresh appends the new chunks and a tombstone for each stale
    document in a single write. The table is compacted when the fraction of deleted rows and tombstones exceeds
    `max_deleted`.
    """

    spark: SparkSession
    path: str
    encoder: Encoder = DEFAULT_ENCODER
    lemmatise: Lemmatiser = PLAIN_LEMMATISER
    max_deleted: float = 0.2

    def chunks(self) -> DataFrame:
        """Return the active chunks, excluding placeholder rows."""
        return self._live().filter("chunk_no IS NOT NULL").select(*CHUNKS)

    def search(self, questions: DataFrame, k: int = 3) -> DataFrame:
        """Return the `k` nearest chunks for each non-blank question (id_pregunta, pregunta), with its embedding."""
        encoded = questions.select(
            "id_pregunta", embed(F.col("pregunta"), self.encoder).alias("embedding")
        )
        encoded = materialize(encoded).filter("embedding IS NOT NULL")
        chunks = self.chunks()
        pairs = materialize(
            nearest_neighbours(encoded, chunks.select(*CHUNK_KEY, "embedding"), k)
        )
        matches = pairs.join(chunks.select(*CHUNK_KEY, "texto"), list(CHUNK_KEY)).join(
            encoded, "id_pregunta"
        )
        question_embedding = F.col("embedding").alias("question_embedding")
        return matches.select(
            "id_pregunta",
            "knn_rank",
            *CHUNK_KEY,
            "texto",
            "distance",
            question_embedding
        )

    def sync(self, documents: DataFrame) -> DataFrame:
        """Sync the index with the documents (archivo, texto), embedding only those that are new or changed.

        If the lemmatiser has changed, all terms are recomputed from the stored text. Returns each file's `outcome`
        (added, replaced, removed or kept) and its chunk counts before and after the sync.
        """
        fingerprint = F.sha2(F.concat_ws("\n", F.lit(self.encoder.name), "texto"), 256)
        current = documents.select("archivo", "texto", fingerprint.alias("fingerprint"))
        if self._table.exists():
            changes = self._refresh(current)
        else:
            self._table.overwrite(self._encoded(current, generation=0))
            changes = documents.selectExpr(
                "archivo", "'added' AS outcome", "0L AS chunks_before"
            )
        chunk_counts = (
            self.chunks().groupBy("archivo").agg(F.count("*").alias("chunks_after"))
        )
        return changes.join(chunk_counts, "archivo", "left").fillna(0)

    def _refresh(self, current: DataFrame) -> DataFrame:
        active_rows = self._live()
        changes = materialize(_detect_document_changes(active_rows, current))
        n_stored, generation = (
            self._table.read()
            .selectExpr("count(*)", "coalesce(max(generation) + 1, 0)")
            .first()
        )
        is_unchanged = F.col("outcome") == "kept"
        n_changed, n_stale_terms, n_unchanged_rows = changes.agg(
            F.count_if(~is_unchanged),
            F.count_if(is_unchanged & (F.col("lemmatiser") != self.lemmatise.name)),
            F.sum(F.when(is_unchanged, F.greatest("chunks_before", F.lit(1)))),
        ).first()

        changed = changes.filter(~is_unchanged)
        new_chunks = self._encoded(
            current.join(changed, "archivo", "left_semi"), generation
        )
        if n_stale_terms or (
            n_changed and (n_unchanged_rows or 0) < (1 - self.max_deleted) * n_stored
        ):
            unchanged = active_rows.join(changed, "archivo", "left_anti")
            self._table.overwrite(
                new_chunks.unionByName(
                    self._with_terms(unchanged) if n_stale_terms else unchanged
                )
            )
        elif n_changed:
            tombstones = changed.filter("outcome <> 'added'").select(
                "archivo", "generation", F.lit(_DELETION).alias("kind")
            )
            self._table.append(
                new_chunks.unionByName(tombstones, allowMissingColumns=True)
            )
        return changes.select("archivo", "outcome", "chunks_before")

    @cached_property
    def _table(self) -> ParquetTable:
        return ParquetTable(
            self.spark, self.path, _INDEX_SCHEMA, "kind", spread_by="archivo"
        )

    def _live(self) -> DataFrame:
        stored = self._table.read()
        chunks, tombstones = (
            stored.filter(F.col("kind") == kind) for kind in (_CHUNK, _DELETION)
        )
        if not self._table.has_partition(_DELETION):
            return chunks
        return chunks.join(
            materialize(tombstones.select("archivo", "generation")),
            ["archivo", "generation"],
            "left_anti",
        )

    def _encoded(self, documents: DataFrame, generation: int) -> DataFrame:
        exploded_chunks = F.posexplode_outer(chunk_texts(F.col("texto"))).alias(
            "chunk_no", "texto"
        )
        chunks = self._with_terms(
            repartition_if_small(documents).select(
                "archivo", "fingerprint", exploded_chunks
            )
        )
        embedding = embed(F.col("texto"), self.encoder)
        return chunks.withColumns(
            {
                "embedding": embedding,
                "generation": F.lit(generation),
                "kind": F.lit(_CHUNK),
            }
        )

    def _with_terms(self, chunks: DataFrame) -> DataFrame:
        term_columns = {
            "terms": sorted_set("lemmas"),
            "lemmatiser": F.lit(self.lemmatise.name),
        }
        return self.lemmatise(chunks, "texto").withColumns(term_columns).drop("lemmas")


def _detect_document_changes(stored: DataFrame, current: DataFrame) -> DataFrame:
    indexed = (
        stored.groupBy("archivo", "fingerprint", "lemmatiser", "generation")
        .agg(F.count("chunk_no").alias("chunks_before"))
        .withColumnRenamed("fingerprint", "stored_fingerprint")
    )
    return indexed.join(current.drop("texto"), "archivo", "full").selectExpr(
        "archivo",
        """CASE WHEN stored_fingerprint IS NULL THEN 'added'
                WHEN fingerprint IS NULL THEN 'removed'
                WHEN fingerprint <> stored_fingerprint THEN 'replaced'
                ELSE 'kept' END AS outcome""",
        "coalesce(chunks_before, 0) AS chunks_before",
        "lemmatiser",
        "generation",
    )
