"""Split Markdown into self-contained chunks, each including its section heading."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carelake.functions.text import collapse_spaces, strip

MIN_CHUNK_LENGTH = 16

# Matches the start of a list item or a question.
_ITEM_START = r"[*-] |[¿•]|\p{Nd}\.[^\n]"
_HEADING_LINE = r"\A#[^\n]*"


def chunk_texts(text: Column) -> Column:
    """Split Markdown text into an ordered array of chunks.

    Text is split into sections at headings, then into chunks at blank lines and list items. Each chunk is
    prefixed with its heading unless it already starts with it. Chunks that are still too short are dropped.
    """
    stripped = F.array_join(F.transform(F.split(text, "\n"), strip), "\n")
    sections = F.transform(F.split(stripped, r"\n(?=#)"), _split_heading_and_body)
    chunks = F.flatten(F.transform(sections, _chunk_section))
    return F.transform(
        F.filter(chunks, lambda chunk: F.length(chunk) >= MIN_CHUNK_LENGTH),
        collapse_spaces,
    )


def markdown_chunks(documents: DataFrame) -> DataFrame:
    """Explode documents into chunks (archivo, chunk_no, texto), numbered from 0 per document, without a shuffle."""
    return documents.select(
        "archivo", F.posexplode(chunk_texts(F.col("texto"))).alias("chunk_no", "texto")
    )


def _split_heading_and_body(section: Column) -> Column:
    heading = F.btrim(F.regexp_extract(section, _HEADING_LINE, 0), F.lit("# "))
    return F.struct(
        heading.alias("heading"),
        F.regexp_replace(section, _HEADING_LINE, "").alias("body"),
    )


def _chunk_section(section: Column) -> Column:
    heading = section["heading"]

    def join_lines(block: Column) -> Column:
        return F.trim(F.replace(block, F.lit("\n"), F.lit(" ")))

    def prepend_heading(chunk: Column) -> Column:
        return F.when(chunk.startswith(heading), chunk).otherwise(
            F.concat_ws(": ", heading, chunk)
        )

    blocks = F.split(section["body"], rf"\n\n+|\n(?={_ITEM_START})")
    return F.transform(
        F.array_remove(F.transform(blocks, join_lines), ""), prepend_heading
    )
