"""Reader for the knowledge base, a folder of Markdown files in mixed encodings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.session import apply_defaults
from carelake.sources.filesystem import FileSystem, for_each_file
from carelake.sources.scratch import new_scratch_path


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Read and decode the top-level Markdown files in a file system folder."""
    fs = FileSystem(apply_defaults(spark), folder)
    listing = _list_top_level_files(spark, folder)
    # Spark readers skip files whose names start with an underscore, so read those from renamed copies.
    if hidden_files := [
        name
        for name in fs.names_under(folder, "_*.md")
        if fs.is_file(f"{folder}/{name}")
    ]:
        staging_dir = new_scratch_path(spark, "documents")
        for_each_file(
            lambda name: fs.copy(f"{folder}/{name}", f"{staging_dir}/x{name}"),
            hidden_files,
        )
        hidden_listing = _list_top_level_files(spark, staging_dir).withColumn(
            "ruta", F.substr("ruta", F.lit(2))
        )
        listing = listing.filter(~F.col("ruta").startswith("_")).union(hidden_listing)
    return decode_documents(listing)


def decode_documents(listing: DataFrame) -> DataFrame:
    """Decode a file listing (ruta, contenido) into documents (archivo, encoding, texto).

    Only non-empty, top-level `.md` files are kept, excluding dotfiles. Files that are not entirely valid UTF-8
    fall back to Latin-1, so decoding never fails. Line endings are normalised to LF.
    """
    path = F.col("ruta")
    is_document = (
        path.endswith(".md")
        & ~path.contains("/")
        & ~path.startswith(".")
        & (F.length("contenido") > 0)
    )
    utf8_text = F.col("contenido").cast("string")
    is_utf8 = F.is_valid_utf8(utf8_text)
    text = F.when(is_utf8, utf8_text).otherwise(F.decode("contenido", "ISO-8859-1"))
    return listing.filter(is_document).select(
        path.alias("archivo"),
        F.when(is_utf8, "utf-8").otherwise("latin-1").alias("encoding"),
        F.regexp_replace(text, r"\r\n?", "\n").alias("texto"),
    )


def _list_top_level_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return the name and binary content of each top-level Markdown file.

    Recursive lookup is enabled only to disable partition discovery. Files in subfolders are never opened.
    """
    files = spark.read.load(
        folder, "binaryFile", pathGlobFilter="*.md", recursiveFileLookup=True
    )
    top_level_pattern = rf"\A[^:]+:(//[^/]*)?(/[^/]+){{{FileSystem(spark, folder).depth(folder) + 1}}}\z"
    listing = files.filter(F.col("_metadata.file_path").rlike(top_level_pattern))
    return listing.selectExpr(
        "substring_index(path, '/', -1) AS ruta", "content AS contenido"
    )
