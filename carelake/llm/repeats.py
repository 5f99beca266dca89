"""Exact substring deduplication of a corpus using suffix arrays (Lee et al., 2022).

A "window" is a substring of the minimum match length. Suffixes are sharded so that identical windows are co-located:

1. A window's anchor is its minimizer (the smallest hash of its k-grams), so identical windows share an anchor.
   Consecutive windows with the same anchor form a "piece". A piece whose anchor occurs only once cannot repeat.
2. The remaining pieces are deduplicated, keeping their occurrence counts, and partitioned by anchor.
3. Each shard's suffix array is built by external induced sorting. Adjacent suffixes whose longest common prefix (LCP)
   reaches the minimum length identify the repeated windows.
4. Repeated windows are joined back to every occurrence of their piece and merged into spans per document.

Anchor hashes only route pieces to shards; repeats are confirmed by comparing bytes.
"""

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carelake.functions.text import quoted
from carelake.llm.arrays import each, batch_by_weight, find_runs, slices
from carelake.llm.induced_sort import Workspace, sort_suffixes
from carelake.llm.texts import text_bytes
from carelake.sources.scratch import materialize, new_scratch_path, scratch_scope
from carelake.sources.tables import write_parquet

_DOCUMENT_KEY_COLUMNS = ["document", "text_hash"]
_SCAN_BYTES = 1 << 16
_ROWS_PER_BATCH = 1 << 14
_MIN_SHARD_BYTES, _SHARD_BYTES = 64_000, 2_000_000
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_END, _SEPARATOR, _FIRST_BYTE = 0, 1, 2
_PIECE_DTYPE = np.dtype([("start", np.int64), ("copies", np.int64), ("digest", "V32")])


def find_repeated_spans(
    documents: DataFrame,
    min_bytes: int = 200,
    page_size: int = 1 << 20,
    skew_threshold: int = 100_000,
) -> DataFrame:
    """Return each row's `doc_id`, `n_bytes`, maximal repeated byte `spans` [start, stop) and remaining bytes (`kept`).

    A byte is repeated if it lies in a substring of `min_bytes` bytes that also occurs elsewhere, in the same text or
    another. All occurrences are marked, including the first, and duplicate rows match each other. Null text is treated
    as empty, null ids are preserved, and other columns are ignored. Empty input produces empty output.

    Task memory is about 200 bytes times `page_size`, regardless of shard size. Anchors with more than `skew_threshold`
    distinct pieces are split into individual windows. Neither setting affects the result.
    """

    @F.arrow_udf("binary")
    def remove_spans(contents: pa.Array, spans: pa.Array) -> pa.Array:
        return pa.array(
            map(b"".join, map(_slice_outside_spans, each(contents), each(spans))),
            pa.binary(),
        )

    with_spans = _with_repeated_spans(
        documents.select("doc_id", "text"), min_bytes, page_size, skew_threshold
    )
    content = text_bytes("row.text")
    n_bytes = F.length(content).cast("bigint").alias("n_bytes")
    return with_spans.select(
        "row.doc_id", n_bytes, "spans", remove_spans(content, "spans").alias("kept")
    )


def remove_repeated_spans(
    documents: DataFrame,
    min_bytes: int = 200,
    page_size: int = 1 << 20,
    skew_threshold: int = 100_000,
) -> DataFrame:
    """Remove the spans reported by find_repeated_spans() from `text`, preserving all other columns.

    Partial UTF-8 characters left at span boundaries are also removed. Documents whose entire text is repeated are
    dropped, while texts that were already null or empty are left unchanged.
    """

    @F.arrow_udf("string")
    def remove_spans(contents: pa.Array, spans: pa.Array) -> pa.Array:
        fragments = map(_slice_outside_spans, each(contents), each(spans))
        return pa.array(
            (
                "".join(part.decode(errors="ignore") for part in parts)
                for parts in fragments
            ),
            pa.string(),
        )

    with_spans = _with_repeated_spans(documents, min_bytes, page_size, skew_threshold)
    has_repeats = F.size("spans") > 0
    remaining = with_spans.filter(
        "NOT exists(spans, span -> span.stop - span.start = octet_length(row.text))"
    )
    udf_input = F.when(has_repeats, text_bytes("row.text")).otherwise(F.lit(b""))
    text = (
        F.when(has_repeats, remove_spans(udf_input, "spans"))
        .otherwise(F.col("row.text"))
        .alias("text")
    )
    return remaining.select(
        *(
            text if name == "text" else f"row.{quoted(name)}"
            for name in documents.columns
        )
    )


def _with_repeated_spans(
    documents: DataFrame, min_bytes: int, page_size: int, skew_threshold: int
) -> DataFrame:
    """Return each document as a `row` struct with its `spans`. The text hash disambiguates null or duplicate ids."""
    keyed = documents.select(
        F.coalesce(F.col("doc_id").cast("bigint"), F.lit(0)).alias("document"),
        F.xxhash64("text").alias("text_hash"),
        F.struct(*map(quoted, documents.columns)).alias("row"),
    )
    path = new_scratch_path(documents.sparkSession, "spans")
    with scratch_scope():
        pieces = _find_candidate_pieces(
            keyed.select(
                *_DOCUMENT_KEY_COLUMNS, text_bytes("row.text").alias("content")
            ),
            min_bytes,
        )
        distinct_pieces = pieces.groupBy("anchor", "digest", "piece").agg(
            F.count("*").alias("copies")
        )
        repeats = materialize(
            _find_repeats_in_pieces(
                materialize(distinct_pieces), min_bytes, page_size, skew_threshold
            )
        )
        ranges_agg = F.expr(
            "sort_array(collect_set(struct(offset + start AS start, offset + stop AS stop))) AS found"
        )
        doc_ranges = (
            pieces.join(repeats, "digest")
            .groupBy(*_DOCUMENT_KEY_COLUMNS)
            .agg(ranges_agg)
        )
        spans = write_parquet(
            doc_ranges.select(
                *_DOCUMENT_KEY_COLUMNS, _merge_ranges("found").alias("spans")
            ),
            path,
        )
    return keyed.join(spans, _DOCUMENT_KEY_COLUMNS, "left").select(
        "row", F.coalesce("spans", F.array()).alias("spans")
    )


def _find_candidate_pieces(texts: DataFrame, min_bytes: int) -> DataFrame:
    """Return every `piece` whose `anchor` occurs more than once, with its `digest`, document key and `offset`."""
    base_schema = "document bigint, text_hash bigint, offset int, anchor bigint"
    anchors = materialize(
        texts.mapInArrow(
            lambda batches: _scan_anchors(batches, min_bytes),
            f"{base_schema}, length int",
        )
    )
    repeated_anchors = materialize(
        anchors.groupBy("anchor").count().filter("count > 1").select("anchor")
    )
    locations_agg = F.expr(
        "sort_array(collect_set(struct(offset, anchor, length))) AS wanted"
    )
    candidates = materialize(
        anchors.join(repeated_anchors, "anchor")
        .groupBy(*_DOCUMENT_KEY_COLUMNS)
        .agg(locations_agg)
    )
    return materialize(
        texts.join(candidates, _DOCUMENT_KEY_COLUMNS).mapInArrow(
            _extract_pieces, f"{base_schema}, digest binary, piece binary"
        )
    )


def _find_repeats_in_pieces(
    pieces: DataFrame, min_bytes: int, page_size: int, skew_threshold: int
) -> DataFrame:
    """Return the byte ranges [start, stop) covered by repeated windows in each distinct piece."""
    agg_exprs = (
        "count(*) AS n",
        "sum(length(piece)) AS bytes",
        "min(copies) > 1 AS settled",
    )
    anchor_stats = materialize(pieces.groupBy("anchor").agg(*map(F.expr, agg_exprs)))
    pieces = materialize(pieces.join(anchor_stats.drop("bytes"), "anchor"))
    max_piece_count, n_bytes = (
        anchor_stats.filter("NOT settled")
        .agg(F.max("n"), F.sum("bytes"))
        .fillna(0)
        .first()
    )

    # If every piece of an anchor has duplicates, all of their windows repeat, so the suffix sort can be skipped.
    repeats = pieces.filter("settled").selectExpr(
        "digest", "0 AS start", "length(piece) AS stop"
    )
    if max_piece_count > skew_threshold:
        repeats = repeats.union(
            _find_repeats_by_window(
                pieces.filter(f"NOT settled AND n > {skew_threshold}"), min_bytes
            )
        )
    parallelism = pieces.sparkSession.sparkContext.defaultParallelism
    n_shards = max(
        n_bytes // _SHARD_BYTES + 1, min(n_bytes // _MIN_SHARD_BYTES, parallelism)
    )
    sharded = pieces.filter(f"NOT settled AND n <= {skew_threshold}").repartition(
        n_shards, "anchor"
    )
    workspace = Workspace(page_size)
    return repeats.union(
        sharded.mapInArrow(
            lambda batches: _find_repeats_in_shard(batches, min_bytes, workspace),
            repeats.schema,
        )
    )


def _find_repeats_by_window(pieces: DataFrame, min_bytes: int) -> DataFrame:
    """Find repeats for skewed anchors by exploding their pieces into windows, which spreads the work across tasks."""
    starts = F.explode(F.sequence(F.lit(0), F.length("piece") - min_bytes)).alias(
        "start"
    )
    windows = pieces.select("*", starts).withColumn(
        "bytes", F.substring("piece", F.col("start") + 1, min_bytes)
    )
    repeated = materialize(
        windows.groupBy("bytes")
        .agg(F.sum("copies").alias("places"))
        .filter("places > 1")
    )
    return windows.join(repeated, "bytes").selectExpr(
        "digest", "start", f"start + {min_bytes} AS stop"
    )


def _merge_ranges(ranges_col: str) -> Column:
    """Merge overlapping or adjacent ranges sorted by start. Stops are also sorted, as no two ranges share a window."""
    return F.expr(f"""
        zip_with(filter({ranges_col}, (r, i) -> i = 0 OR r.start > get({ranges_col}, i - 1).stop),
                 filter({ranges_col}, (r, i) -> coalesce(get({ranges_col}, i + 1).start > r.stop, true)),
                 (first, last) -> struct(first.start, last.stop))""")


def _slice_outside_spans(content: bytes, spans: list[dict]) -> list[bytes]:
    starts = [0, *(span["stop"] for span in spans)]
    stops = [*(span["start"] for span in spans), len(content)]
    return [content[start:stop] for start, stop in zip(starts, stops)]


def _extract_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        contents = [memoryview(content.as_buffer()) for content in batch["content"]]
        parent_rows = batch["wanted"].value_parent_indices()
        candidates = batch["wanted"].flatten()
        for part in slices(len(parent_rows), _ROWS_PER_BATCH):
            rows, (offsets, anchors, lengths) = (
                parent_rows[part],
                candidates[part].flatten(),
            )
            locations = zip(
                *(column.to_numpy().tolist() for column in (rows, offsets, lengths))
            )
            pieces = [
                bytes(contents[row][offset : offset + length])
                for row, offset, length in locations
            ]
            digests = [sha256(piece).digest() for piece in pieces]
            keys = {name: batch[name].take(rows) for name in _DOCUMENT_KEY_COLUMNS}
            yield pa.record_batch(
                keys
                | {
                    "offset": offsets,
                    "anchor": anchors,
                    "digest": digests,
                    "piece": pieces,
                }
            )


def _scan_anchors(
    batches: Iterator[pa.RecordBatch], min_bytes: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        chunks = (
            (row, part.start, content[part.start : part.stop + min_bytes - 1])
            for row, content in enumerate(each(batch["content"]))
            for part in slices(len(content) - min_bytes + 1, _SCAN_BYTES)
        )
        chunk_groups = batch_by_weight(chunks, lambda chunk: len(chunk[2]), _SCAN_BYTES)
        for results in batch_by_weight(
            (_split_by_anchor(group, min_bytes) for group in chunk_groups),
            lambda result: len(result[0]),
            _ROWS_PER_BATCH,
        ):
            rows, *columns = map(np.concatenate, zip(*results))
            keys = [batch[name].take(rows) for name in _DOCUMENT_KEY_COLUMNS]
            yield pa.record_batch(
                [*keys, *columns],
                [*_DOCUMENT_KEY_COLUMNS, "offset", "anchor", "length"],
            )


def _split_by_anchor(
    chunks: list[tuple[int, int, bytes]], min_bytes: int
) -> tuple[np.ndarray, ...]:
    """Split (row, offset, bytes) chunks into pieces and return each piece's row, offset, anchor and length."""
    rows, offsets, contents = zip(*chunks)
    hashes = np.frombuffer(b"".join(contents), np.uint8) + _HASH_MULTIPLIER
    kgram_size = 1
    while 2 * kgram_size <= min_bytes // 3:
        hashes = (
            hashes[:-kgram_size] * _HASH_MULTIPLIER + hashes[kgram_size:]
        ) * _HASH_MULTIPLIER
        hashes ^= hashes >> np.uint64(29)
        kgram_size *= 2
    anchors, n_covered = hashes, 1
    while step := min(n_covered, min_bytes - kgram_size + 1 - n_covered):
        anchors = np.minimum(anchors[:-step], anchors[step:])
        n_covered = n_covered + step

    is_start = np.append(True, anchors[1:] != anchors[:-1])
    bounds = np.cumsum([0, *map(len, contents)])
    # In periodic text, an anchor can slide out of the window and be replaced by an equal hash. Starting a new piece at
    # some of these positions bounds the piece length and records that the anchor occurs more than once.
    recurrences = 1 + np.flatnonzero(
        ~is_start[1:] & (anchors[:-1] == hashes[: len(anchors) - 1])
    )
    run_starts, _ = find_runs(
        anchors[recurrences],
        recurrences // min_bytes,
        np.searchsorted(bounds, recurrences, "right"),
    )
    is_start[recurrences[run_starts]] = is_start[bounds[:-1]] = True
    starts = np.flatnonzero(is_start)
    chunk_ids = np.searchsorted(bounds, starts, "right") - 1
    n_windows = (
        np.minimum(
            np.append(starts[1:], len(anchors)), bounds[chunk_ids + 1] - min_bytes + 1
        )
        - starts
    )
    starts, chunk_ids, n_windows = (
        values[n_windows > 0] for values in (starts, chunk_ids, n_windows)
    )
    doc_offsets = np.array(offsets)[chunk_ids] + starts - bounds[chunk_ids]
    lengths = n_windows + min_bytes - 1
    return (
        np.array(rows)[chunk_ids],
        doc_offsets.astype(np.int32),
        anchors[starts].view(np.int64),
        lengths.astype(np.int32),
    )


def _find_repeats_in_shard(
    batches: Iterator[pa.RecordBatch], min_bytes: int, workspace: Workspace
) -> Iterator[pa.RecordBatch]:
    text, pieces = _spill_shard(batches, workspace)
    if len(pieces) == 1:
        return
    suffix_array, lcp = sort_suffixes(text, _FIRST_BYTE + 256, min_bytes, workspace)
    is_repeated = workspace.zeros(len(text), bool)
    for part in workspace.pages(len(text)):
        ranks = part.start + np.flatnonzero(lcp[part] >= min_bytes)
        is_repeated[suffix_array[ranks]] = is_repeated[suffix_array[ranks - 1]] = True

    for part in slices(len(pieces) - 1, max(workspace.page // (8 * min_bytes), 1)):
        piece_batch = pieces[part]
        lengths = np.diff(pieces["start"][part.start : part.stop + 1])
        piece_ids = np.repeat(np.arange(len(piece_batch)), lengths)
        positions = piece_batch["start"][0] + np.arange(len(piece_ids))
        offsets = (positions - piece_batch["start"][piece_ids]).astype(np.int32)
        is_match = (is_repeated[positions] | (piece_batch["copies"] > 1)[piece_ids]) & (
            offsets + min_bytes < lengths[piece_ids]
        )
        run_starts, run_lengths = find_runs(is_match)
        run_starts, run_lengths = run_starts[is_match[run_starts]], run_lengths[
            is_match[run_starts]
        ].astype(np.int32)
        digests = pa.array(
            piece_batch["digest"][piece_ids[run_starts]].tolist(), pa.binary()
        )
        starts = offsets[run_starts]
        yield pa.record_batch(
            {
                "digest": digests,
                "start": starts,
                "stop": starts + run_lengths + min_bytes - 1,
            }
        )


def _spill_shard(
    batches: Iterator[pa.RecordBatch], workspace: Workspace
) -> tuple[np.ndarray, np.ndarray]:
    """Spill a shard to disk and memory-map its delimited text and piece metadata, each terminated by a sentinel."""
    with workspace.file() as text_file, workspace.file() as pieces_file:
        length = 0
        for batch in batches:
            contents = batch["piece"].to_pylist()
            bounds = np.cumsum([0, *map(len, contents)])
            symbols = np.frombuffer(b"".join(contents), np.uint8) + np.uint16(
                _FIRST_BYTE
            )
            np.insert(symbols, bounds[1:], _SEPARATOR).tofile(text_file)
            starts = length + bounds + np.arange(len(bounds))
            np.array(
                list(zip(starts, each(batch["copies"]), each(batch["digest"]))),
                _PIECE_DTYPE,
            ).tofile(pieces_file)
            length = starts[-1]
        np.array([_END], np.uint16).tofile(text_file)
        np.array([(length, 0, b"")], _PIECE_DTYPE).tofile(pieces_file)
        return np.asarray(np.memmap(text_file, np.uint16, "r")), np.asarray(
            np.memmap(pieces_file, _PIECE_DTYPE, "r")
        )
