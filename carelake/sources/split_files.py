"""Parallel reader for text files whose records can contain the delimiter that Spark splits on.

A task cannot know whether its split starts inside a quoted field or a nested value. The first pass therefore scans each
split speculatively from both quote states, and chaining the state transitions gives each split's actual initial state
and first record number. The second pass assembles and parses records within each split. Only the few records that span
split boundaries are shuffled.
"""

from abc import ABC, abstractmethod
from collections.abc import Callable, Iterable, Iterator
from itertools import chain, groupby
from operator import itemgetter
from typing import NamedTuple
from urllib.parse import unquote

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from carelake.session import apply_defaults

# Arguments: file name, file layout, a batch of raw records, their record numbers, and the file's last record number.
Parser = Callable[[str, list[str], pa.Array, np.ndarray, int], pa.Table]


class RecordGrammar(ABC):
    """Defines how a file format is tokenized and which tokens start a record."""

    delimiter: str
    # SQL expression that restores the delimiter stripped from the token in `value`.
    restored: str

    @abstractmethod
    def layout(self, file: str, header: bytes) -> list[str] | None:
        """Infer the file's layout from its leading tokens, or return None if more input is needed."""

    @abstractmethod
    def scan(
        self, tokens: pa.Array, quoted: bool
    ) -> tuple[np.ndarray, np.ndarray, bool]:
        """Return a mask of candidate record starts, the nesting depths, and whether the input ends inside quotes.

        There is one depth before each token and one after the last.
        """


class _SplitTransition(NamedTuple):
    """The change in parser state across a split. Its records, if any, start at relative depth `lowest`."""

    quoted: bool
    depth: int = 0
    lowest: int = 0
    records: int = 0
    opens_at_once: bool | None = None


class _SplitContext(NamedTuple):
    """A split's initial parser state and the record numbers that span its boundaries."""

    quoted: bool
    depth: int
    records_before: int
    shared: list[int]


_TRANSITION_TYPE = pa.struct(
    zip(
        _SplitTransition._fields,
        (pa.bool_(), pa.int64(), pa.int64(), pa.int64(), pa.bool_()),
    )
)
_SPLIT_TYPE = pa.struct(
    {
        "file": pa.string(),
        "start": pa.int64(),
        "length": pa.int64(),
        "courses": pa.list_(_TRANSITION_TYPE),
    }
)
_SUMMARY_SCHEMA = pa.schema({"split": _SPLIT_TYPE, "layout": pa.list_(pa.string())})


class SplitFiles:
    """Reads the files at a path, numbering records by path and offset. `layouts` covers each non-empty file."""

    def __init__(self, spark: SparkSession, path: str, grammar: RecordGrammar):
        self._grammar = grammar
        self._pieces = (
            apply_defaults(spark)
            .read.text(path, lineSep=grammar.delimiter, recursiveFileLookup=True)
            .selectExpr(
                "_metadata.file_path AS file",
                "_metadata.file_block_start AS start",
                "_metadata.file_block_length AS length",
                f"binary(make_valid_utf8({grammar.restored})) AS piece",
            )
        )
        self.layouts: dict[str, list[str]] = {}
        self._entries: dict[tuple, tuple] = {}
        self._last_numbers: dict[str, int] = {}
        self._chain(self._summaries())

    def parsed(self, parser: Parser, schema: StructType | str) -> DataFrame:
        """Apply `parser` to all records after each file's header and return the resulting rows."""
        grammar = self._grammar
        sc = self._pieces.sparkSession.sparkContext
        read_plan = sc.broadcast((self._entries, self.layouts, self._last_numbers))

        def iter_records(
            batches: Iterator[pa.RecordBatch], spanning: bool
        ) -> Iterator[tuple[tuple, pa.Array, np.ndarray]]:
            for split, _, chunks in _read_splits(grammar, batches):
                if split not in read_plan.value[0]:
                    raise RuntimeError(
                        f"{split[0]} or the size of splits has changed since the file was opened."
                    )
                context = _SplitContext(*read_plan.value[0][split])
                for texts, numbers in _assemble_records(grammar, chunks, context):
                    is_spanning = np.isin(numbers, context.shared)
                    if (
                        mask := (
                            is_spanning
                            if spanning
                            else ~is_spanning & (numbers > context.records_before)
                        )
                    ).any():
                        yield split, texts.filter(mask), numbers[mask]

        def parse_records(
            file: str, texts: pa.Array, numbers: np.ndarray
        ) -> list[pa.RecordBatch]:
            _, layouts, last_numbers = read_plan.value
            return parser(
                file, layouts[file], texts, numbers, last_numbers[file]
            ).to_batches()

        def parse_complete_records(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for (file, _, _), texts, numbers in iter_records(batches, spanning=False):
                yield from parse_records(file, texts, numbers)

        def extract_fragments(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for (file, start, _), texts, numbers in iter_records(
                batches, spanning=True
            ):
                split_columns = {
                    "file": [file] * len(texts),
                    "start": [start] * len(texts),
                }
                yield pa.record_batch(
                    split_columns | {"number": numbers, "text": texts}
                )

        def reassemble_and_parse(fragments: pa.Table) -> pa.Table:
            text = pa.array([b"".join(fragments.sort_by("start")["text"].to_pylist())])
            return pa.Table.from_batches(
                parse_records(
                    fragments["file"][0].as_py(),
                    text,
                    fragments["number"][:1].to_numpy(),
                )
            )

        complete_df = self._pieces.mapInArrow(parse_complete_records, schema)
        offsets = {
            str(start)
            for (_, start, _), context in self._entries.items()
            if _SplitContext(*context).shared
        }
        if not offsets:
            return complete_df
        tokens_df = self._pieces.where(f"start IN ({', '.join(offsets)})")
        fragments_df = tokens_df.mapInArrow(
            extract_fragments, "file string, start bigint, number bigint, text binary"
        )
        return complete_df.union(
            fragments_df.groupBy("number").applyInArrow(reassemble_and_parse, schema)
        )

    def _summaries(self) -> list[tuple]:
        """Collect a small summary per split, sorted by file and offset. Each distinct layout is transferred once."""
        grammar = self._grammar

        def summarize_splits(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for split, layout, chunks in _read_splits(grammar, batches):
                transitions = [
                    _SplitTransition(quoted=False),
                    _SplitTransition(quoted=True),
                ][: 2 if split[1] else 1]
                for tokens in chunks:
                    transitions = [
                        _update_transition(grammar, transition, tokens)
                        for transition in transitions
                    ]
                yield pa.record_batch(
                    [[(*split, transitions)], [layout]], _SUMMARY_SCHEMA
                )

        summaries_df = self._pieces.mapInArrow(
            summarize_splits, from_arrow_schema(_SUMMARY_SCHEMA)
        )
        splits_by_layout = (
            summaries_df.groupBy("layout").agg(F.collect_list("split")).collect()
        )
        return sorted(
            (*split, layout) for layout, splits in splits_by_layout for split in splits
        )

    def _chain(self, summaries: list[tuple]) -> None:
        split_states = {}
        spanning_records = set()
        record_count = 0
        for file, splits in groupby(summaries, itemgetter(0)):
            quoted = False
            depth = 0
            records_before_file = record_count
            for _, start, length, transitions, layout in splits:
                transition, records_before = (
                    _SplitTransition(*transitions[quoted]),
                    record_count,
                )
                if layout is not None:
                    self.layouts[file] = layout
                if transition.records and (
                    file not in self.layouts or depth + transition.lowest < 0
                ):
                    raise ValueError(
                        f"{file} is malformed before byte {start + length}."
                    )
                if records_before > records_before_file and (
                    depth or transition.opens_at_once is False
                ):
                    spanning_records.add((file, records_before))
                record_count += (
                    transition.records if depth + transition.lowest == 0 else 0
                )
                split_states[file, start, length] = (
                    quoted,
                    depth,
                    records_before,
                    record_count,
                )
                quoted = transition.quoted
                depth = depth + transition.depth
            self._last_numbers[file] = record_count
        for split, (quoted, depth, records_before, last) in split_states.items():
            self._entries[split] = (
                quoted,
                depth,
                records_before,
                [
                    n
                    for n in (records_before, last)
                    if (split[0], n) in spanning_records
                ],
            )


def concat_bytes(values: pa.Array) -> bytes:
    """Concatenate an array of binary values into a single bytes object."""
    return _join_tokens(values, [])[0].as_py()


def _read_splits(
    grammar: RecordGrammar, batches: Iterable[pa.RecordBatch]
) -> Iterator[tuple[tuple, list | None, Iterator]]:
    """Yield each split's (file, start, length), the layout if it starts a file, and its remaining tokens in chunks."""

    def slice_by_split(batch: pa.RecordBatch) -> Iterator[tuple[tuple, pa.Array]]:
        run_ends = np.union1d(
            *(
                pc.run_end_encode(batch[name]).run_ends.to_numpy()
                for name in ("file", "start")
            )
        )
        for run_start, run_end in zip([0, *run_ends], run_ends):
            file, start, length = (
                batch[name][run_start].as_py() for name in ("file", "start", "length")
            )
            yield (unquote(file), start, length), batch["piece"][run_start:run_end]

    for split, group in groupby(
        chain.from_iterable(map(slice_by_split, batches)), itemgetter(0)
    ):
        chunks = map(itemgetter(1), group)
        layout, chunks = (
            (None, chunks) if split[1] else _extract_layout(grammar, split[0], chunks)
        )
        yield split, layout, filter(len, chunks)


def _extract_layout(
    grammar: RecordGrammar, file: str, chunks: Iterator[pa.Array]
) -> tuple[list[str] | None, Iterable[pa.Array]]:
    header = b""
    for tokens in chunks:
        for position, token in enumerate(tokens, start=1):
            header += token.as_py()
            if (layout := grammar.layout(file, header)) is not None:
                return layout, chain([tokens[position:]], chunks)
    if header.strip():
        raise ValueError(f"The header of {file} does not end.")
    return None, []


def _update_transition(
    grammar: RecordGrammar, transition: _SplitTransition, tokens: pa.Array
) -> _SplitTransition:
    can_start_record, depths, quoted = grammar.scan(tokens, transition.quoted)
    start_depths = transition.depth + depths[:-1][can_start_record]
    min_depth = int(
        start_depths.min(
            initial=transition.lowest if transition.records else np.iinfo(np.int32).max
        )
    )
    record_count = int((start_depths == min_depth).sum()) + (
        transition.records if min_depth == transition.lowest else 0
    )
    starts_at_boundary = (
        bool(can_start_record[0])
        if transition.opens_at_once is None
        else transition.opens_at_once
    )
    return _SplitTransition(
        quoted,
        transition.depth + int(depths[-1]),
        min_depth,
        record_count,
        starts_at_boundary,
    )


def _assemble_records(
    grammar: RecordGrammar, chunks: Iterator[pa.Array], context: _SplitContext
) -> Iterator[tuple[pa.Array, np.ndarray]]:
    """Yield a split's record texts and numbers, starting with the (possibly empty) tail of the preceding record."""
    (quoted, depth, record_number, _), buffer = context, []
    for tokens in chunks:
        can_start_record, depths, quoted = grammar.scan(tokens, quoted)
        texts = _join_tokens(
            tokens, np.flatnonzero(can_start_record & (depth + depths[:-1] == 0))
        )
        buffer.append(texts[0].as_py())
        if num_starts := len(texts) - 1:
            yield pa.concat_arrays(
                [pa.array([b"".join(buffer)]), texts[1:-1]]
            ), record_number + np.arange(num_starts)
            buffer = [texts[-1].as_py()]
        depth = depth + depths[-1]
        record_number = record_number + num_starts
    yield pa.array([b"".join(buffer)]), np.array([record_number])


def _join_tokens(tokens: pa.Array, start_indices: np.ndarray | list[int]) -> pa.Array:
    offsets = np.concatenate([[0], start_indices, [len(tokens)]]).astype(np.int32)
    return pc.binary_join(pa.ListArray.from_arrays(offsets, tokens), b"")
