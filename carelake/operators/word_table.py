"""Dictionary lookups for every element of an array column."""

from dataclasses import dataclass
from functools import cached_property, reduce
from hashlib import md5
from itertools import chain
from operator import xor

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelake.functions.text import to_sql_literals
from carelake.operators.joins import lookup_join


@dataclass(frozen=True)
class WordTable:
    """A lookup table mapping each unique word to a replacement `value`; a null value drops the word.

    Tables with up to `inline_limit` entries are inlined as SQL literals to avoid a shuffle. Larger tables are
    joined instead, with the same results.
    """

    entries: DataFrame
    inline_limit: int = 2000

    def translate(self, df: DataFrame, input_col: str, output_col: str) -> DataFrame:
        """Set `output_col` to the array `input_col` with matched words replaced and unmatched words unchanged."""
        return self._replace(df, input_col, output_col, unlisted="word")

    def select_listed(
        self, df: DataFrame, input_col: str, output_col: str
    ) -> DataFrame:
        """Set `output_col` to the values of the matched words in the array `input_col`, preserving order."""
        return self._replace(df, input_col, output_col, unlisted="string(NULL)")

    def find_in_text(self, df: DataFrame, text: str, output_col: str) -> DataFrame:
        """Set `output_col` to the values of the words that are substrings of `text`, ignoring word boundaries."""
        if self._inlined is not None:
            substrings = f"filter(array({to_sql_literals([*self._inlined, ''])}), word -> contains({text}, word))"
        else:
            lengths = ", ".join(
                str(row[0])
                for row in self.entries.select(F.length("word")).distinct().collect()
            )
            ngrams = f"regexp_extract_all({text}, concat('(?s)(?=(.{{', size, '}}))'))"
            substrings = f"array_distinct(flatten(transform(array({lengths}), size -> {ngrams})))"
        return self.select_listed(
            df.withColumn(output_col, F.expr(substrings)), output_col, output_col
        )

    def digest(self) -> int:
        """Return an order-independent checksum of the entries."""
        if self._inlined is None:
            hash_sql = (
                "bigint(conv(left(md5(concat_ws('=', word, value)), 15), 16, 10))"
            )
            return self.entries.selectExpr(f"bit_xor({hash_sql})").first()[0]
        texts = (
            word if value is None else f"{word}={value}"
            for word, value in self._inlined.items()
        )
        return reduce(
            xor, (int(md5(text.encode()).hexdigest()[:15], 16) for text in texts), 0
        )

    @cached_property
    def _inlined(self) -> dict[str, str | None] | None:
        head = self.entries.select("word", "value").head(self.inline_limit + 1)
        return dict(head) if len(head) <= self.inline_limit else None

    def _replace(
        self, df: DataFrame, input_col: str, output_col: str, unlisted: str
    ) -> DataFrame:
        if self._inlined is None:
            return self._replace_by_join(df, input_col, output_col, unlisted)
        changed = {
            word: value
            for word, value in self._inlined.items()
            if value not in (word, None)
        }
        # Map literal lookups are linear scans, so guard them with hash-based IN checks and look up only changed words.
        branches = {
            f"map({to_sql_literals(chain.from_iterable(changed.items()))})[word]": list(
                changed
            ),
            "word": [word for word, value in self._inlined.items() if value == word],
            "string(NULL)": [
                word for word, value in self._inlined.items() if value is None
            ],
        }
        replacement = unlisted
        for value_sql, words in branches.items():
            if words and value_sql != unlisted:
                replacement = f"if(word IN ({to_sql_literals(words)}), {value_sql}, {replacement})"
        return df.withColumn(
            output_col,
            F.expr(f"array_compact(transform({input_col}, word -> {replacement}))"),
        )

    def _replace_by_join(
        self, df: DataFrame, input_col: str, output_col: str, unlisted: str
    ) -> DataFrame:
        keyed = df.withColumn("_digest", F.sha2(F.to_json(input_col), 256))
        words = keyed.dropDuplicates(["_digest"]).selectExpr(
            "_digest", f"posexplode({input_col}) AS (place, word)"
        )
        replaced = (
            words.join(
                self.entries.selectExpr("word", "value", "true AS listed"),
                "word",
                "left",
            )
            .selectExpr("_digest", "place", f"if(listed, value, {unlisted}) AS value")
            .filter("value IS NOT NULL")
            .groupBy("_digest")
            .agg(
                F.expr(
                    "sort_array(collect_list(struct(place, value))).value AS _values"
                )
            )
        )
        joined = lookup_join(keyed, replaced, ["_digest"])
        return joined.withColumn(output_col, F.expr("coalesce(_values, array())")).drop(
            "_digest", "_values"
        )
