"""Document fingerprints: bottom-k sketches of word shingles, made with built-in functions only.

A sketch holds the k least distinct shingle hashes in ascending order, which is a uniform sample of the shingles. The
sketch of a union follows from the sketches of its parts (Broder, "On the resemblance and containment of documents",
1997; Beyer et al., "On synopses for distinct-value estimation under multiset operations", 2007).
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_intersect,
    array_join,
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    concat,
    explode_outer,
    get,
    greatest,
    lit,
    lpad,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from changefeed.functions.evaluation import let, once
from changefeed.llm.expressions import words
from changefeed.operators.ranking import top_n_per_group

_MAX_HASH = 2**63 - 1

# A long text is sketched in parts of this many shingles, so that its hashes are never all held and sorted at once.
_PART_SHINGLES = 4096


@dataclass(frozen=True)
class BottomK:
    """A family of sketches that can be merged and compared with each other.

    A text with fewer words than a shingle is one shingle. One without words, or a null one, has the empty sketch. Equal
    texts have equal sketches. Estimates are exact while the sets have fewer than ``k`` shingles, and beyond that their
    error is about 1 / sqrt(k).
    """

    k: int = 128
    shingle_words: int = 5

    def __post_init__(self) -> None:
        if self.k < 2 or self.shingle_words < 1:
            raise ValueError(
                "a sketch needs room for two hashes, and a shingle needs a word"
            )

    def with_sketch(
        self, docs: DataFrame, text: str = "text", name: str = "sketch"
    ) -> DataFrame:
        """Add the sketch of a text column to every row, in place of any column called ``name``. Nothing is shuffled."""
        return docs.withColumn(name, once(let(words(col(text)), self._of_words)))

    def merge(self, *sketches: Column) -> Column:
        """The sketch of all shingles that are behind any of the sketches."""
        return F.slice(sort_array(array_distinct(concat(*sketches))), 1, self.k)

    def merge_groups(
        self, rows: DataFrame, keys: Sequence[str], sketch: str = "sketch"
    ) -> DataFrame:
        """One merged sketch per group, such as the chapters of a book or a whole source.

        Every task passes on at most ``k`` hashes of a group, however many of its rows it holds.
        """
        hashes = rows.select(
            struct(*keys).alias("group"), explode_outer(sketch).alias("hash")
        ).distinct()
        least = top_n_per_group(hashes, ["group"], [asc_nulls_last("hash")], self.k)
        merged = least.groupBy("group").agg(
            sort_array(collect_list("hash")).alias("merged")
        )
        return merged.select("group.*", col("merged").alias(sketch))

    def resemblance(self, one: Column, other: Column) -> Column:
        """The share of all shingles of two texts that both have; 1 if neither has any."""
        shared = array_intersect(one, other)
        return let(
            self.merge(one, other), lambda sample: _containment_ratio(sample, shared)
        )

    def containment(self, part: Column, whole: Column) -> Column:
        """The share of the shingles of ``part`` that ``whole`` has too; 1 if ``part`` has none.

        Only hashes up to the last one of a full sketch can be looked up in it. If that leaves none, because ``whole``
        is very much larger, the result is null.
        """
        horizon = coalesce(get(whole, self.k - 1), lit(_MAX_HASH))

        def estimate(sample: Column) -> Column:
            return when(
                (size(sample) > 0) | (size(part) == 0),
                _containment_ratio(sample, whole),
            )

        return let(F.filter(part, lambda value: value <= horizon), estimate)

    def distinct_shingles(self, sketch: Column) -> Column:
        """The number of distinct shingles, judged by how little of the hash range the k least ones take up."""
        covered = get(sketch, self.k - 1) / 2.0**64 + 0.5
        return coalesce(
            try_divide(lit(self.k - 1), covered), size(sketch).cast("double")
        )

    def _of_words(self, tokens: Column) -> Column:
        last = greatest(size(tokens) - self.shingle_words + 1, lit(1))
        empty = array().cast("array<long>")

        def with_part(sketch: Column, first: Column) -> Column:
            starts = sequence(first, F.least(first + _PART_SHINGLES - 1, last))
            hashes = transform(
                starts,
                lambda start: xxhash64(F.slice(tokens, start, self.shingle_words)),
            )
            return self.merge(sketch, hashes)

        parts = sequence(lit(1), last, lit(_PART_SHINGLES))
        return when(size(tokens) > 0, aggregate(parts, empty, with_part)).otherwise(
            empty
        )


def sketch_to_hex(sketch: Column) -> Column:
    """A sketch as 16 hexadecimal digits per hash."""
    return array_join(transform(sketch, lambda value: lpad(F.hex(value), 16, "0")), "")


def _containment_ratio(sample: Column, hashes: Column) -> Column:
    return coalesce(
        try_divide(size(array_intersect(sample, hashes)), size(sample)), lit(1.0)
    )
