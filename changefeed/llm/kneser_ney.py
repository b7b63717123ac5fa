"""An interpolated modified Kneser-Ney model of byte n-grams, stored in sharded tables (Chen and Goodman, 1998).

A byte-level model needs no word segmentation and has no out-of-vocabulary tokens in any language. Each n-gram is packed
losslessly into one integer, last byte least significant, so a bit shift gives its context and a bit mask its suffixes.

Only distinct n-grams are joined to the model, so frequent n-grams do not skew the joins. The two lowest orders have at
most 256 contexts and are broadcast. A context has at most 255 continuations, which are stored in one row.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_list,
    get,
    least,
    lit,
    map_from_entries,
    shiftright,
    struct,
    try_element_at,
)

from changefeed.llm.expressions import sanitize_text
from changefeed.llm.workers import prepare_workers, slice_texts
from changefeed.operators.stacking import union_by_name
from changefeed.sources.scratch import materialize

ORDER = 5

# End-of-text and start-of-text markers, using bytes that never occur in UTF-8. Every symbol but START can be predicted.
END, START = b"\xfe", b"\xff"
SYMBOLS = 255

# Discounts for counts of 1, 2 and 3 or more, used when an order has too few n-grams to estimate its own.
_FALLBACK_DISCOUNTS = (0.5, 1.0, 1.5)
_BYTES_AT_ONCE = 2**22


@dataclass(frozen=True)
class KneserNey:
    """A trained Kneser-Ney language model.

    Attributes:
        counts: the frequency of each highest-order ``gram`` in the training texts.
        contexts: per ``order`` and ``context``, the ``total`` count, the discount mass passed to the next lower
            order (``freed``), and the discounted count of each next byte (``kept``).
    """

    order: int
    counts: DataFrame
    contexts: DataFrame

    def probabilities(self, grams: DataFrame) -> DataFrame:
        """Return the conditional ``probability`` of each distinct ``gram``'s last byte, using one join per order."""
        scored = grams.select("gram", lit(1 / SYMBOLS).alias("probability"))
        discounted_count = coalesce(try_element_at("kept", _suffix(1)), lit(0.0))
        interpolated = coalesce(
            (discounted_count + col("freed") * col("probability")) / col("total"),
            "probability",
        )
        for order in range(1, self.order + 1):
            contexts = self.contexts.filter(col("order") == order)
            keyed_grams = scored.withColumn("context", shiftright(_suffix(order), 8))
            joined = keyed_grams.join(
                broadcast(contexts) if order <= 2 else contexts, "context", "left"
            )
            scored = joined.select("gram", interpolated.alias("probability"))
        return scored


def train_kneser_ney(texts: DataFrame, order: int = ORDER) -> KneserNey:
    """Train on all n-grams in ``text``, ignoring null and empty values. With no text, the model is uniform."""
    if not 1 <= order <= 7:
        raise ValueError("the order must be from 1 to 7")
    prepare_workers(texts.sparkSession)

    def count_ngrams(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in slice_texts(batch["text"], _BYTES_AT_ONCE):
                yield pa.record_batch(
                    pc.value_counts(ngrams(batch["text"][chunk], order)).flatten(),
                    ["gram", "count"],
                )

    partial_counts = texts.select(sanitize_text()).mapInArrow(
        count_ngrams, "gram long, count long"
    )
    counts_by_order = {
        order: materialize(
            partial_counts.groupBy("gram").agg(F.sum("count").alias("count"))
        )
    }
    # Lower orders use continuation counts: the number of distinct bytes that precede each n-gram.
    for lower_order in range(order - 1, 0, -1):
        counts_by_order[lower_order] = (
            counts_by_order[lower_order + 1]
            .groupBy(_suffix(lower_order).alias("gram"))
            .count()
        )
    counts = materialize(
        union_by_name(
            [df.withColumn("order", lit(n)) for n, df in counts_by_order.items()]
        )
    )

    discount = _discount(counts, order)
    contexts = counts.groupBy("order", shiftright("gram", 8).alias("context")).agg(
        F.sum("count").alias("total"),
        F.sum(discount).alias("freed"),
        map_from_entries(
            collect_list(struct(_suffix(1), col("count") - discount))
        ).alias("kept"),
    )
    return KneserNey(order, counts_by_order[order], materialize(contexts))


def ngrams(texts: pa.Array, order: int) -> np.ndarray:
    """Return the packed n-grams of each non-empty text: one ending at each byte and one at the END marker."""
    encoded_texts = filter(None, texts.cast(pa.large_binary()).to_pylist())
    padded = START * 7 + b"".join(
        START * (order - 1) + text + END for text in encoded_texts
    )
    sliding_windows = np.ndarray(len(padded) - 7, ">i8", padded, strides=(1,))
    return (sliding_windows & (256**order - 1))[
        np.frombuffer(padded, np.uint8)[7:] != START[0]
    ]


def _discount(counts: DataFrame, max_order: int) -> Column:
    """Return each row's discount, estimated from the number of n-grams of its order with counts 1 to 4."""
    histogram = (
        counts.filter(col("count") <= 4)
        .groupBy("order", "count")
        .agg(F.count("*"))
        .collect()
    )
    counts_of_counts = Counter(
        {(order, count): num_grams for order, count, num_grams in histogram}
    )

    def estimate_discounts(order: int) -> tuple[float, ...]:
        n = [counts_of_counts[order, count] for count in range(5)]
        if not all(n[1:]):
            return _FALLBACK_DISCOUNTS
        estimates = tuple(
            count - (count + 1) * n[1] / (n[1] + 2 * n[2]) * n[count + 1] / n[count]
            for count in (1, 2, 3)
        )
        return estimates if min(estimates) > 0 else _FALLBACK_DISCOUNTS

    discounts = lit(
        [
            value
            for order in range(1, max_order + 1)
            for value in estimate_discounts(order)
        ]
    )
    return get(
        discounts, (3 * (col("order") - 1) + least("count", lit(3)) - 1).cast("int")
    )


def _suffix(length: int) -> Column:
    return col("gram").bitwiseAND(256**length - 1)
