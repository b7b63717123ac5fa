"""Pairwise set intersection sizes, computed as a tiled sparse matrix product."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    greatest,
    least,
    pmod,
    posexplode,
    sequence,
    size,
    sort_array,
    xxhash64,
)

from changefeed.operators.stacking import union_by_name


def compute_set_overlaps(memberships: DataFrame, tile_size: int = 256) -> DataFrame:
    """Return one row per pair of sets with a member in common; ``one`` sorts before ``other``.

    ``memberships`` has one row per ``set_name`` and ``member``, and is scanned more than once. ``shared`` counts the
    common members.

    Members are never exploded into pairs individually. Each member's sets are bucketed into tiles of about
    ``tile_size``, and members with identical tiles are first aggregated into one weighted row. Each distinct product of
    two tiles then adds its weight to cells of the result, which are pre-aggregated before the shuffle. Every computed
    cell is an output row, a high-degree member is spread over many tasks, and no member is dropped.
    """
    set_count = col("sets")
    tile = col("tile")
    tile_count = ceil(col("sets") / tile_size)
    degrees = (
        memberships.groupBy("member")
        .agg(count("*").alias("sets"))
        .filter(set_count > 1)
    )
    tiles = (
        memberships.join(degrees, "member")
        .groupBy(
            "member", set_count, pmod(xxhash64("set_name"), tile_count).alias("tile")
        )
        .agg(sort_array(collect_list("set_name")).alias("rows"))
    )
    off_diagonal_pairs = (
        tiles.filter(tile < tile_count - 1)
        .withColumn("tile", explode(sequence(tile + 1, tile_count - 1)))
        .join(
            tiles.filter(tile > 0).select("member", tile, col("rows").alias("columns")),
            ["member", "tile"],
        )
    )
    products = (
        union_by_name([tiles, off_diagonal_pairs])
        .groupBy("rows", "columns")
        .agg(count("*").alias("shared"))
    )

    # "columns" is null for a tile's product with itself, so pair each row with the rows after it (upper triangle).
    columns = coalesce("columns", F.slice("rows", col("index") + 2, size("rows")))
    return (
        products.select("*", posexplode("rows").alias("index", "row"))
        .select("row", explode(columns).alias("column"), "shared")
        .groupBy(
            least("row", "column").alias("one"),
            greatest("row", "column").alias("other"),
        )
        .agg(F.sum("shared").alias("shared"))
    )
