"""Per-page activity analysis. Pages are keyed by an exact match on wiki and non-empty title."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    count_if,
    desc,
    lit,
    nullif,
    regexp_extract,
    struct,
    when,
)

from changefeed.functions.aggregates import edit_count
from changefeed.functions.text import is_non_empty
from changefeed.functions.times import utc_day
from changefeed.operators.chains import find_chain_ends
from changefeed.operators.ranking import top_n_per_group
from changefeed.operators.sequences import with_lags, with_running_aggregates
from changefeed.operators.skew import find_hot_keys
from changefeed.operators.stacking import union_by_name
from changefeed.plans.messages.codec import payload_may_contain
from changefeed.plans.messages.validation import is_human_editor
from changefeed.sources.scratch import materialize

PAGE_KEY = ("wiki", "title")

# Matches the comment of a page rename log event and captures the new title.
_RENAME_COMMENT_PATTERN = r"(?s)\Arenamed to \[\[(.+)\]\]\z"


def get_most_changed_pages(events: DataFrame, limit: int = 10) -> DataFrame:
    """Return each wiki's most changed pages per day, with their distinct editor count and last event time."""
    daily_stats = (
        events.filter(is_non_empty("title"))
        .groupBy(utc_day("event_ts").alias("event_day"), *PAGE_KEY)
        .agg(
            edit_count(),
            count_distinct(nullif(col("user"), lit(""))).alias("editor_count"),
            F.max("event_ts").alias("last_event_ts"),
        )
    )
    ranked = top_n_per_group(
        daily_stats, ["event_day", "wiki"], [desc("edit_count"), "title"], limit
    )
    return ranked.select(
        "event_day",
        "wiki",
        "position",
        "title",
        "edit_count",
        "editor_count",
        "last_event_ts",
    )


def find_contested_pages(events: DataFrame, min_comebacks: int = 3) -> DataFrame:
    """Find pages where human editors alternate. A comeback is the last of three consecutive edits by A, B and A."""
    order = ["event_ts", "message_id"]
    is_human_page_edit = (
        (col("event_type") == "edit") & is_non_empty("title") & is_human_editor()
    )
    edits = materialize(
        events.filter(is_human_page_edit).select(*PAGE_KEY, *order, "user")
    )
    lagged_edits = with_lags(
        edits,
        PAGE_KEY,
        order,
        "user",
        ["rival", "earlier"],
        find_hot_keys(edits, PAGE_KEY),
    )
    is_comeback = (col("user") != col("rival")) & (col("user") == col("earlier"))
    return (
        lagged_edits.groupBy(*PAGE_KEY)
        .agg(
            count_if(is_comeback).alias("comebacks"),
            edit_count(),
            count_distinct("user").alias("editor_count"),
            F.max(when(is_comeback, col("event_ts"))).alias("last_comeback_ts"),
        )
        .filter(col("comebacks") >= min_comebacks)
    )


def resolve_rename_chains(events: DataFrame) -> DataFrame:
    """Return each rename with the page's final title and the number of subsequent renames."""
    renames = materialize(
        events.filter(
            payload_may_contain("renamed")
            & (col("event_type") == "log")
            & is_non_empty("title")
        )
        .withColumn("new_title", regexp_extract("comment", _RENAME_COMMENT_PATTERN, 1))
        .filter(is_non_empty("new_title"))
        .select(
            "message_id",
            "wiki",
            col("title").alias("old_title"),
            "new_title",
            "event_ts",
        )
    )
    chain_ends = find_chain_ends(_link_next_renames(renames)).toDF(
        "message_id", "final_title", "later_renames"
    )
    return renames.drop("event_ts").join(chain_ends, "message_id")


def _link_next_renames(renames: DataFrame) -> DataFrame:
    """Link each rename to the first strictly later rename whose old title matches its new title.

    Renames to and from each title are scanned newest first with a running minimum of the outgoing ones, which avoids
    a self-join. Incoming renames sort first on ties, so they never match an outgoing rename with the same timestamp.
    """
    incoming = renames.select(
        "wiki", col("new_title").alias("title"), "event_ts", "message_id"
    )
    outgoing = renames.select(
        "wiki", col("old_title").alias("title"), "event_ts", "message_id"
    )
    title_events = union_by_name(
        [incoming, outgoing.withColumn("departure", struct("event_ts", "message_id"))]
    )
    newest_first = [desc("event_ts"), col("departure").isNotNull(), "message_id"]
    return (
        with_running_aggregates(
            title_events, PAGE_KEY, newest_first, F.min, "departure"
        )
        .filter(col("departure").isNull())
        .select(
            col("message_id").alias("node"),
            col("departure_before.message_id").alias("successor"),
            col("title").alias("label"),
        )
    )
