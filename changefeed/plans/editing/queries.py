"""Named editor and page queries over the message log in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from changefeed.plans.editing import editors, networks, pages
from changefeed.plans.messages.stored import read_valid_events


def editor_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each editor's sessions, which end after more than 30 minutes of inactivity."""
    return editors.sessions(read_valid_events(spark, data_dir, "user", "bot"))


def unflagged_bot_suspects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find accounts that reach ten events per minute without the bot flag, inflating the human edit count."""
    return editors.find_suspected_bots(
        read_valid_events(spark, data_dir, "user", "bot")
    )


def top_pages_per_wiki(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each wiki's ten most changed pages per day."""
    return pages.get_most_changed_pages(
        read_valid_events(spark, data_dir, "title", "user")
    )


def contested_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pages with repeated back-and-forth edits between human editors."""
    return pages.find_contested_pages(
        read_valid_events(spark, data_dir, "event_type", "title", "user", "bot")
    )


def page_rename_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each page rename through subsequent renames to the page's final title."""
    return pages.resolve_rename_chains(
        read_valid_events(spark, data_dir, "event_type", "title", "comment")
    )


def wiki_editor_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the human editors shared by each pair of wikis."""
    return networks.compute_editor_overlap(
        read_valid_events(spark, data_dir, "user", "bot")
    )


def wiki_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster wikis by shared human editors, as an alternative to the manually maintained project families."""
    return networks.detect_wiki_communities(
        read_valid_events(spark, data_dir, "user", "bot")
    )


def coeditor_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of human editors linked by shared pages."""
    return networks.find_editor_components(
        read_valid_events(spark, data_dir, "title", "user", "bot")
    )


def wiki_flow_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score wikis by PageRank over human editors' transitions between wikis."""
    return networks.compute_wiki_pagerank(
        read_valid_events(spark, data_dir, "user", "bot")
    )
