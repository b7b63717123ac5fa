"""Graph analysis of the co-editor and cross-wiki networks formed by human editors."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit, nullif, struct

from changefeed.functions.text import is_non_empty
from changefeed.operators.communities import detect_communities
from changefeed.operators.contraction import connected_components, min_hash_node
from changefeed.operators.overlap import compute_set_overlaps
from changefeed.operators.pagerank import page_rank
from changefeed.operators.sequences import with_lags
from changefeed.operators.skew import find_hot_keys, join_groups
from changefeed.plans.editing.pages import PAGE_KEY
from changefeed.plans.messages.validation import is_human_editor
from changefeed.sources.scratch import materialize


def compute_editor_overlap(events: DataFrame) -> DataFrame:
    """Compute the shared editor count and Jaccard similarity for each pair of wikis with an editor in common."""
    memberships = _get_wiki_editor_pairs(events)
    editor_counts = memberships.groupBy("set_name").count()
    shared = col("shared_editors")
    return (
        compute_set_overlaps(memberships)
        .select(
            col("one").alias("wiki_a"),
            col("other").alias("wiki_b"),
            col("shared").alias("shared_editors"),
        )
        .join(editor_counts.toDF("wiki_a", "size_a"), "wiki_a")
        .join(editor_counts.toDF("wiki_b", "size_b"), "wiki_b")
        .select(
            "wiki_a",
            "wiki_b",
            shared,
            (shared / (col("size_a") + col("size_b") - shared)).alias("jaccard"),
        )
    )


def detect_wiki_communities(events: DataFrame) -> DataFrame:
    """Cluster wikis into communities that share more editors than expected for their sizes.

    Each community is identified by its wiki with the most editors. A wiki with no shared editors is a singleton.
    """
    memberships = _get_wiki_editor_pairs(events)
    wikis = memberships.groupBy(col("set_name").alias("wiki")).agg(
        count("*").alias("editor_count")
    )
    members = materialize(
        wikis.join(
            detect_communities(memberships).toDF("wiki", "community"), "wiki", "left"
        )
    )
    largest_wiki = F.min(struct(-col("editor_count"), "wiki"))["wiki"].alias("largest")
    community_stats = materialize(
        members.groupBy("community").agg(largest_wiki, count("*").alias("size"))
    )
    return join_groups(members, community_stats, ["community"], "left").select(
        "wiki",
        coalesce("largest", "wiki").alias("community_id"),
        coalesce("size", lit(1)).alias("community_size"),
        "editor_count",
    )


def find_editor_components(events: DataFrame) -> DataFrame:
    """Find the connected components of the graph that links editors who worked on the same page.

    Linking each editor of a page to one hub editor gives the same components as linking all pairs, and needs only one
    edge per editor regardless of how busy the page is.
    """
    contributions = materialize(
        events.filter(is_human_editor() & is_non_empty("title"))
        .select(*PAGE_KEY, "user")
        .distinct()
    )
    hubs = materialize(
        contributions.groupBy(*PAGE_KEY)
        .agg(min_hash_node("user").alias("other"), count("*").alias("editors"))
        .filter(col("editors") > 1)
    )
    edges = join_groups(contributions, hubs, PAGE_KEY).select(
        col("user").alias("one"), "other"
    )
    members = _with_component(
        contributions.select(col("user").alias("node")).distinct(),
        connected_components(edges),
    )
    component_stats = materialize(
        members.groupBy("group").agg(
            F.min("node").alias("group_id"), count("*").alias("group_size")
        )
    )
    members_with_stats = join_groups(members, component_stats, ["group"])
    return members_with_stats.select(
        col("node").alias("editor"), "group_id", "group_size"
    )


def compute_wiki_pagerank(events: DataFrame) -> DataFrame:
    """Compute PageRank over editors' direct transitions between wikis, and count inbound ones as ``arrivals``."""
    order = ["event_ts", "message_id"]
    human_events = materialize(
        events.filter(is_human_editor()).select("user", *order, "wiki")
    )
    # Keep events that aren't a transition from another wiki, with a null source, so every wiki appears as a node.
    transitions = materialize(
        with_lags(
            human_events,
            ["user"],
            order,
            "wiki",
            ["previous_wiki"],
            find_hot_keys(human_events, ["user"]),
        )
        .groupBy(
            nullif("previous_wiki", "wiki").alias("source"), col("wiki").alias("target")
        )
        .agg(count_if(col("previous_wiki") != col("wiki")).alias("weight"))
    )
    wikis = transitions.groupBy(col("target").alias("node")).agg(
        F.sum("weight").alias("arrivals")
    )
    scores = page_rank(
        wikis.select("node"), transitions.filter(col("source").isNotNull())
    )
    return scores.join(wikis, "node").withColumnRenamed("node", "wiki")


def _get_wiki_editor_pairs(events: DataFrame) -> DataFrame:
    editors = events.filter(is_human_editor()).select(
        col("wiki").alias("set_name"), col("user").alias("member")
    )
    return materialize(editors.distinct())


def _with_component(nodes: DataFrame, components: DataFrame) -> DataFrame:
    """Add each node's component ID as ``group``; unmatched nodes become singleton components."""
    return materialize(
        nodes.join(components, "node", "left").withColumn(
            "group", coalesce("group", "node")
        )
    )
