"""Graph queries over a dataset directory."""

from pyspark.sql import DataFrame, SparkSession

from eventmart.graph import communities, components, distances, influence, links
from eventmart.sources.datasets import read_table


def creator_reach(spark: SparkSession, dataset: str) -> DataFrame:
    """Count each creator's posts, reactions received, audience members and mutual links."""
    return links.creator_reach(read_table(spark, dataset, "fact_events"))


def influence_rank(spark: SparkSession, dataset: str) -> DataFrame:
    """Compute each user's PageRank in the interaction graph."""
    return influence.influence_rank(_load_reaction_links(spark, dataset))


def hops_to_top_creator(spark: SparkSession, dataset: str) -> DataFrame:
    """Compute each user's shortest-path distance to the creator with the largest audience."""
    return distances.hops_to_top_creator(_load_reaction_links(spark, dataset))


def interaction_components(spark: SparkSession, dataset: str) -> DataFrame:
    """Find the weakly connected components of the interaction graph."""
    return components.interaction_components(_load_reaction_links(spark, dataset))


def interaction_communities(spark: SparkSession, dataset: str) -> DataFrame:
    """Detect communities of users who react mostly to one another."""
    return communities.interaction_communities(_load_reaction_links(spark, dataset))


def _load_reaction_links(spark: SparkSession, dataset: str) -> DataFrame:
    return links.reaction_links(read_table(spark, dataset, "fact_events"))
