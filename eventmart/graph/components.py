"""Weakly connected components of the user interaction graph.

Implements randomised contraction (based on Bögeholz, Brand and Todor, ICDE 2020). Each step rehashes the users
and selects each user's lowest-hash neighbour as its parent. The user then merges into its parent or grandparent,
whichever has the lower hash. A hub's neighbours merge in one step and a path shrinks by a constant factor, so
any graph converges in a logarithmic number of steps.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventmart.graph.links import explode_link_endpoints
from eventmart.operators.joins import HotKeys, find_hot_keys, salted_join
from eventmart.sources.scratch import Store, intermediate_tables, materialize


def interaction_components(links: DataFrame) -> DataFrame:
    """Return each linked user's ``component``, labelled by its minimum user ID, and the ``component_size``."""
    with intermediate_tables(links.sparkSession) as store:
        assignments = _merge_groups(store(links.select("source", "target")), store)
        components = label_groups(assignments).withColumnsRenamed(
            {"name": "component", "size": "component_size"}
        )
        return materialize(components, "components")


def apply_group_merges(
    earlier: DataFrame, merges: DataFrame, at_most: int
) -> DataFrame:
    """Remap each ``group`` in ``earlier`` using ``merges``. ``at_most`` bounds the row count of ``earlier``."""
    group_mapping = merges.select(
        F.col("user_id").alias("group"), F.col("group").alias("joined")
    )
    joined = salted_join(
        earlier,
        group_mapping,
        ["group"],
        "left",
        find_hot_keys(earlier, ["group"], at_most=at_most),
    )
    return joined.withColumn("group", F.coalesce("joined", "group")).select(
        *earlier.columns
    )


def label_groups(assignments: DataFrame) -> DataFrame:
    """Replace the ``group`` column with the group's ``name`` (its minimum user ID) and ``size``."""
    labels = assignments.groupBy("group").agg(
        F.min("user_id").alias("name"), F.count("*").alias("size")
    )
    return salted_join(assignments, labels, ["group"]).drop("group")


def relabel_endpoints(
    edges: DataFrame, assignments: DataFrame, hot_keys: HotKeys
) -> DataFrame:
    """Replace the user IDs in both columns of ``edges`` with their assigned ``group``."""
    for endpoint in edges.columns:
        labelled = salted_join(
            edges,
            assignments.select(F.col("user_id").alias(endpoint), "group"),
            [endpoint],
            hot=hot_keys,
        )
        edges = labelled.drop(endpoint).withColumnRenamed("group", endpoint)
    return edges


def _merge_groups(links: DataFrame, store: Store, step: int = 0) -> DataFrame:
    """Contract the graph until no links remain between groups, and return the final ``group`` per ``user_id``."""
    num_endpoints = 2 * links.count()
    if not num_endpoints:
        return links.toDF("user_id", "group")
    hashed_neighbour = F.struct(
        F.xxhash64(F.lit(step), "neighbour").alias("order"),
        F.col("neighbour").alias("user"),
    )
    parents = store(
        explode_link_endpoints(links)
        .groupBy("user_id")
        .agg(F.min(hashed_neighbour).alias("pick"), F.count("*").alias("degree"))
    )
    hot_keys = find_hot_keys(
        parents, ["user_id"], weight="degree", at_most=num_endpoints
    )
    grandparents = parents.select(
        F.col("user_id").alias("picked"), F.col("pick").alias("onward")
    )
    candidates = salted_join(
        parents.withColumn("picked", F.col("pick.user")),
        grandparents,
        ["picked"],
        hot=hot_keys,
    )
    assignments = store(
        candidates.select("user_id", F.least("pick", "onward")["user"].alias("group"))
    )
    remaining_links = (
        relabel_endpoints(links, assignments, hot_keys)
        .filter(F.col("source") != F.col("target"))
        .distinct()
    )
    return store(
        apply_group_merges(
            assignments,
            _merge_groups(store(remaining_links), store, step + 1),
            num_endpoints,
        )
    )
