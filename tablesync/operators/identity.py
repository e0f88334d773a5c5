"""Entity resolution: identify the same entity across different natural keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablesync.conventions import SURROGATE_KEY, VALID_FROM, VALID_TO
from tablesync.functions.validity import has_valid_interval, is_tombstone
from tablesync.operators.dimension import SOURCE_KEY, TARGET_KEY
from tablesync.operators.graph import find_terminal_nodes, connected_components
from tablesync.operators.grouping import any_null, salt_null_keys
from tablesync.operators.skew import lookup, with_group_aggregates
from tablesync.sources.workspace import staged


def find_rename_candidates(
    source: DataFrame,
    target: DataFrame,
    keys: Sequence[str],
    match_key: Column,
    source_id: str = SURROGATE_KEY,
) -> DataFrame:
    """Match active rows that a load would delete to rows it would insert, on ``match_key``.

    A match requires a non-null value shared by exactly one deleted row and one inserted row.
    """
    combined_df = source.withColumnRenamed(source_id, SOURCE_KEY).unionByName(
        target.withColumnRenamed(SURROGATE_KEY, TARGET_KEY), allowMissingColumns=True
    )
    combined_df, group_cols = salt_null_keys(
        combined_df, keys, F.struct(SOURCE_KEY, TARGET_KEY)
    )
    row_counts = {"_in_source": F.count(SOURCE_KEY), "_in_target": F.count(TARGET_KEY)}
    unmatched_df = with_group_aggregates(combined_df, group_cols, row_counts).where(
        F.least(*row_counts) == 0
    )

    def select_candidate(id_col: str, prefix: str) -> Column:
        prefixed_keys = [F.col(key).alias(f"{prefix}_{key}") for key in keys]
        return F.max_by(F.struct(id_col, *prefixed_keys), id_col).alias(prefix)

    is_one_to_one = (F.count(TARGET_KEY) == 1) & (F.count(SOURCE_KEY) == 1)
    return (
        unmatched_df.where(~is_tombstone())
        .groupBy(match_key.alias("evidence"))
        .agg(
            select_candidate(TARGET_KEY, "old"),
            select_candidate(SOURCE_KEY, "new"),
            is_one_to_one.alias("proven"),
        )
        .where(F.col("proven") & F.col("evidence").isNotNull())
        .select("evidence", "old.*", "new.*")
    )


def resolve_lineage(
    history: DataFrame, keys: Sequence[str], rename_evidence: Column
) -> DataFrame:
    """Map each version to its final successor (``last_sk``) and the number of ``hops`` to it.

    A successor starts when its predecessor ends and has the same key. If there is none, a deleted
    version is treated as renamed to a version that starts at that time with the same non-null
    ``rename_evidence``. Ties are broken by the lowest surrogate key.
    """

    def explode_join_keys(time_col: str, evidence: Column) -> Column:
        """Emit one join key at ``time_col`` per match type, or null where its value is null."""
        match_values = {
            "key": F.when(~any_null(keys), F.struct(*keys)),
            "evidence": evidence,
        }
        template = F.struct(
            F.col(time_col).alias("at"),
            *[F.lit(None).alias(field) for field in match_values],
        )
        join_keys = [
            F.when(value.isNotNull(), template.withField(field, value))
            for field, value in match_values.items()
        ]
        return F.explode(F.array(*join_keys)).alias("handle")

    successors_df = (
        history.select(SURROGATE_KEY, explode_join_keys(VALID_FROM, rename_evidence))
        .dropna(subset="handle")
        .groupBy("handle")
        .agg(F.min(SURROGATE_KEY).alias("next"))
    )
    max_valid_from = history.agg(F.max(VALID_FROM)).scalar()
    predecessors_df = (
        history.where(has_valid_interval() & (F.col(VALID_TO) <= max_valid_from))
        .select(
            SURROGATE_KEY,
            explode_join_keys(VALID_TO, F.when(is_tombstone(), rename_evidence)),
        )
        .dropna(subset="handle")
    )
    edges_df = (
        lookup(predecessors_df, successors_df, ["handle"], "inner")
        .groupBy(F.col(SURROGATE_KEY).alias("node"))
        .agg(F.min_by("next", F.col("handle.key").isNull()).alias("next"))
    )
    terminal_nodes_df = find_terminal_nodes(edges_df).withColumnRenamed(
        "node", SURROGATE_KEY
    )
    return (
        history.select(SURROGATE_KEY)
        .join(terminal_nodes_df, SURROGATE_KEY, "left")
        .select(
            SURROGATE_KEY,
            F.coalesce("end", SURROGATE_KEY).alias("last_sk"),
            F.coalesce("hops", F.lit(0)).alias("hops"),
        )
    )


def cluster_linked_rows(
    df: DataFrame, id_col: str, match_keys: Sequence[Column]
) -> DataFrame:
    """Cluster rows that are transitively connected by equal, non-null match keys.

    Each row gets its cluster's lowest ``id_col`` value (``cluster_sk``) and ``cluster_size``. Rows
    are linked only to the lowest ID that shares a value, so each value produces a star graph
    instead of a quadratic number of edges.
    """
    exploded_keys = F.posexplode(
        F.array(*[key.cast("string") for key in match_keys])
    ).alias("kind", "value")
    values_df = staged(
        df.select(F.col(id_col).alias("node"), exploded_keys).dropna(subset="value")
    )
    edges_df = with_group_aggregates(
        values_df, ["value", "kind"], {"other": F.min("node")}
    )
    components_df = connected_components(edges_df.select("node", "other"))
    cluster_aggs = {"cluster_sk": F.min("node"), "cluster_size": F.count("*")}
    clusters_df = with_group_aggregates(components_df, ["component"], cluster_aggs)
    return (
        df.select(id_col)
        .join(clusters_df.withColumnRenamed("node", id_col), id_col, "left")
        .select(
            id_col,
            F.coalesce("cluster_sk", id_col).alias("cluster_sk"),
            F.coalesce("cluster_size", F.lit(1)).alias("cluster_size"),
        )
    )
