"""Entity resolution for insider name variants within a company."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from filingdesk.functions.text import normalize_name
from filingdesk.operators.components import component_roots
from filingdesk.operators.joins import lookup_join
from filingdesk.plans.network.structure import build_affiliations
from filingdesk.sources.inputs import read_trades
from filingdesk.workspace import materialize

_DIGEST_LENGTH = 64


def resolve_names(trades: DataFrame) -> DataFrame:
    """Map each owner spelling to a canonical name, the most frequent spelling in its group.

    Spellings match if their normalized names are within edit distance 1. Matches are transitive.
    """
    spellings = build_affiliations(trades).withColumn("form", normalize_name("owner"))
    # Assign each normalized name a numeric ID, and materialize so all consumers see the same IDs.
    names = spellings.select("ticker", "form").distinct()
    names = materialize(names.withColumn("node", F.monotonically_increasing_id()))
    clustered = materialize(
        names.join(component_roots(_one_edit_links(names)), "node", "left")
        .join(spellings, ["ticker", "form"])
        .select("ticker", "owner", "trades", F.coalesce("root", "node").alias("root"))
    )
    canonical_names = clustered.groupBy("root").agg(
        F.count("*").alias("spellings"),
        F.min_by("owner", F.struct(-F.col("trades"), "owner")).alias("canonical_owner"),
    )
    resolved = lookup_join(clustered, canonical_names, ["root"]).drop("root")
    return resolved.withColumnRenamed("trades", "transaction_count")


def _one_edit_links(names: DataFrame) -> DataFrame:
    """Build enough edges to connect each ticker's normalized names that are one edit apart.

    Uses symmetric-delete blocking to avoid pairwise comparisons. A name's blocking keys are the
    name itself (``gap`` 0) and each single-character deletion. Within a block, names with the same
    deletion position differ by a substitution and link to their lowest node ID. They also link to
    the block's undeleted name, if any, which differs by an insertion. Names in a block are at most
    one character longer than its variant, so block size is bounded regardless of data volume.
    """
    name, delete_pos = F.col("form"), F.col("gap")
    variant = F.concat(F.left(name, delete_pos - 1), F.substr(name, delete_pos + 1))
    block_window = Window.partitionBy("ticker", "variant").orderBy(delete_pos)
    substitution_match = F.min("node").over(
        block_window.rangeBetween(Window.currentRow, Window.currentRow)
    )
    deletion_match = F.min(F.when(delete_pos == 0, F.col("node"))).over(block_window)
    return (
        names.withColumn("gap", F.explode(F.sequence(F.lit(0), F.length(name))))
        .select("node", "ticker", _hash_if_long(variant).alias("variant"), delete_pos)
        .select(
            F.col("node").alias("a"),
            F.array(substitution_match, deletion_match).alias("matches"),
        )
        .select("a", F.explode("matches").alias("b"))
    )


def _hash_if_long(text: Column) -> Column:
    """Hash long text with SHA-256 so total variant size is not quadratic in name length."""
    return F.when(F.length(text) < _DIGEST_LENGTH, text).otherwise(F.sha2(text, 256))


def owner_name_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve insider name variants to a canonical name within each company."""
    return resolve_names(read_trades(spark, data_dir))
