"""URL filtering by explicit rules and by learnt path templates, with built-in functions only.

The paths of a host form a tree, which is generalised level by level:

- A segment that looks variable becomes a wildcard such as ``{n}`` or ``{id}``.
- Where a node has many rarely used children, such as user names, they become ``{*}``.
- Children whose labels are statistically alike are merged, as ``{alike:3}`` and so on, and pool
  their evidence from there down.

A template is rejected if the smoothed share of blocked URLs among its labelled ones is high.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from filingdesk.operators.joins import lookup_join
from filingdesk.workspace import materialize_table

ALLOW = "allow"
BLOCK = "block"

# Siblings are tested for merging within this many equal bands of purity.
_NUM_BANDS = 5
# The 1 % point of the chi-squared distribution with one degree of freedom.
_CHI_SQUARE_CRITICAL_VALUE = 6.635


class Rule(NamedTuple):
    """A verdict on a host and all its subdomains, for the paths that start with ``path``."""

    verdict: str
    host: str
    path: str


@dataclass(frozen=True)
class TreeSettings:
    """How paths are generalised and judged.

    Attributes:
        levels: Depth of the tree. The whole rest of a deeper path is one further segment.
        support: A child with fewer URLs is rare; one with fewer labels is not tested for merging.
        variants: This many rare children make a segment variable.
        prior: The purity of a template without labels.
        prior_weight: How many labels the prior is worth.
        rejection_purity: Templates of at least this purity are blocked.
    """

    levels: int = 8
    support: int = 5
    variants: int = 8
    prior: float = 0.5
    prior_weight: float = 4.0
    rejection_purity: float = 0.8

    def purity(self) -> Column:
        """The smoothed share of ``blocked`` among ``labelled``."""
        blocked = F.col("blocked") + self.prior * self.prior_weight
        return blocked / (F.col("labelled") + self.prior_weight)


def filter_urls(
    pages: DataFrame,
    rules: Sequence[Rule] = (),
    label: Column | None = None,
    settings: TreeSettings = TreeSettings(),
) -> DataFrame:
    """Judge every ``url``: by the longest rule that fits it, or else by its template.

    There is one result per row, whether its ``page_id`` is null or repeated. A url that is null or
    has no ``://`` has an empty host and path. Of equally long rules, the one with the longer host
    wins, and then the one that blocks. Other columns are ignored; an empty table gives no rows.

    Args:
        label: True for URLs known to be bad, false for good ones, and else null. The verdicts of
            the rules serve as labels for the rest.

    Returns:
        ``page_id``, ``host``, ``path``, ``rule``, ``verdict``, ``template`` and its ``purity``.
    """
    parts = r"(?s)://([^/?#]*)([^?#]*)"
    url = F.coalesce("url", F.lit(""))
    urls = (
        pages.select(
            "page_id",
            F.translate(
                F.regexp_extract(url, parts, 1), ascii_uppercase, ascii_lowercase
            ),
            F.regexp_extract(url, parts, 2),
            F.lit(label).cast("boolean"),
        )
        .toDF("page_id", "host", "path", "label")
        .withColumns({"rule": _match_longest_rule(rules), "shape": _generalize_path()})
        .withColumn("label", F.coalesce("label", F.col("rule.verdict") == BLOCK))
    )
    learnt = F.when(F.col("purity") >= settings.rejection_purity, BLOCK).otherwise(
        ALLOW
    )
    return lookup_join(
        urls, _learn_templates(urls, settings), ["host", "shape"]
    ).select(
        "page_id",
        "host",
        "path",
        F.col("rule.name").alias("rule"),
        F.coalesce("rule.verdict", learnt).alias("verdict"),
        "template",
        "purity",
    )


def _match_longest_rule(rules: Sequence[Rule]) -> Column:
    def priority(rule: Rule) -> tuple[int, int, bool]:
        return len(rule.host + rule.path), len(rule.host), rule.verdict == BLOCK

    def if_it_fits(rule: Rule) -> Column:
        on_host = F.concat(F.lit("."), "host").endswith(f".{rule.host.lower()}")
        found = F.struct(F.lit(rule.host + rule.path), F.lit(rule.verdict))
        return F.when(on_host & F.col("path").startswith(rule.path), found)

    fitting = map(if_it_fits, sorted(rules, key=priority, reverse=True))
    return F.coalesce(*fitting, F.lit(None)).cast(
        "struct<name: string, verdict: string>"
    )


def _generalize_path() -> Column:
    """The path with everything that looks variable replaced by wildcards."""
    wildcards = (
        (r"\{", "%7B"),
        (
            r"(?<![0-9A-Za-z])(?=[-A-Fa-f]{0,35}[0-9])[0-9A-Fa-f][-0-9A-Fa-f]{15,}",
            "{id}",
        ),
        (r"(?<![0-9A-Za-z%])[0-9]+", "{n}"),
    )
    shape = F.col("path")
    for pattern, wildcard in wildcards:
        shape = F.regexp_replace(shape, pattern, wildcard)
    return shape


def _learn_templates(urls: DataFrame, settings: TreeSettings) -> DataFrame:
    """The ``template`` and its ``purity`` for every ``host`` and ``shape``."""
    shapes = materialize_table(
        urls.groupBy("host", "shape").agg(
            F.lit("").alias("template"),
            F.count("*").alias("urls"),
            F.count("label").alias("labelled"),
            F.count_if("label").alias("blocked"),
        )
    )
    segments = F.split("shape", "/", settings.levels + 2)
    for level in range(1, shapes.agg(F.max(F.size(segments))).first()[0] or 0):
        below = shapes.withColumn("segment", F.get(segments, level))
        named = lookup_join(
            below,
            _assign_branches(below, settings),
            ["host", "template", "segment"],
            "left",
        )
        shapes = materialize_table(
            named.withColumn("template", F.concat_ws("/", "template", "branch")).select(
                *shapes.columns
            )
        )
    purities = (
        shapes.groupBy("host", "template")
        .agg(*_sum_columns("labelled", "blocked"))
        .select("host", "template", settings.purity().alias("purity"))
    )
    return lookup_join(
        shapes.select("host", "shape", "template"), purities, ["host", "template"]
    )


def _assign_branches(shapes: DataFrame, settings: TreeSettings) -> DataFrame:
    """The ``branch`` that each ``segment`` under a node joins: a wildcard, a merger, or its own.

    Each child is tested against the rest of its pool, so siblings are never compared in pairs.
    """
    is_rare = F.col("urls") < settings.support
    band = F.floor(settings.purity() * _NUM_BANDS)
    pool = (
        F.when(is_rare, "{*}")
        .when(
            F.col("labelled") >= settings.support, F.format_string("{alike:%d}", band)
        )
        .otherwise(F.col("segment"))
    )
    children = (
        shapes.filter(F.col("segment").isNotNull())
        .groupBy("host", "template", "segment")
        .agg(*_sum_columns("urls", "labelled", "blocked"))
        .withColumn("pool", pool)
    )
    pools = children.groupBy("host", "template", "pool").agg(
        F.count("*").alias("members"),
        F.sum("labelled").cast("double").alias("pool_labelled"),
        F.sum("blocked").cast("double").alias("pool_blocked"),
    )
    own = F.col("labelled")
    total = F.col("pool_labelled")
    rate = F.try_divide("pool_blocked", total)
    variance = own * rate * (1 - rate) * (1 - F.try_divide(own, total))
    is_alike = (
        F.col("blocked") - own * rate
    ) ** 2 <= _CHI_SQUARE_CRITICAL_VALUE * variance
    joins_pool = F.when(is_rare, F.col("members") >= settings.variants).otherwise(
        (F.col("members") > 1) & is_alike
    )
    branch = F.when(joins_pool, F.col("pool")).otherwise(F.col("segment"))
    return lookup_join(children, pools, ["host", "template", "pool"]).select(
        "host", "template", "segment", branch.alias("branch")
    )


def _sum_columns(*names: str) -> list[Column]:
    return [F.sum(name).alias(name) for name in names]
