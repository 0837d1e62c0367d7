"""Finding benchmark passages in training texts by spaced seeds, with built-in functions only.

A *seed* hashes the words that a mask marks with 1 and ignores those it marks with 0, so it still
matches where an ignored word was replaced. Equal seeds say how to lay a benchmark item over a
document, and the two are then compared word by word. Case and punctuation do not count.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from filingdesk.llm.tables import sanitize_text, exclude_documents
from filingdesk.operators.joins import broadcast_if_small, sparse_join
from filingdesk.workspace import materialize_table

_SEPARATOR_PATTERN = r"[^\p{L}\p{M}\p{N}]+"
_WORDS_PER_CHUNK = 4096


@dataclass(frozen=True)
class OverlapRule:
    """An overlap is ``matches`` equal words, at equal places, within ``window`` words.

    An item shorter than the window needs the same share of its words, but at least
    ``fewest_matches``. One with fewer words than that proves nothing and never overlaps.

    The default masks lose nothing: wherever the substitutions of an overlap fall, one of the masks
    fits between them.
    """

    matches: int = 13
    window: int = 16
    fewest_matches: int = 8
    masks: tuple[str, ...] = ("1101111", "1111011", "110100111", "1100101011")

    def matches_needed(self, item_length: Column) -> Column:
        """How many equal words an overlap with an item of that many words needs."""
        share = F.ceil(item_length * self.matches / self.window)
        return F.least(
            F.lit(self.matches), F.greatest(share, F.lit(self.fewest_matches))
        )


def find_overlaps(
    documents: DataFrame, benchmark: DataFrame, rule: OverlapRule = OverlapRule()
) -> DataFrame:
    """One row for each place where a document's ``text`` overlaps that of a benchmark item.

    The columns are ``doc_id``, ``item_id``, the document's ``first_word`` and ``last_word`` of the
    overlap counted from 0, and the ``matched_words`` and ``substitutions`` between them. Null and
    empty texts overlap nothing, nor do rows without a ``doc_id``. Items with the same words are
    reported as the one with the smallest id, and repeated documents once. Texts of any length are
    searched whole, other columns are ignored, and if either table is empty so is the result.
    """
    items = materialize_table(
        benchmark.groupBy(_tokenize())
        .agg(F.min("item_id").alias("item_id"))
        .select("*", F.xxhash64("words").alias("item"), F.size("words").alias("length"))
        .filter(F.col("length") >= rule.fewest_matches)
    )
    facing = _align_words(documents, _find_seed_hits(documents, items, rule))
    wording = broadcast_if_small(
        items, 64 + F.octet_length(F.array_join("words", " " * 16))
    )

    places = F.sequence(F.lit(0), F.col("length") - 1)
    equal = F.col("equal")
    needed = rule.matches_needed(F.col("length")).cast("int")
    opens = F.filter(
        equal, lambda place, at: F.get(equal, at + needed - 1) - place < rule.window
    )
    closes = F.filter(
        equal, lambda place, at: place - F.get(equal, at - needed + 1) < rule.window
    )
    first, last = F.col("first"), F.col("last")
    matched = F.size(F.filter(equal, lambda place: place.between(first, last)))
    return (
        facing.join(wording, "item")
        .withColumn(
            "equal",
            F.filter(places, lambda at: F.get("facing", at) == F.get("words", at)),
        )
        .withColumn("first", F.explode(F.slice(opens, 1, 1)))
        .withColumn("last", F.array_max(closes))
        .select(
            "doc_id",
            "item_id",
            (F.col("shift") + first).alias("first_word"),
            (F.col("shift") + last).alias("last_word"),
            matched.alias("matched_words"),
            (last - first + 1 - matched).alias("substitutions"),
        )
        .distinct()
    )


def measure_contamination(
    documents: DataFrame, benchmark: DataFrame, rule: OverlapRule = OverlapRule()
) -> DataFrame:
    """One row per ``doc_id``: whether it is ``contaminated``, and by how much.

    ``n_items`` counts the items it overlaps, and ``matched_words`` is that of its best overlap.
    Rows that share an id are one document, and those without one give a single clean row.
    """
    found = (
        find_overlaps(documents, benchmark, rule)
        .groupBy("doc_id")
        .agg(
            F.count_distinct(F.struct("item_id")).alias("n_items"),
            F.max("matched_words").alias("matched_words"),
        )
    )
    return (
        documents.select("doc_id")
        .distinct()
        .join(found, "doc_id", "left")
        .fillna({"n_items": 0, "matched_words": 0})
        .select(
            "doc_id",
            (F.col("n_items") > 0).alias("contaminated"),
            "n_items",
            "matched_words",
        )
    )


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, rule: OverlapRule = OverlapRule()
) -> DataFrame:
    """The rows of ``documents``, unchanged, whose ``doc_id`` has no overlap with the benchmark."""
    return exclude_documents(documents, find_overlaps(documents, benchmark, rule))


def _tokenize() -> Column:
    return F.array_remove(
        F.split(F.lower(sanitize_text()), _SEPARATOR_PATTERN), ""
    ).alias("words")


def _explode_seeds(rows: DataFrame, rule: OverlapRule) -> DataFrame:
    """Repeat each row for every ``start`` among its ``words`` and every ``seed`` from there."""
    start, count = F.col("start"), F.size("words")

    def seed(number: int, mask: str) -> Column:
        marked = [
            F.get("words", start + at) for at, mark in enumerate(mask) if mark == "1"
        ]
        return F.when(start + len(mask) <= count, F.xxhash64(F.lit(number), *marked))

    starts = F.sequence(
        F.lit(0), F.greatest(count - min(map(len, rule.masks)), F.lit(0))
    )
    seeds = F.array(*[seed(number, mask) for number, mask in enumerate(rule.masks)])
    return rows.withColumn("start", F.explode(starts)).withColumn(
        "seed", F.explode(seeds)
    )


def _find_seed_hits(
    documents: DataFrame, items: DataFrame, rule: OverlapRule
) -> DataFrame:
    """Per stretch of a document, its ``hits``: an item, and the word at which it would start."""
    index = materialize_table(
        _explode_seeds(items, rule).select(
            "seed", "item", "length", F.col("start").alias("item_start")
        )
    )
    shift = F.col("start") - F.col("item_start")
    seeds = _explode_seeds(documents.select("doc_id", _tokenize()), rule).select(
        "doc_id", "start", "seed"
    )
    return materialize_table(
        sparse_join(seeds, index, ["seed"], row_bytes=48)
        .groupBy("doc_id", F.floor(shift / _WORDS_PER_CHUNK).alias("stretch"))
        .agg(
            F.collect_set(F.struct("item", "length", shift.alias("shift"))).alias(
                "hits"
            )
        )
    )


def _align_words(documents: DataFrame, hits: DataFrame) -> DataFrame:
    """For each hit, the document's words that lie ``facing`` those of the item; null outside it."""
    places = F.sequence("shift", F.col("shift") + F.col("length") - 1)
    facing = F.transform(places, lambda at: F.get("words", at))
    texts = documents.select("doc_id", "text")
    return (
        sparse_join(texts, hits, ["doc_id"], row_bytes=48 + 40 * F.size("hits"))
        .select("doc_id", "hits", _tokenize())
        .select("doc_id", "words", F.inline("hits"))
        .select("doc_id", "item", "shift", facing.alias("facing"))
    )
