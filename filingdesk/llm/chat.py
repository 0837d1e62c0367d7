"""Training samples from multi-party dialogues, one for each participant's perspective.

The participant speaks as the assistant and everyone else as a named user, in ChatML. Only built-in
functions are used.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from filingdesk.llm.tables import sanitize_text
from filingdesk.operators.joins import broadcast_if_small
from filingdesk.operators.slices import with_running_total
from filingdesk.workspace import materialize_table

SYSTEM = "system"
START = "<|im_start|>"
END = "<|im_end|>"
PART_CHARS = 1 << 20
PART_TURNS = 1024

_TURN_COLUMNS = ("turn", "role", "text")


def render_per_participant(
    turns: DataFrame, part_chars: int = PART_CHARS, part_turns: int = PART_TURNS
) -> DataFrame:
    """Render each conversation once for every participant, with that one as the assistant.

    A participant is any ``role`` but ``system``. A turn without a role is spoken by an unnamed
    user, and a null text is empty. Turns follow their number, those without one first, and ties go
    by role and text. Identical rows count once, and rows without a ``conv_id`` are left out. A
    conversation without participants gives no row. Turn markers inside a text lose their bars, so
    that no text can pose as another turn. Other columns are ignored; no turns give no rows.

    Args:
        turns: Rows of ``conv_id``, ``turn``, ``role`` and ``text``.
        part_chars: A longer conversation continues in a further part; no turn is split.
        part_turns: So does one with more turns than this.

    Returns:
        Per ``conv_id``, ``speaker`` and ``part`` (ascending from 0): ``n_turns``, the ``text``, and
        its mask. ``loss_spans`` are the half-open ranges of characters, counted from 0, that hold
        the speaker's own words and end markers; ``trained_chars`` is their total length.
    """
    rows = turns.filter(F.col("conv_id").isNotNull()).select(
        "conv_id", "turn", "role", sanitize_text()
    )
    views = _group_parts_by_speaker(rows, part_chars, part_turns)
    messages = views.withColumn("messages", F.transform("turns", _render_message))
    lines = F.transform(
        "messages", lambda it: F.concat(it["head"], it["body"], F.lit("\n"))
    )
    trained = F.aggregate(
        "loss_spans", F.lit(0), lambda total, it: total + it["end"] - it["start"]
    )
    return messages.select(
        "conv_id",
        "speaker",
        "part",
        F.size("messages").alias("n_turns"),
        F.array_join(lines, "").alias("text"),
        _loss_spans(F.col("messages")).alias("loss_spans"),
    ).withColumn("trained_chars", trained)


def _group_parts_by_speaker(
    rows: DataFrame, part_chars: int, part_turns: int
) -> DataFrame:
    """The ordered ``turns`` of every ``part``, once for each ``speaker`` of its conversation.

    Only conversations of several parts need a running total, which many tasks share.
    """
    weight = F.greatest(F.length("text"), F.lit(-(-part_chars // part_turns))).cast(
        "bigint"
    )
    sizes = rows.groupBy("conv_id").agg(F.sum(weight).alias("weight"))
    long_ids = broadcast_if_small(
        materialize_table(sizes.filter(F.col("weight") > part_chars))
    )
    ordered = F.array_sort(F.collect_set(F.struct(*_TURN_COLUMNS))).alias("turns")

    short = (
        rows.join(long_ids, "conv_id", "left_anti")
        .groupBy("conv_id")
        .agg(F.lit(0).cast("bigint").alias("part"), ordered)
        .withColumn("speaker", F.explode(F.array_distinct("turns.role")))
    )
    long_rows = rows.join(long_ids, "conv_id", "left_semi").distinct()
    counted = with_running_total(long_rows, ["conv_id"], _TURN_COLUMNS, weight)
    part = F.floor((F.col("running_total") - weight) / part_chars).alias("part")
    speakers = long_rows.select("conv_id", F.col("role").alias("speaker")).distinct()
    long = counted.groupBy("conv_id", part).agg(ordered).join(speakers, "conv_id")
    return short.unionByName(long).filter(F.col("speaker") != SYSTEM)


def _render_message(turn: Column) -> Column:
    is_own = turn["role"].eqNullSafe(F.col("speaker"))
    role = (
        F.when(is_own, "assistant")
        .when(turn["role"] == SYSTEM, SYSTEM)
        .otherwise(F.concat_ws(" name=", F.lit("user"), F.url_encode(turn["role"])))
    )
    words = F.regexp_replace(turn["text"], r"<\|(im_start|im_end)\|>", "<$1>")
    return F.struct(
        F.concat(F.lit(START), role, F.lit("\n")).alias("head"),
        F.concat(words, F.lit(END)).alias("body"),
        is_own.alias("trained"),
    )


def _loss_spans(messages: Column) -> Column:
    def advance(so_far: Column, message: Column) -> Column:
        start = so_far["length"] + F.length(message["head"])
        end = start + F.length(message["body"])
        longer = F.array_append(
            so_far["spans"], F.struct(start.alias("start"), end.alias("end"))
        )
        spans = F.when(message["trained"], longer).otherwise(so_far["spans"])
        return F.struct((end + 1).alias("length"), spans.alias("spans"))

    nothing = F.array().cast("array<struct<start: int, end: int>>")
    beginning = F.struct(F.lit(0).alias("length"), nothing.alias("spans"))
    return F.aggregate(messages, beginning, advance, lambda whole: whole["spans"])
