"""Renders multi-party dialogues once from the view of every participant."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from podium.llm.common import read_table

TURNS_PER_PART = 64
# Stands for the number of turns that have none, and of their first part.
UNNUMBERED = 2**62


def _rendered(turn: Column) -> Column:
    name = F.when(turn["name"].isNotNull(), F.concat(F.lit(" name="), turn["name"])).otherwise("")
    return F.concat(F.lit("<|im_start|>"), turn["role"], name, F.lit("\n"), turn["content"], F.lit("<|im_end|>\n"))


def _unnumbered(rows: DataFrame, size: int) -> DataFrame:
    """The turns without a number, as often as they occur (``n``), dealt to parts by a hash."""
    rows = rows.filter(F.col("turn").isNull())
    sizes = rows.groupBy(F.col("conv_id").alias("of")).agg(F.ceil(F.sum("n") / size).alias("parts"))
    # Repeats of one turn go to parts in blocks, so that they are not all in one.
    blocks = rows.select("*", F.explode(F.sequence(F.lit(0), F.floor((F.col("n") - 1) / size))).alias("block"))
    part = F.pmod(F.xxhash64("speaker", "text", "block"), F.col("parts")) + UNNUMBERED
    dealt = blocks.join(sizes, F.col("conv_id").eqNullSafe(F.col("of"))).withColumn("part", part)
    copies = F.least(F.col("n") - F.col("block") * size, F.lit(size))
    dealt = dealt.select("conv_id", "turn", "speaker", "text", "part", F.explode(F.sequence(F.lit(1), copies)))
    return dealt.drop("col")


def perspectives(turns: DataFrame, narrators: tuple[str, ...] = ("system",), turns_per_part: int = TURNS_PER_PART) -> DataFrame:
    """One row per conversation, participant and part: the dialogue as that speaker sees it.

    Reads ``conv_id``, ``turn``, ``role`` (the speaker) and ``text``. The participant
    speaks as ``assistant`` and only these messages have ``train`` set; all others
    are users that carry their name. Narrators keep their role and are never a
    participant, nor are turns without a speaker, which become unnamed users.

    Later parts begin with the narrators' opening turns again: those of the first part
    that come before anyone else speaks.

    A conversation comes in parts of consecutive turns (``part`` is the turn number
    divided by ``turns_per_part``), so that one of any length is never gathered in one
    task. Every participant gets all parts, also those in which they are silent, so the
    output has as many messages as turns times participants. Exact repeats of a turn
    count once; turns that share a number are ordered by speaker and text; turns without
    a number are all kept and form the last parts, of about as many turns each; a null
    text is empty.
    """
    rows = turns.select(
        "conv_id", F.col("turn").cast("long").alias("turn"), F.col("role").alias("speaker"),
        F.coalesce("text", F.lit("")).alias("text"),
    ).groupBy("conv_id", "turn", "speaker", "text").agg(F.count("*").alias("n"))
    numbered = rows.filter(F.col("turn").isNotNull()).withColumn("part", F.floor(F.col("turn") / turns_per_part))
    parts = numbered.select("conv_id", "turn", "speaker", "text", "part").union(_unnumbered(rows, turns_per_part)).groupBy("conv_id", "part").agg(
        F.sort_array(F.collect_list(F.struct(F.coalesce("turn", F.lit(UNNUMBERED)).alias("turn"), "speaker", "text"))).alias("said")
    )
    narrated = lambda x: F.coalesce(x["speaker"].isin(*narrators), F.lit(False))
    spoken = F.array_position(F.transform("said", narrated), False)
    opening = F.when(spoken == 0, F.col("said")).otherwise(F.slice("said", 1, F.greatest(spoken - 1, F.lit(0)).cast("int")))
    openings = parts.filter(F.col("part") < UNNUMBERED).groupBy(F.col("conv_id").alias("opened")).agg(
        F.min(F.struct("part", opening.alias("said"))).alias("opening")
    )
    speakers = rows.filter(F.col("speaker").isNotNull() & ~F.col("speaker").isin(*narrators))
    speakers = speakers.select(F.col("conv_id").alias("of"), F.col("speaker").alias("participant")).distinct()
    speakers = speakers.join(openings, F.col("of").eqNullSafe(F.col("opened")), "left")
    seen = parts.join(speakers, F.col("conv_id").eqNullSafe(F.col("of")))

    def as_seen(x: Column) -> Column:
        own = F.coalesce(x["speaker"] == F.col("participant"), F.lit(False))
        role = F.when(own, "assistant").when(narrated(x), x["speaker"]).otherwise("user")
        name = F.when(~own & ~narrated(x), x["speaker"])
        return F.struct(role.alias("role"), name.alias("name"), x["text"].alias("content"), own.alias("train"))

    later = F.col("part") > F.col("opening.part")
    said = F.when(later, F.concat("opening.said", "said")).otherwise(F.col("said"))
    seen = seen.select("conv_id", "participant", "part", F.transform(said, as_seen).alias("messages"))
    return seen.withColumn("text", F.array_join(F.transform("messages", _rendered), ""))


def conversation_perspectives(spark: SparkSession, folder: str) -> DataFrame:
    """All rows of the ``conversations`` table, rendered for each of their speakers."""
    return perspectives(read_table(spark, folder, "conversations"))
