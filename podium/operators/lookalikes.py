"""Accounts whose name imitates a prize winner's."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# The most insertions, deletions and replacements between two similar names.
EDITS = 2


def _cuts(edits: int) -> list[tuple[int, int, int]]:
    """(difference in length, piece, shift) under which a name can hold a winner's piece.

    A winner's name is cut into ``edits + 1`` pieces, so one of them is unchanged. It
    has moved by no more than the edits before it, and those after it must still
    make up the rest of the difference in length.
    """
    return [
        (longer, piece, shift)
        for longer in range(-edits, edits + 1)
        for piece in range(edits + 1)
        for shift in range(max(-piece, longer - (edits - piece)), min(piece, longer + (edits - piece)) + 1)
    ]


def name_lookalikes(winners: DataFrame, names: DataFrame) -> DataFrame:
    """Pairs of a winner and another account whose names are at most two edits apart.

    ``winners`` and ``names`` have ``user_id`` and ``username``, without rows that have
    no name. Letter case does not count. Names are compared only if one piece of the
    winner's name stands unchanged in the other, looked up by a join, which finds every
    pair: an account has the same few pieces to look up however many winners there are.
    """
    upper = F.upper("username")
    size = F.char_length("upper")

    def piece(length, number: int, shift: int = 0):
        """Where the piece begins and how long it is, in a winner's name of ``length``."""
        part = F.floor(length / (EDITS + 1)).cast("int")
        return part * number + shift, part if number < EDITS else length - part * EDITS

    def key(length, number: int, start, count):
        text = F.substring("upper", start + 1, count)
        return F.struct(length.cast("int").alias("length"), F.lit(number).alias("piece"), text.alias("text"))

    known = winners.select(F.col("user_id").alias("winner_id"), F.col("username").alias("winner_name"), upper.alias("upper"))
    known = known.select("winner_id", "winner_name", F.col("upper").alias("winner_upper"), F.explode(F.array(*(
        key(size, number, *piece(size, number)) for number in range(EDITS + 1)
    ))).alias("key"))
    lookups = []
    for longer, number, shift in _cuts(EDITS):
        length = size - longer
        start, count = piece(length, number, shift)
        lookups.append(F.when((length > 0) & (start >= 0) & (start + count <= size), key(length, number, start, count)))
    others = names.select("user_id", "username", upper.alias("upper"))
    others = others.select("*", F.explode(F.array_compact(F.array(*lookups))).alias("key"))
    distance = F.levenshtein("winner_upper", "upper", EDITS)
    pairs = others.join(known, "key").where(F.col("user_id") != F.col("winner_id")).withColumn("distance", distance)
    return pairs.where("distance >= 0").select("winner_id", "winner_name", "user_id", "username", "distance").distinct()
