"""Joining texts that differ in a few characters."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def similar_texts(left: DataFrame, right: DataFrame, distance: int = 2) -> DataFrame:
    """All pairs of a text of ``left`` and one of ``right`` at an edit distance up to ``distance``.

    Each side has one column of distinct texts that are not empty; the result has both columns and
    ``distance``. Characters are Unicode code points.

    A right text is cut into ``distance + 1`` parts of even length. That many edits cannot touch all
    parts, so one of them also occurs in the left text, moved by at most ``distance`` characters.
    Only texts that agree in such a part, its number and the length of the whole right text are
    compared. Spark splits the texts of a very common part over several tasks.
    """
    text, other = left.columns[0], right.columns[0]
    parts = F.explode(F.sequence(F.lit(0), F.lit(distance))).alias("part")

    def bounds(frame: DataFrame) -> DataFrame:
        begin, end = (F.floor((F.col("part") + i) * F.col("size") / (distance + 1)).cast("int") for i in (0, 1))
        return frame.withColumn("begin", begin).withColumn("width", end - begin)

    cut = bounds(right.select(other, F.char_length(other).alias("size"), parts))
    cut = cut.select(other, "size", "part", F.substring(other, F.col("begin") + 1, F.col("width")).alias("piece"))

    size = F.char_length(text)
    sizes = F.explode(F.sequence(F.greatest(size - distance, F.lit(1)), size + distance)).alias("size")
    probes = bounds(left.select(text, sizes).select(text, "size", parts))
    probes = probes.select("*", F.explode(F.sequence(F.lit(-distance), F.lit(distance))).alias("moved")).withColumn("begin", F.col("begin") + F.col("moved"))
    probes = probes.where((F.col("begin") >= 0) & (F.col("begin") + F.col("width") <= F.char_length(text)))
    probes = probes.select(text, "size", "part", F.substring(text, F.col("begin") + 1, F.col("width")).alias("piece")).distinct()

    pairs = probes.join(cut, ["size", "part", "piece"]).select(text, other, F.levenshtein(text, other, distance).alias("distance"))
    return pairs.where("distance >= 0").distinct()
