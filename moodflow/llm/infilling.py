"""Fill-in-the-middle: documents rearranged so that a model learns to fill gaps.

A text is cut at two places and its middle moved to the end, behind markers
that tell the parts. The cuts are drawn in units (characters, words, lines),
but texts are cut at character positions. ``UnitIndex`` turns one into the
other: an indexable skip list whose every link knows how many units and how
many characters it passes, so that any unit is reached in a few steps.
"""

from __future__ import annotations

import re

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from moodflow.sources.tables import read_table

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
MARKERS = "<[PSM]>"
PLAIN, PREFIX_FIRST, SUFFIX_FIRST = "plain", "psm", "spm"
# Each link of a lane spans so many links of the lane below.
STRIDE = 16


class UnitIndex:
    """An indexable skip list over the units of one text.

    The lowest lane has a link for each unit. Texts do not change once read,
    so links are promoted at regular distances instead of at random.
    """

    def __init__(self, widths: np.ndarray):
        self.size = len(widths)
        units, chars = np.ones(len(widths), dtype=np.int8), widths
        self.lanes = [(units, chars)]
        while len(chars) > STRIDE:
            heads = np.arange(0, len(chars), STRIDE)
            units = np.add.reduceat(units, heads, dtype=np.int64)
            chars = np.add.reduceat(chars, heads, dtype=np.int64)
            self.lanes.append((units, chars))

    def offset(self, unit: int) -> int:
        """The character at which a unit begins; the text's length for the unit after the last."""
        link = passed = chars = 0
        for unit_widths, char_widths in reversed(self.lanes):
            link *= STRIDE
            while link < len(unit_widths) and passed + int(unit_widths[link]) <= unit:
                passed += int(unit_widths[link])
                chars += int(char_widths[link])
                link += 1
        return chars


def unit_widths(text: str, unit: re.Pattern | None) -> np.ndarray:
    """How many characters each unit of a text takes.

    Units are the matches of ``unit`` from left to right, single characters
    without one. What lies between two matches belongs to the first of them,
    what comes before all to the first match.
    """
    if unit is None:
        return np.ones(len(text), dtype=np.int8)
    starts = [m.start() for m in unit.finditer(text) if m.end() > m.start()]
    return np.diff([0, *starts[1:], len(text)]) if starts else np.ones(min(1, len(text)), dtype=int) * len(text)


def _cutter(unit: str | None):
    """A column function: text and two draws -> its units, and the characters before each cut."""
    pattern = re.compile(unit) if unit else None

    @F.pandas_udf("units long, first long, second long")
    def cut(texts: pd.Series, one: pd.Series, two: pd.Series) -> pd.DataFrame:
        rows = []
        for text, a, b in zip(texts, one, two):
            index = UnitIndex(unit_widths(text, pattern))
            low, high = sorted((int(a) % (index.size + 1), int(b) % (index.size + 1)))
            rows.append((index.size, index.offset(low), index.offset(high)))
        return pd.DataFrame(rows, columns=["units", "first", "second"], dtype="int64")

    return cut


def rearrange(docs: DataFrame, unit: str | None = None, plain_percent: int = 10,
              suffix_first_percent: int = 20, seed: int = 1) -> DataFrame:
    """``doc_id, n, form, prefix_chars, middle_chars, output`` for each row of ``doc_id, text``.

    ``n`` counts the text's units. ``form`` is ``psm`` (prefix, suffix,
    middle), ``spm`` (suffix, prefix, middle) or ``plain`` for texts left as
    they are: ``plain_percent`` of all, empty ones, and those that hold a
    marker, as they could not be told apart again. Plain texts have no
    ``prefix_chars`` and ``middle_chars``. All draws depend on ``seed`` and
    ``doc_id`` alone, so rows that repeat an id are cut by the same draws. A null text counts as
    empty, a null id as an id of its own.
    """
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    draws = [F.conv(F.substring("digest", 1 + 8 * i, 8), 16, 10).cast("long").alias(f"draw{i}") for i in range(4)]
    plain = ((F.col("text") == "") | F.col("text").rlike(MARKERS) | (F.col("draw2") % 100 >= 100 - plain_percent))
    form = (F.when(plain, PLAIN).when(F.col("draw3") % 100 < suffix_first_percent, SUFFIX_FIRST)
             .otherwise(PREFIX_FIRST))
    first, second = F.col("cut.first"), F.col("cut.second")
    prefix = F.substr("text", F.lit(1), first.cast("int"))
    middle = F.substr("text", (first + 1).cast("int"), (second - first).cast("int"))
    suffix = F.substr("text", (second + 1).cast("int"))
    output = (F.when(F.col("form") == PLAIN, F.col("text"))
               .when(F.col("form") == PREFIX_FIRST,
                     F.concat(F.lit(PREFIX), prefix, F.lit(SUFFIX), suffix, F.lit(MIDDLE), middle))
               .otherwise(F.concat(F.lit(SUFFIX), suffix, F.lit(PREFIX), prefix, F.lit(MIDDLE), middle)))
    moved = F.col("form") != PLAIN
    return (docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), digest.alias("digest"))
                .select("doc_id", "text", *draws)
                .select("doc_id", "text", form.alias("form"), _cutter(unit)("text", "draw0", "draw1").alias("cut"))
                .select("doc_id", F.col("cut.units").alias("n"), "form",
                        F.when(moved, first).alias("prefix_chars"),
                        F.when(moved, second - first).alias("middle_chars"), output.alias("output")))


def restore(output: Column, form: Column) -> Column:
    """The text that ``rearrange`` was given, from what it returned."""
    parts = F.split(output, MARKERS, -1)
    return (F.when(form == PLAIN, output)
             .when(form == PREFIX_FIRST, F.concat(parts[1], parts[3], parts[2]))
             .otherwise(F.concat(parts[2], parts[3], parts[1])))


def infilling_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document rearranged, as digests of the new text and of the text restored from it."""
    done = rearrange(read_table(spark, tables_dir, "documents"))
    return done.select("doc_id", "n", "form", "prefix_chars", "middle_chars",
                       F.sha2("output", 256).alias("output_sha256"),
                       F.sha2(restore(F.col("output"), F.col("form")), 256).alias("restored_sha256"))
