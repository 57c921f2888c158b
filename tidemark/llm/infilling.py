"""Fill-in-the-middle examples: cut each text in three and move its middle to the end.

A model that reads prefix and suffix first learns to write what belongs between them. The
cuts are drawn per document in whole units (characters, words or lines), so they are ranks
among units, while strings are sliced at code points. An indexable skip list leads from one
to the other: each link of its express lanes carries how many units and how many code points
it passes, and a search descends by adding up widths until it stands at the rank exactly.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.buffers import mix, text_bytes, text_slices

PLAIN, PREFIX_FIRST, SUFFIX_FIRST = "plain", "psm", "spm"
CHARACTER, WORD, LINE = "character", "word", "line"
#: A lane has one in so many nodes of the lane below it.
_SPARSER = 8
_SLICE = 1_000_000


@dataclass(frozen=True)
class Infilling:
    #: What texts are cut into. A word or line ends with the white space or line feed after it;
    #: white space before the first word is a unit of its own.
    unit: str = CHARACTER
    prefix: str = "<P>"
    suffix: str = "<S>"
    middle: str = "<M>"
    #: Of 100 texts, how many stay as they are, and of 100 others, how many begin with the suffix.
    plain: int = 10
    suffix_first: int = 20
    #: Another seed draws other cuts and forms.
    seed: int = 1


class SkipList:
    """Units in order, each with its width in code points, findable by their rank."""

    def __init__(self, offsets: np.ndarray):
        """``offsets``: code points before each unit, and at the end those of all units."""
        size = len(offsets) - 1
        nodes = np.arange(size)
        heights = mix(nodes.astype(np.uint64))
        self.lanes = []
        below = None
        sparse = 1
        while below is None or len(nodes) > _SPARSER:
            if below is not None:
                nodes = nodes[(heights[nodes] % np.uint64(sparse) == 0) | (nodes == 0)]
            # The last node's link leads to the end, where no link begins.
            bounds = np.append(nodes, size)
            units = np.append(np.diff(bounds), np.iinfo(np.int64).max)
            points = np.append(np.diff(offsets[bounds]), 0)
            down = np.arange(len(bounds)) if below is None else np.searchsorted(below, bounds)
            self.lanes.append((units, points, down))
            below = bounds
            sparse *= _SPARSER

    def code_points(self, ranks: np.ndarray) -> np.ndarray:
        """Code points before the unit of each rank."""
        node = np.zeros(len(ranks), np.int64)
        left, passed = ranks.astype(np.int64), np.zeros(len(ranks), np.int64)
        for units, points, down in reversed(self.lanes):
            moving = np.flatnonzero(units[node] <= left)
            while len(moving):
                at = node[moving]
                left[moving] -= units[at]
                passed[moving] += points[at]
                node[moving] = at + 1
                moving = moving[units[at + 1] <= left[moving]]
            node = down[node]
        return passed


def _unit_begins(data: np.ndarray, bounds: np.ndarray, unit: str) -> tuple[np.ndarray, np.ndarray]:
    """For each byte, whether a code point and whether a unit begins with it."""
    points = (data & 0xC0) != 0x80
    if unit == CHARACTER:
        return points, points
    before = np.append(np.uint8(10), data[:-1])
    if unit == LINE:
        begins = before == 10
    else:
        space = (data == 32) | ((data >= 9) & (data <= 13))
        begins = ~space & np.append(True, space[:-1])
    begins[bounds[:-1][bounds[:-1] < len(data)]] = True
    return points, begins


def _draw(digest: Column, number: int) -> Column:
    """The digest's group of eight hexadecimal digits with that number, as an integer."""
    return F.conv(F.substring(digest, 1 + 8 * number, 8), 16, 10).cast("long")


def infilling_examples(documents: DataFrame, infilling: Infilling = Infilling()) -> DataFrame:
    """Texts as fill-in-the-middle examples.

    Returns one row per input row: doc_id, n_units, form, prefix_chars, middle_chars and
    output. ``form`` is ``psm`` (prefix, suffix, middle), ``spm`` (suffix, prefix, middle) or
    ``plain``: the text itself, where it is empty or null, holds a marker, or was drawn to stay.
    The two lengths count code points and are null for plain ones. Cuts depend on doc_id and
    seed alone, so rows that repeat an id draw alike; a null id draws like an empty one.
    """
    if infilling.unit not in (CHARACTER, WORD, LINE):
        raise ValueError(f"unknown unit: {infilling.unit}")
    text = F.coalesce("text", F.lit(""))
    key = F.concat(F.lit(f"{infilling.seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit("")))
    markers = (infilling.prefix, infilling.suffix, infilling.middle)
    marked = F.lit(False)
    for marker in markers:
        marked = marked | F.contains("text", F.lit(marker))
    drawn = documents.select("doc_id", text.alias("text"), F.sha2(key, 256).alias("digest")).select(
        "doc_id", "text", *(_draw(F.col("digest"), i).alias(f"draw{i}") for i in range(4))
    )
    planned = drawn.select(
        "doc_id", "text", "draw0", "draw1",
        F.when((F.col("text") == "") | marked | (F.col("draw2") % 100 >= 100 - infilling.plain), PLAIN)
        .when(F.col("draw3") % 100 < infilling.suffix_first, SUFFIX_FIRST).otherwise(PREFIX_FIRST).alias("form"),
    )

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in text_slices(batch, most=_SLICE):
                data, bounds = text_bytes(rows.column("text"))
                points, begins = _unit_begins(data, bounds, infilling.unit)
                offsets = np.append(0, np.cumsum(points))
                places = np.flatnonzero(begins)
                first = np.searchsorted(places, bounds)
                units = SkipList(offsets[np.append(places, len(data))])
                count = np.diff(first)
                draws = np.stack([rows.column(f"draw{i}").to_numpy() % (count + 1) for i in (0, 1)])
                start = offsets[bounds[:-1]]
                ends = [units.code_points(first[:-1] + rank) - start for rank in (draws.min(0), draws.max(0))]
                output, forms = [], rows.column("form").to_pylist()
                for text, form, a, b in zip(rows.column("text").to_pylist(), forms, *(x.tolist() for x in ends), strict=True):
                    if form == PREFIX_FIRST:
                        text = f"{markers[0]}{text[:a]}{markers[1]}{text[b:]}{markers[2]}{text[a:b]}"
                    elif form == SUFFIX_FIRST:
                        text = f"{markers[1]}{text[b:]}{markers[0]}{text[:a]}{markers[2]}{text[a:b]}"
                    output.append(text)
                plain = np.array([form == PLAIN for form in forms], dtype=bool)
                yield pa.record_batch(
                    [
                        rows.column("doc_id"), pa.array(count, pa.int64()), rows.column("form"),
                        pa.array(ends[0], pa.int64(), mask=plain),
                        pa.array(ends[1] - ends[0], pa.int64(), mask=plain), pa.array(output, pa.string()),
                    ],
                    names=["doc_id", "n_units", "form", "prefix_chars", "middle_chars", "output"],
                )

    kind = documents.schema["doc_id"].dataType.simpleString()
    return planned.mapInArrow(
        cut, f"doc_id {kind}, n_units long, form string, prefix_chars long, middle_chars long, output string"
    )


def restored_text(output: Column, form: Column, infilling: Infilling = Infilling()) -> Column:
    """The text that an example was made from."""
    markers = [infilling.prefix, infilling.suffix, infilling.middle]
    # No text with a marker was cut, so each marker stands in the output once.
    parts = F.split(output, "|".join(rf"\Q{m}\E" for m in markers))
    prefix, suffix = F.when(form == PREFIX_FIRST, F.get(parts, F.lit(1))).otherwise(F.get(parts, F.lit(2))), F.when(
        form == PREFIX_FIRST, F.get(parts, F.lit(2))
    ).otherwise(F.get(parts, F.lit(1)))
    return F.when(form == PLAIN, output).otherwise(F.concat(prefix, F.get(parts, F.lit(3)), suffix))
