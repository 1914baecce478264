"""Fill in the middle: texts cut in three, with the middle last, for a model to predict from both sides."""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkstats.llm.tokens import slices

#: What stands before the prefix, the suffix and the middle.
MARKS = ("<P>", "<S>", "<M>")
#: Every so many nodes of a lane, one stands in the lane above it.
STRIDE = 16
PLAIN, PSM, SPM = "plain", "psm", "spm"


class UnitList:
    """The units of a text in order, as a skip list that finds the place of any of them.

    The lowest lane has a node per unit, each express lane one for every
    ``STRIDE`` nodes below.  A node carries the units and the code points from
    itself to the next node of its lane.
    """

    def __init__(self, text: str, unit: re.Pattern | None = None) -> None:
        if unit is None:  # all widths are one: an array that takes up no memory
            points = np.broadcast_to(np.int64(1), len(text))
        else:
            starts = [found.start() for found in unit.finditer(text)]
            points = np.diff(np.unique([0, *starts[1:], len(text)]))
        self.lanes = [(np.broadcast_to(np.int64(1), len(points)), points)]
        while len(points) > STRIDE:
            starts = np.arange(0, len(points), STRIDE)
            units, points = (np.add.reduceat(widths, starts) for widths in self.lanes[-1])
            self.lanes.append((units, points))

    def __len__(self) -> int:
        return int(self.lanes[-1][0].sum())

    def place(self, rank: int) -> int:
        """The code points before the unit of this rank, or in the whole text if it has only so many units."""
        node = units = points = 0
        for unit_widths, point_widths in reversed(self.lanes):
            node *= STRIDE
            while node < len(unit_widths) and units + unit_widths[node] <= rank:
                units += int(unit_widths[node])
                points += int(point_widths[node])
                node += 1
        return points


def fill_in_middle(
    docs: DataFrame,
    seed: int = 1,
    percent: int = 90,
    suffix_first: int = 20,
    unit: str | None = None,
    marks: tuple[str, str, str] = MARKS,
) -> DataFrame:
    """Cut whole texts of ``docs(doc_id, text)`` at two random places and move the middle to the end.

    Of all texts ``percent`` in a hundred are moved, and of these ``suffix_first``
    in a hundred have their suffix before their prefix (``spm``, else ``psm``).
    The rest stay as they are (``plain``), as do empty texts and those that hold
    one of ``marks``.  A text is cut between units: matches of the pattern
    ``unit``, each with what follows up to the next, or code points if none is given.

    Returns a row per row: ``doc_id``, ``n`` (units), ``form``, ``prefix_chars``,
    ``middle_chars`` (null if plain) and ``output``.  Choices depend on ``seed``
    and ``doc_id`` only, so reruns agree; rows without an id share theirs.  A null
    text counts as empty.  ``restored_text`` turns an output back.
    """
    pattern = None if unit is None else re.compile(unit)
    before_prefix, before_suffix, before_middle = marks

    def move(doc_id: int | None, text: str) -> tuple:
        units = UnitList(text, pattern)
        digest = sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()
        one, other, moved, order = (int(digest[i : i + 8], 16) for i in range(0, 32, 8))
        if not text or moved % 100 >= percent or any(mark in text for mark in marks):
            return len(units), PLAIN, None, None, text
        start, end = map(units.place, sorted(cut % (len(units) + 1) for cut in (one, other)))
        prefix, suffix = before_prefix + text[:start], before_suffix + text[end:]
        form, sides = (SPM, suffix + prefix) if order % 100 < suffix_first else (PSM, prefix + suffix)
        return len(units), form, start, end - start, sides + before_middle + text[start:end]

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            ids = batch.column("doc_id")
            moved = zip(*(move(i, text or "") for i, text in zip(ids.to_pylist(), batch.column("text").to_pylist())))
            types = [pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.string()]
            yield pa.RecordBatch.from_arrays([ids, *map(pa.array, moved, types)], names)

    names = ["doc_id", "n", "form", "prefix_chars", "middle_chars", "output"]
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return texts.mapInArrow(run, "doc_id long, n long, form string, prefix_chars long, middle_chars long, output string")


def restored_text(output: Column | str, form: Column | str, marks: tuple[str, str, str] = MARKS) -> Column:
    """The text that ``fill_in_middle`` turned into ``output``."""
    output, form = (F.col(x) if isinstance(x, str) else x for x in (output, form))
    parts = F.split(output, "|".join(rf"\Q{mark}\E" for mark in marks), -1)
    order = {PSM: (1, 3, 2), SPM: (2, 3, 1)}
    whole = {name: F.concat(*(F.get(parts, F.lit(i)) for i in places)) for name, places in order.items()}
    return F.when(form == PSM, whole[PSM]).when(form == SPM, whole[SPM]).otherwise(output)
