"""Fill-in-the-middle examples: texts cut in three and put together in another order.

A text is a row of units, each a word with the white space before it; white
space at the end is a unit of its own.  Cuts are drawn in units, but strings
are cut in characters.  An indexable skip list turns one into the other: every
sixteenth node of a lane also stands on the next lane, and each node carries
how many units and how many characters lie up to its successor.  A search goes
along the highest lane while it stays short of its rank, then one lane down.
All ranks of many texts go down the lanes side by side.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F
from pyspark.sql.types import StructType

from mentionflow.llm.texts import slices

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
#: Nodes of a lane for each one on the lane above it.
_FAN = 16


class SkipList:
    """Characters before any unit of a row of units, by the widths of the lanes."""

    def __init__(self, characters: np.ndarray):
        self.lanes = [(np.ones(len(characters), np.int64), characters)]
        while len(self.lanes[-1][0]) > _FAN:
            starts = np.arange(0, len(self.lanes[-1][0]), _FAN)
            self.lanes.append(tuple(np.add.reduceat(x, starts) for x in self.lanes[-1]))

    def characters_before(self, ranks: np.ndarray) -> np.ndarray:
        """Characters in the first ``rank`` units, for each of ``ranks``."""
        node, units, characters = (np.zeros(len(ranks), np.int64) for _ in range(3))
        for steps, widths in reversed(self.lanes):
            going = np.arange(len(ranks))
            while len(going):
                going = going[node[going] < len(steps)]
                going = going[units[going] + steps[node[going]] <= ranks[going]]
                units[going] += steps[node[going]]
                characters[going] += widths[node[going]]
                node[going] += 1
            node *= _FAN
        return characters


def unit_widths(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Characters of every unit of all texts in a row, and how many units each text has."""
    joined = np.frombuffer(b"".join(texts), np.uint8)
    ends = np.cumsum(np.fromiter(map(len, texts), np.int64, len(texts)))
    blank = (joined == 32) | ((joined >= 9) & (joined <= 13))
    last = np.zeros(len(joined) + 1, bool)  # bytes that end a unit
    last[1:-1] = ~blank[:-1] & blank[1:]
    last[ends] = True
    last[0] = False
    stops = np.flatnonzero(last)
    # a character counts where it begins
    begun = np.concatenate([[0], np.cumsum((joined & 0xC0) != 0x80)])[stops]
    return np.diff(begun, prepend=0), np.diff(np.searchsorted(stops, ends, "right"), prepend=0)


def _draws(seed: int, id: str) -> list[Column]:
    digits = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(id).cast("string"), F.lit(""))), 256)
    return [F.conv(F.substring(digits, 1 + 8 * i, 8), 16, 10).cast("bigint") for i in range(4)]


def rearrange(docs: DataFrame, share: int = 50, suffix_first: int = 80, seed: int = 42,
              id: str = "doc_id", text: str = "text") -> DataFrame:
    """``id, n_units, form, prefix_chars, middle_chars, output`` of every whole text.

    ``share`` percent of the texts are cut in front of two units (or the end)
    drawn by a hash of ``seed`` and the id, and ``suffix_first`` percent of
    those have form ``spm``, the others ``psm``.  The rest stay ``plain``, as
    do texts that are empty or NULL (both come out empty) or hold a mark, so
    that :func:`restore` always finds its way back.  A NULL id counts as an
    empty one; rows with equal ids get equal draws.
    """
    h1, h2, h3, h4 = _draws(seed, id)
    held = F.coalesce(F.col(text), F.lit(""))
    plain = (held == "") | (h3 % 100 >= share)
    for mark in (PREFIX, SUFFIX, MIDDLE):
        plain |= held.contains(mark)
    form = F.when(plain, "plain").when(h4 % 100 < suffix_first, "spm").otherwise("psm")
    source = docs.select(F.col(id), h1.alias("__h1"), h2.alias("__h2"), form.alias("__form"), held.cast("binary").alias("__text"))
    schema = StructType([source.schema[0], *StructType.fromDDL(
        "n_units bigint, form string, prefix_chars bigint, middle_chars bigint, output string").fields])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, end in slices(batch.column(4)):
                part = batch.slice(start, end - start)
                texts, forms = part.column(4).to_pylist(), part.column(3).to_pylist()
                widths, n = unit_widths(texts)
                cut = np.flatnonzero(np.array(forms) != "plain")
                draws = np.sort([part.column(i).to_numpy()[cut] % (n[cut] + 1) for i in (1, 2)], axis=0)
                units, first = SkipList(widths), (np.cumsum(n) - n)[cut]
                before, one, two = (units.characters_before(first + x) for x in (0, *draws))
                prefix, middle = (np.full(len(part), -1) for _ in range(2))
                prefix[cut], middle[cut] = one - before, two - one
                output = list(texts)
                for i, a, b in zip(cut.tolist(), prefix[cut].tolist(), (two - before).tolist()):
                    output[i] = _joined(texts[i].decode(), a, b, forms[i]).encode()
                uncut = prefix < 0
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array(n), part.column(3), pa.array(prefix, mask=uncut), pa.array(middle, mask=uncut),
                     pa.array(output, pa.binary()).cast(pa.string())], schema.names)

    return source.mapInArrow(run, schema)


def _joined(text: str, a: int, b: int, form: str) -> str:
    if form == "psm":
        return "".join([PREFIX, text[:a], SUFFIX, text[b:], MIDDLE, text[a:b]])
    return "".join([SUFFIX, text[b:], PREFIX, text[:a], MIDDLE, text[a:b]])


def restore(output: str | Column, form: str | Column) -> Column:
    """The text that :func:`rearrange` made ``output`` from."""
    output, form = (F.col(x) if isinstance(x, str) else x for x in (output, form))

    def split(held: Column, mark: str) -> tuple[Column, Column]:
        head = F.substring_index(held, mark, 1)
        return head, held.substr(F.length(head) + 1 + len(mark), F.length(held))

    def parts(second: str) -> tuple[Column, Column, Column]:
        first, rest = split(output.substr(F.lit(4), F.length(output)), second)
        return first, *split(rest, MIDDLE)

    prefix, suffix, middle = parts(SUFFIX)
    end, start, between = parts(PREFIX)
    return (F.when(form == "psm", F.concat(prefix, middle, suffix))
            .when(form == "spm", F.concat(start, between, end)).otherwise(output))
