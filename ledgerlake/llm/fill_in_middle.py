"""Fill-in-middle transformation: training texts whose middle comes last.

A text is cut at two places into prefix, middle and suffix, which are written behind marks:
prefix, suffix, middle (``psm``) or suffix, prefix, middle (``spm``). The places fall between
units, such as characters, words or lines. One full match of ``(unit)*`` finds them all: the
regex library keeps every repetition of a group, so the group's ends give the number of units
and both cut offsets. What is cut where follows from the document's id and a seed alone, so a
rerun or a lost task writes the same texts.

Null and empty texts, texts that hold a mark, and a share of the others stay as they are
(``plain``), so every output can be turned back into its text. Repeated rows are cut alike. A
null id is drawn as an empty one.
"""

from __future__ import annotations

import hashlib
from functools import cache

import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlake.llm.text import STEP, slices

PREFIX, SUFFIX, MIDDLE = MARKS = ("<P>", "<S>", "<M>")
#: Any one character, line breaks included.
CHARACTER = r"(?s:.)"
#: Characters matched at once: matching takes up to 200 bytes for each.
SPAN = 1 << 20

OUTPUT = "id long, n long, form string, prefix_chars long, middle_chars long, output string"


@cache
def _repeated(unit: str) -> regex.Pattern:
    return regex.compile(f"({unit})*")


def unit_ends(text: str, unit: str = CHARACTER, span: int = SPAN) -> list[int]:
    """Offset of each unit's end, all from one full match of the text.

    To bound memory, the beginning of a text longer than ``span`` is matched in parts, each of
    which starts behind the last whole unit; units must be shorter than ``span``. Raises
    ``ValueError`` if the text does not consist of units.
    """
    found: list[int] = []
    at = 0
    while len(text) - at > span:
        ends = _repeated(unit).match(text, at, at + span).ends(1)[:-1]  # the last one may be cut short
        if not ends:
            raise ValueError(f"no sequence of {unit!r} at offset {at}")
        found += ends
        at = ends[-1]
    rest = _repeated(unit).fullmatch(text, at)
    if rest is None:
        raise ValueError(f"no sequence of {unit!r} at offset {at}")
    return found + rest.ends(1)


def draws(key: int | None, seed: int) -> list[int]:
    """Four numbers below 2**32 that depend on the seed and the document's id."""
    digest = hashlib.sha256(f"{seed}:{'' if key is None else key}".encode()).hexdigest()
    return [int(digest[i : i + 8], 16) for i in range(0, 32, 8)]


def rearrange(text: str, key: int | None, unit: str, plain: int, spm: int, seed: int) -> tuple:
    """(units, form, characters before the middle and in it, output) of one text."""
    ends = [0, *unit_ends(text, unit)]
    n = len(ends) - 1
    one, other, keep, order = draws(key, seed)
    if not text or any(mark in text for mark in MARKS) or keep % 100 >= 100 - plain:
        return n, "plain", None, None, text
    first, second = sorted((ends[one % (n + 1)], ends[other % (n + 1)]))
    before, middle, after = text[:first], text[first:second], text[second:]
    if order % 100 < spm:
        return n, "spm", first, second - first, f"{SUFFIX}{after}{PREFIX}{before}{MIDDLE}{middle}"
    return n, "psm", first, second - first, f"{PREFIX}{before}{SUFFIX}{after}{MIDDLE}{middle}"


def fill_in_middle(
    docs: DataFrame,
    unit: str = CHARACTER,
    plain: int = 10,
    spm: int = 20,
    seed: int = 1,
    id_col: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """(id, n, form, prefix_chars, middle_chars, output) per row, ``n`` being its number of units.

    ``plain`` percent of the texts stay as they are, and ``spm`` percent of the others are
    written suffix first.
    """

    def transform(batches):
        for batch in slices(batches, "text", STEP):
            keys = batch.column("id").to_pylist()
            rows = [rearrange(t.as_py() or "", k, unit, plain, spm, seed) for k, t in zip(keys, batch.column("text"))]
            n, form, before, middle, output = zip(*rows)
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(n, pa.int64()), pa.array(form, pa.string()), pa.array(before, pa.int64()),
                 pa.array(middle, pa.int64()), pa.array(output, pa.string())],
                ["id", "n", "form", "prefix_chars", "middle_chars", "output"],
            )

    return docs.select(F.col(id_col).cast("long").alias("id"), F.col(text).alias("text")).mapInArrow(transform, OUTPUT)


def restore(output: Column, form: Column) -> Column:
    """The text that an output was made from."""
    part = F.split(output, "|".join(MARKS), -1)
    psm, spm = F.concat(part[1], part[3], part[2]), F.concat(part[2], part[3], part[1])
    return F.when(form == "psm", psm).when(form == "spm", spm).otherwise(output)
