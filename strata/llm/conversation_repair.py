"""Repair of conversations whose turns lost their structure.

A well-formed conversation is an optional system message followed by pairs of
a user and an assistant message. Rows that break this order are kept, given
another role or deleted, and messages with an empty text are inserted, so that the edits
cost least. Blank rows and repeats of an earlier row are always deleted; a
row whose text breaks off costs extra unless it is deleted.

Every edit has a letter: D(elete), I(nsert), K(eep), R(erole). Among edits of
equal cost the alphabetically least string of letters wins. Both rules fit in one whole number per state: the
high digits hold the cost, the low digits the letters from left to right,
padded with zeros at the end. The smaller number is the better repair, so a
plain minimum over the four states a conversation can be in decides
everything.

Rows follow their turn (NULL first), then role and text. NULL roles and texts
count as one space. A NULL ``conv_id`` is an id like any other. Planning holds a few bytes a row; texts
stream past their edits and are never held together, however long a conversation is.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import groupby
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WHITE = " \t\n\x0b\f\r"
SENTENCE_ENDS = ".!?"
LETTERS = " DIKR"
DIGIT_BITS = 3
START, SYSTEM, USER, ASSISTANT = range(4)
# The role that continues a conversation in each state, and the roles a row may keep there.
NEXT = (USER, USER, ASSISTANT, USER)
KEEPS = ({"s": SYSTEM, "u": USER}, {"u": USER}, {"a": ASSISTANT}, {"u": USER})
ROLE = {USER: "user", ASSISTANT: "assistant"}
# Characters of a text that order rows of one turn and role; a hash of the whole text orders the rest.
ORDER_CHARS = 40
TEXT_ORDER = ["turn", "role", "head", "hash"]


class Costs(NamedTuple):
    rerole: int = 1
    delete: int = 2
    insert: int = 5
    truncated: int = 5


@lru_cache(maxsize=100_000)
def cheapest_edits(rows: str, costs: Costs = Costs()) -> tuple[int, str]:
    """Cost and letters of the best repair. Each row is the initial of its
    role, a capital if its text breaks off, or ``x`` if it must be deleted."""
    width = DIGIT_BITS * (3 * len(rows) + 3)
    letters = (1 << width) - 1

    def before(cost: int, letter: str, rest: int) -> int:
        """The number of the edits ``rest`` with one more in front."""
        tail = rest & letters
        first = LETTERS.index(letter) << (width - DIGIT_BITS)
        return rest - tail + (cost << width) + first + (tail >> DIGIT_BITS)

    def with_inserts(best: list[int]) -> list[int]:
        for _ in range(2):
            best = [min(w, before(costs.insert, "I", best[NEXT[q]])) for q, w in enumerate(best)]
        return best

    never = (len(rows) + 3) * (sum(costs) + 1) << width
    best = with_inserts([0, never, never, 0])
    for row in reversed(rows):
        kept = costs.truncated if row.isupper() else 0
        options = []
        for q in range(4):
            ways = [before(costs.delete, "D", best[q])]
            if row != "x":
                ways.append(before(costs.rerole + kept, "R", best[NEXT[q]]))
                if row.lower() in KEEPS[q]:
                    ways.append(before(kept, "K", best[KEEPS[q][row.lower()]]))
            options.append(min(ways))
        best = with_inserts(options)
    digits = [(best[START] >> at) & 7 for at in range(width - DIGIT_BITS, -1, -DIGIT_BITS)]
    return best[START] >> width, "".join(LETTERS[d] for d in digits if d)


def _ordered(rows: DataFrame) -> DataFrame:
    """Rows with the columns that order them, and their texts."""
    role, text = (F.coalesce(F.col(c), F.lit(" ")) for c in ("role", "text"))
    return rows.select(
        "conv_id", F.col("turn").cast("long").alias("turn"), role.alias("role"),
        F.substring(text, 1, ORDER_CHARS).alias("head"), F.xxhash64(text).alias("hash"), text.alias("text"),
    )


def _row_code(role: Column, text: Column) -> Column:
    """A row as one character, repeats not yet considered."""
    body = F.rtrim(text, F.lit(WHITE))
    initial = F.substring(role, 1, 1)
    known = F.when(initial.isin("s", "u", "a"), initial).otherwise("o")
    whole = F.substring(body, -1, 1).isin(*SENTENCE_ENDS)
    return F.when(body == "", "x").otherwise(F.when(whole, known).otherwise(F.upper(known)))


def _tuples(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(c.to_pylist() for c in batch.columns), strict=True)


PLAN_SCHEMA = ("conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, "
               "cost long, audit string")
BATCH_ROWS = 2000


def _batches(rows: Iterator[tuple], names: list[str], types: list[pa.DataType]) -> Iterator[pa.RecordBatch]:
    def packed(held: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*held, strict=True), types, strict=True)], names)

    held = []
    for row in rows:
        held.append(row)
        if len(held) == BATCH_ROWS:
            yield packed(held)
            held = []
    if held:
        yield packed(held)


def plan_repairs(rows: DataFrame, costs: Costs = Costs()) -> DataFrame:
    """Faults and best edits of every conversation of ``rows`` (conv_id, turn,
    role, text; other columns are ignored). A row counts by its first fault:
    ``blank``, ``duplicate`` (its role and text stood before) or ``truncated``. ``gaps``
    counts missing turns, ``illegal`` neighbours out of order, and ``audit`` holds the edits' letters."""

    def judged(conv_id: int | None, group: Iterator[tuple]) -> tuple:
        seen, turns, code, illegal, last = set(), set(), [], 0, None
        blank = duplicate = 0
        for _, turn, role, _, text_hash, row in group:
            turns.add(turn)
            if row == "x":
                blank += 1
            elif (role, text_hash) in seen:
                duplicate += 1
                row = "x"
            seen.add((role, text_hash))
            code.append(row)
            if last is not None:
                illegal += last + role[:1] not in ("su", "ua", "au")
            last = role[:1]
        turns.discard(None)
        gaps = max(turns) - min(turns) + 1 - len(turns) if turns else 0
        cost, audit = cheapest_edits("".join(code), costs)
        return conv_id, gaps, blank, duplicate, sum(c.isupper() for c in code), illegal, cost, audit

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        plans = (judged(k, g) for k, g in groupby(_tuples(batches), key=lambda r: r[0]))
        fields = [f.split() for f in PLAN_SCHEMA.split(", ")]
        yield from _batches(plans, [n for n, _ in fields], [pa.string() if t == "string" else pa.int64() for _, t in fields])

    light = _ordered(rows).withColumn("code", _row_code(F.col("role"), F.col("text"))).drop("text")
    return light.repartition("conv_id").sortWithinPartitions("conv_id", *TEXT_ORDER).mapInArrow(run, PLAN_SCHEMA)


def apply_repairs(rows: DataFrame, plans: DataFrame) -> DataFrame:
    """The repaired messages of all conversations: ``conv_id``, ``position``
    from 0, ``role`` and ``text``. Conversations left without a message do not appear."""

    def edited(conv_id: int | None, group: Iterator[tuple]) -> Iterator[tuple]:
        letters, state, position = iter(next(group)[1]), START, 0
        for letter in letters:
            role, text = (None, "") if letter == "I" else next(group)[2:]
            if letter == "D":
                continue
            state = KEEPS[state][role[:1]] if letter == "K" else NEXT[state]
            yield conv_id, position, role if letter == "K" else ROLE[state], text
            position += 1

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        messages = (m for k, g in groupby(_tuples(batches), key=lambda r: r[0]) for m in edited(k, g))
        yield from _batches(messages, ["conv_id", "position", "role", "text"], [pa.int64(), pa.int64(), pa.string(), pa.string()])

    both = _ordered(rows).withColumn("audit", F.lit(None).cast("string")).unionByName(
        plans.select("conv_id", "audit"), allowMissingColumns=True)
    first = F.col("audit").isNull()
    ordered = both.withColumn("is_row", first).repartition("conv_id").sortWithinPartitions("conv_id", "is_row", *TEXT_ORDER)
    return ordered.select("conv_id", "audit", "role", "text").mapInArrow(
        run, "conv_id long, position long, role string, text string")


def digest_messages(messages: DataFrame) -> DataFrame:
    """``conv_id`` and ``sha256`` of each conversation's ``role:text`` lines,
    joined by line feeds and hashed as they stream by."""

    def digest(group: Iterator[tuple]) -> str:
        total, joint = hashlib.sha256(), ""
        for _, role, text in group:
            total.update(f"{joint}{role}:{text}".encode())
            joint = "\n"
        return total.hexdigest()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        digests = ((k, digest(g)) for k, g in groupby(_tuples(batches), key=lambda r: r[0]))
        yield from _batches(digests, ["conv_id", "sha256"], [pa.int64(), pa.string()])

    ordered = messages.repartition("conv_id").sortWithinPartitions("conv_id", "position")
    return ordered.select("conv_id", "role", "text").mapInArrow(run, "conv_id long, sha256 string")
