"""Repair the order of roles in conversations with the cheapest edits.

A whole conversation is empty, or an optional system turn and then user and
assistant turns by turns, ending with the assistant.  Each row may be kept,
given another role or deleted, and rows without text may be inserted.  The
cheapest edits are found by depth-first branch and bound over the rows.
"""

from __future__ import annotations

import hashlib
from array import array
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from cairn.llm.storage import carrying

REROLE, DELETE, INSERT, TRUNCATED = 2, 3, 2, 1
_NEVER = 1 << 60

#: How far a repaired conversation is: nothing yet, after the system's, the assistant's or the user's turn.
_BEGIN, _SYSTEM, _ASSISTANT, _USER = range(4)
#: The place that each role leads to from a place.
_NEXT = [{"s": _SYSTEM, "u": _USER}, {"u": _USER}, {"u": _USER}, {"a": _ASSISTANT}]
_ADDED = ["u", "u", "u", "a"]
_ROLES = {"u": "user", "a": "assistant"}


def _steps(role: str, fault: str, place: int) -> list[tuple[str, int, int]]:
    """What may be done with a row at a place: the edit, its cost and the place it leads to."""
    steps = [("D", DELETE, place)]
    if fault not in "bd":
        extra = TRUNCATED if fault == "t" else 0
        if role in _NEXT[place]:
            steps.append(("K", extra, _NEXT[place][role]))
        steps.append(("R", extra + REROLE, _NEXT[place][_ADDED[place]]))
    return steps


def _bounds(roles: str, faults: str) -> list[array]:
    """For each place and row the cost below which the rest, from that row on, can't be finished."""
    bounds = [array("q", [_NEVER]) * (len(roles) + 1) for _ in range(4)]
    for row in range(len(roles), -1, -1):
        if row == len(roles):
            rest = [0, _NEVER, 0, _NEVER]
        else:
            rest = [min(cost + bounds[to][row + 1] for _, cost, to in _steps(roles[row], faults[row], place)) for place in range(4)]
        rest[_USER] = min(rest[_USER], rest[_ASSISTANT] + INSERT)
        for place in (_BEGIN, _SYSTEM, _ASSISTANT):
            rest[place] = min(rest[place], rest[_USER] + INSERT)
        for place in range(4):
            bounds[place][row] = rest[place]
    return bounds


def cheapest_edits(roles: str, faults: str) -> tuple[int, str]:
    """The least cost of a repair and its edits: a letter each for Keep, Rerole, Delete and Insert.

    roles has the initial of each row's role, faults b (blank), d (duplicate), t
    (truncated) or a space.  Among equally cheap edits the first in ASCII order
    is taken.

    The search goes on with the branch of the lowest bound first, and among
    equal ones in the letters' order.  So of the prefixes that reach a place at
    the same cost the first one wins, and the same holds for whole repairs.
    """
    bounds = _bounds(roles, faults)
    best_cost, best = DELETE * len(roles), "D" * len(roles)
    reached = [array("q", [_NEVER]) * (len(roles) + 1) for _ in range(4)]
    edits: list[str] = []
    stack = [(0, "", 0, _BEGIN, 0)]
    while stack:
        depth, edit, row, place, cost = stack.pop()
        if cost + bounds[place][row] >= best_cost or cost >= reached[place][row]:
            continue
        reached[place][row] = cost
        edits[depth:] = [edit]
        if row == len(roles) and place in (_BEGIN, _ASSISTANT):
            best_cost, best = cost, "".join(edits)
            continue
        steps = [("I", INSERT, _NEXT[place][_ADDED[place]], row)]
        if row < len(roles):
            steps += [(*step, row + 1) for step in _steps(roles[row], faults[row], place)]
        branches = [(cost + more + bounds[to][after], letter, after, to, cost + more) for letter, more, to, after in steps]
        stack += [(depth + 1, *branch[1:]) for branch in sorted(branches, reverse=True)]
    return best_cost, best


def _text_order(text: Column) -> list[Column]:
    """Tells texts apart and mostly sorts them, without their whole length."""
    return [F.substring(text, 1, 40), F.md5(text)]


def find_edits(conversations: DataFrame) -> DataFrame:
    """For each conversation its faults and the cheapest edits that repair it.

    Takes rows with ``conv_id``, ``turn``, ``role`` and ``text``, ordered by
    turn, nulls first, and within a turn by role and text.  A null role or text
    counts as an empty one.  Each row has one fault at most: it is blank (white
    space only), duplicate (role and text as in an earlier row) or truncated
    (the last character isn't ``.``, ``!`` or ``?``).

    Returns conv_id, gaps (missing numbers between the first and the last
    turn), blank, duplicate, truncated, illegal (neighbours whose roles don't
    follow each other), cost and audit: a letter for each edit in order.  Rows
    without a conv_id are one conversation.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    rows = conversations.select("conv_id", "turn", role.alias("role"), *[key.alias(f"text_{k}") for k, key in enumerate(_text_order(text))], F.regexp_extract(text, r"([^\x20\x09-\x0D])[\x20\x09-\x0D]*\z", 1).alias("last"))
    same = Window.partitionBy("conv_id", "role", "text_0", "text_1").orderBy(F.col("turn").asc_nulls_first())
    rows = rows.withColumn("nth", F.row_number().over(same))
    fault = F.when(F.col("last") == "", "b").when(F.col("nth") > 1, "d").when(~F.col("last").isin(".", "!", "?"), "t").otherwise(" ")
    initial = F.substring("role", 1, 1)
    rows = rows.withColumns({"fault": fault, "initial": F.when(initial.isin("s", "u", "a"), initial).otherwise("?")})
    rows = rows.repartition("conv_id").sortWithinPartitions("conv_id", F.col("turn").asc_nulls_first(), "role", "text_0", "text_1", "nth")

    def searched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        each = (row for batch in batches for row in zip(*[column.to_pylist() for column in batch.columns]))
        found = []
        for conv_id, own in groupby(each, itemgetter(0)):
            roles, faults, first, last, turns = bytearray(), bytearray(), None, None, 0
            for _, turn, initial, fault in own:
                roles += initial.encode()
                faults += fault.encode()
                turns += turn is not None and turn != last
                first, last = (turn if first is None else first), turn
            roles, faults = roles.decode(), faults.decode()
            gaps = last - first + 1 - turns if turns else 0
            illegal = sum(pair not in (("s", "u"), ("u", "a"), ("a", "u")) for pair in zip(roles, roles[1:]))
            found.append((conv_id, gaps, *map(faults.count, "bdt"), illegal, *cheapest_edits(roles, faults)))
            if len(found) == 1000:
                yield _batch(found, result)
                found = []
        if found:
            yield _batch(found, result)

    result = carrying(conversations, ["conv_id"], "gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string")
    return rows.select("conv_id", "turn", "initial", "fault").mapInArrow(searched, result)


def _batch(rows: list[tuple], schema: StructType) -> pa.RecordBatch:
    return pa.RecordBatch.from_pydict(dict(zip(schema.names, map(list, zip(*rows)))))


def apply_edits(conversations: DataFrame, found: DataFrame) -> DataFrame:
    """The rows of the repaired conversations, from the rows and what find_edits has found for them.

    Returns conv_id, place (from 0), edit (K, R or I), role and text.  The rows
    of a conversation lie together and in order within one partition.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    rows = conversations.select("conv_id", "turn", role.alias("role"), text.alias("text"), F.lit(None).cast("string").alias("audit"))
    rows = rows.unionByName(found.select("conv_id", "audit"), allowMissingColumns=True).repartition("conv_id")
    rows = rows.sortWithinPartitions("conv_id", F.col("audit").isNull(), F.col("turn").asc_nulls_first(), "role", *_text_order(F.col("text")))

    def repaired(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        each = (row for batch in batches for row in zip(*[column.to_pylist() for column in batch.columns]))
        done, size = [], 0
        for conv_id, own in groupby(each, itemgetter(0)):
            place, at = 0, _BEGIN
            for edit in next(own)[3]:
                _, role, text, _ = (conv_id, None, "", None) if edit == "I" else next(own)
                if edit == "D":
                    continue
                initial = role[0] if edit == "K" else _ADDED[at]
                done.append((conv_id, place, edit, role if edit == "K" else _ROLES[initial], text))
                place, at, size = place + 1, _NEXT[at][initial], size + len(text) + 100
                if size > 1 << 22:
                    yield _batch(done, result)
                    done, size = [], 0
        if done:
            yield _batch(done, result)

    result = carrying(conversations, ["conv_id"], "place long, edit string, role string, text string")
    return rows.select("conv_id", "role", "text", "audit").mapInArrow(repaired, result)


def digests(repaired: DataFrame) -> DataFrame:
    """conv_id and sha256: the digest of each conversation's lines ``role:text``, for rows as apply_edits returns them."""

    def digested(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        each = (row for batch in batches for row in zip(*[column.to_pylist() for column in batch.columns]))
        found = []
        for conv_id, own in groupby(each, itemgetter(0)):
            digest = hashlib.sha256()
            for _, place, role, text in own:
                digest.update(f"{chr(10) if place else ''}{role}:{text}".encode())
            found.append((conv_id, digest.hexdigest()))
            if len(found) == 1000:
                yield _batch(found, result)
                found = []
        if found:
            yield _batch(found, result)

    result = StructType([repaired.schema["conv_id"], StructField("sha256", repaired.schema["role"].dataType)])
    return repaired.select("conv_id", "place", "role", "text").mapInArrow(digested, result)
