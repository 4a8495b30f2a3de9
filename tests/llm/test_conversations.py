"""Repaired conversations against a plain search over all edits; all turns are made up for the tests."""

import hashlib
import random
import re

import pytest

from cairn.llm import conversations

COLUMNS = "conv_id long, turn long, role string, text string"


def cheapest(roles, faults):
    """Try all edits, row by row, and keep the cheapest for each role that may come next."""
    ways = {"": (0, "", "")}  # the pattern so far, shortened: its cost, edits and roles

    def shorter(out):
        return "" if not out else "s" if out == "s" else out[-1]

    def better(ways, out, way):
        key = shorter(out)
        if re.fullmatch(r"s?(ua)*u?", out) and (key not in ways or way[:2] < ways[key][:2]):
            ways[key] = (*way, out)

    def inserted(ways):
        for _ in range(2):
            for cost, edits, out in list(ways.values()):
                for role in "ua":
                    better(ways, out + role, (cost + 2, edits + "I"))
        return ways

    ways = inserted(ways)
    for role, fault in zip(roles, faults):
        after = {}
        for cost, edits, out in ways.values():
            better(after, out, (cost + 3, edits + "D"))
            if fault not in "bd":
                better(after, out + role, (cost + (fault == "t"), edits + "K"))
                for other in "ua":
                    better(after, out + other, (cost + (fault == "t") + 2, edits + "R"))
        ways = inserted(after)
    return min(way for key, way in ways.items() if key in ("", "a"))


def expected(rows):
    """conv_id and, for its rows (turn, role, text), everything that is reported."""
    rows = sorted(((turn, role or "", text or "") for turn, role, text in rows), key=lambda row: (row[0] is not None, *row) if row[0] is not None else (False, 0, *row[1:]))
    faults, seen = "", set()
    for _, role, text in rows:
        visible = re.sub(r"[\x20\x09-\x0D]", "", text)
        faults += "b" if not visible else "d" if (role, text) in seen else " " if visible[-1] in ".!?" else "t"
        seen.add((role, text))
    roles = "".join(role[0] if role[:1] in ("s", "u", "a") else "?" for _, role, _ in rows)
    turns = {turn for turn, *_ in rows if turn is not None}
    cost, audit, out = cheapest(roles, faults)
    left, repaired = iter(rows), []
    names = iter(out)
    for edit in audit:
        _, role, text = (None, None, "") if edit == "I" else next(left)
        if edit != "D":
            name = next(names)
            repaired.append(f"{role if edit == 'K' else {'u': 'user', 'a': 'assistant'}[name]}:{text}")
    illegal = sum(pair not in ("su", "ua", "au") for pair in map("".join, zip(roles, roles[1:])))
    gaps = max(turns) - min(turns) + 1 - len(turns) if turns else 0
    return gaps, *map(faults.count, "bdt"), illegal, cost, audit, hashlib.sha256("\n".join(repaired).encode()).hexdigest()


@pytest.mark.parametrize("seed", range(3))
def test_cheapest_edits(seed):
    pick = random.Random(seed)
    for _ in range(400):
        n = pick.randrange(0, 12)
        roles, faults = "".join(pick.choices("sua?", [1, 4, 4, 1], k=n)), "".join(pick.choices(" btd", [5, 1, 2, 1], k=n))
        assert conversations.cheapest_edits(roles, faults) == cheapest(roles, faults)[:2]


def test_very_long_conversation():
    cost, audit = conversations.cheapest_edits("su" + "au" * 20_000, " " * 40_002)
    assert (cost, audit) == (2, "K" * 40_002 + "I")


def test_repair(spark):
    pick = random.Random(4)
    roles, texts = ["system", "user", "assistant", "user", "assistant", "tool", "", None], ["Yes.", "No!", "and then", "Really?  ", " \t", "", None, "Good. \n", "日本"]
    rows = [(pick.choice([None, *range(60)]), pick.choice([None, *range(9)]), pick.choice(roles), pick.choice(texts)) for _ in range(500)]
    rows += [(100, k, "user" if k % 2 else "assistant", f"turn {k}.") for k in range(3000)] + [(101, 1, None, None), (102, None, "user", "x" * 100_000)]
    own = {}
    for conv_id, *row in rows:
        own.setdefault(conv_id, []).append(tuple(row))
    frame = spark.createDataFrame([(*row, "more", 1) for row in rows], COLUMNS + ", audit string, place int").repartition(7)
    found = conversations.find_edits(frame)
    digests = {row.conv_id: row.sha256 for row in conversations.digests(conversations.apply_edits(frame, found)).collect()}
    empty = hashlib.sha256().hexdigest()
    assert {row.conv_id: (*row[1:], digests.get(row.conv_id, empty)) for row in found.collect()} == {conv_id: expected(rows) for conv_id, rows in own.items()}


def test_no_conversations(spark):
    frame = spark.createDataFrame([], COLUMNS)
    found = conversations.find_edits(frame)
    assert found.collect() == conversations.digests(conversations.apply_edits(frame, found)).collect() == []
