import hashlib
import heapq
import random
from collections import defaultdict
from itertools import product

import pytest

from rillet.llm.conversations import AT_END, MUST_GO, SYMBOLS, BlockTables, repair_report

WHITE = " \t\n\x0b\f\r"


def sound(roles: str) -> bool:
    rest = roles[1:] if roles[:1] == "s" else roles
    return roles == "" or (rest != "" and rest == "ua" * (len(rest) // 2))


def could_begin(roles: str) -> bool:
    rest = roles[1:] if roles[:1] == "s" else roles
    return rest == ("ua" * len(rest))[:len(rest)]


def cheapest(symbols: list[tuple[str, str]]) -> tuple[int, str, list]:
    """Brute force: all edits by rising cost, then by their letters.  A turn is (role initial, fault)."""
    queue = [(0, "", 0, "", ())]
    while True:
        cost, letters, at, roles, made = heapq.heappop(queue)
        if at == len(symbols) and sound(roles):
            # Equally cheap repairs with smaller letters may still wait in the queue.
            best = (letters, made)
            while queue and queue[0][0] == cost:
                _, other, place, roles, made = heapq.heappop(queue)
                if place == len(symbols) and sound(roles):
                    best = min(best, (other, made))
                else:
                    for step in steps(symbols, cost, other, place, roles, made):
                        if step[0] == cost:
                            heapq.heappush(queue, step)
            return cost, best[0], list(best[1])
        for step in steps(symbols, cost, letters, at, roles, made):
            heapq.heappush(queue, step)


def steps(symbols, cost, letters, at, roles, made):
    choices = [(2, "I", at, r, (r, None)) for r in "ua"]
    if at < len(symbols):
        role, fault = symbols[at]
        choices.append((3, "D", at + 1, "", None))
        if fault not in "bd":
            extra = fault == "t"
            choices += [(extra, "K", at + 1, role, ("", at))] + [(2 + extra, "R", at + 1, r, (r, at)) for r in "ua"]
    for price, letter, to, role, item in choices:
        if could_begin(roles + role) and len(roles + role) <= len(symbols) + 3:
            yield cost + price, letters + letter, to, roles + role, made + ((item,) if item else ())


def report(rows: list[tuple]) -> dict:
    """What the operator should return, one conversation at a time."""
    turns = defaultdict(list)
    for conv, turn, role, text in rows:
        turns[conv].append((turn is not None, turn or 0, " " if role is None else role, " " if text is None else text))
    out = {}
    for conv, found in turns.items():
        found.sort()
        seen, symbols = set(), []
        for _, _, role, text in found:
            end = text.rstrip(WHITE)[-1:]
            fault = "b" if not end else "d" if (role, text) in seen else "t" if end not in ".!?" else "-"
            seen.add((role, text))
            symbols.append((role[:1] or "-", fault))      # an empty role fits nowhere
        numbers = {t for known, t, *_ in found if known}
        cost, audit, made = cheapest(symbols)
        names = {"u": "user", "a": "assistant"}
        lines = [(names[r] if r else found[i][2]) + ":" + (found[i][3] if i is not None else "") for r, i in made]
        faults = [f for _, f in symbols]
        illegal = sum(a[0] + b[0] not in ("su", "ua", "au") for a, b in zip(symbols, symbols[1:]))
        out[conv] = (max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0, faults.count("b"), faults.count("d"),
                     faults.count("t"), illegal, cost, audit, hashlib.sha256("\n".join(lines).encode()).hexdigest())
    return out


@pytest.fixture(scope="module")
def tables():
    return BlockTables()


def test_plans_match_brute_force(tables):
    """All conversations of up to three turns, and random longer ones."""
    rng = random.Random(2)
    cases = [list(c) for n in range(4) for c in product(SYMBOLS, repeat=n)]
    cases += [[rng.choice(SYMBOLS) for _ in range(rng.randint(4, 7))] for _ in range(150)]
    for case in cases:
        turns = [("xsua"[s % 4], "b" if s == MUST_GO else "t" if s > 3 else "-") for s in case]
        assert tables.plan(bytes(case)) == cheapest(turns)[:2], case


def test_few_cost_vectors(tables):
    assert min(AT_END) == 0 and len(tables.vectors) < 50


def test_long_conversation(tables):
    assert tables.plan(bytes([2, 3] * 50_000)) == (0, "K" * 100_000)
    assert tables.plan(bytes([MUST_GO] * 100_001)) == (300_003, "D" * 100_001)


def test_report_matches_brute_force(spark):
    """Turns made up for the test: nulls, ties, gaps, repeats, unknown roles."""
    rng = random.Random(4)
    texts = [None, "", " \n", "Yes.", "Yes. ", "No", "Why?\n", "é", "a. b", "Stop! "]
    roles = ["user", "assistant", "user", "assistant", "system", "tool", "User", None, ""]
    rows = [(c, rng.choice([None, *range(6)]), rng.choice(roles), rng.choice(texts) if rng.random() < 0.5 else f"text {i}.")
            for c in [*range(60), None] for i in range(rng.randint(1, 7))]
    rows += [(99, 2 ** 40, "user", "x."), (99, 1, "user", "x.")]
    clashing = [(*r, "x", 1, None) for r in rows]
    df = spark.createDataFrame(clashing, "conv_id long, turn long, role string, text string, fault string, place int, audit string")
    found = {r[0]: tuple(r)[1:] for r in repair_report(df.repartition(5)).collect()}
    assert found == report(rows)


def test_no_rows(spark):
    df = spark.createDataFrame([], "conv_id string, turn int, role string, text string")
    assert repair_report(df).collect() == []
