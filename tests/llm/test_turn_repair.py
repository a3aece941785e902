"""Repair of conversations, against a plain search over all edits.  All turns are made up for these tests."""

import functools
import hashlib
import random

import pytest

from carlot.llm import turn_repair

WHITE = " \t\n\x0b\x0c\r"
SCHEMA = "conv_id int, turn int, role string, text string"


def plain_repair(turns):
    """Report and repaired lines of one conversation, from ``(turn, role, text)`` in order."""
    counts, marked, seen = dict.fromkeys(("blank", "duplicate", "truncated"), 0), [], set()
    for _, role, text in turns:
        rest = text.rstrip(WHITE)
        fault = ("blank" if not rest else "duplicate" if (role, text) in seen
                 else "truncated" if rest[-1] not in ".!?" else None)
        seen.add((role, text))
        if fault:
            counts[fault] += 1
        marked.append((role, text, fault))

    @functools.lru_cache(maxsize=None)
    def best(place, last, inserted):
        """Least (cost, letters, lines) from a turn on, after a turn of the role ``last``."""
        due = "assistant" if last == "u" else "user"
        found = [(0, "", ())] if place == len(marked) and last in ("", "a") else []
        if inserted < 2:
            cost, letters, lines = best(place, due[0], inserted + 1)
            found.append((cost + 3, "I" + letters, (due + ":", *lines)))
        if place < len(marked):
            role, text, fault = marked[place]
            options = [("D", 4, last, ())]
            if fault in (None, "truncated"):
                cut = 3 if fault else 0
                if role[:1] == due[0] or role[:1] == "s" and not last:
                    options.append(("K", cut, role[0], (f"{role}:{text}",)))
                options.append(("R", 3 + cut, due[0], (f"{due}:{text}",)))
            for letter, more, to, line in options:
                cost, letters, lines = best(place + 1, to, 0)
                found.append((cost + more, letter + letters, line + lines))
        return min(found) if found else (10**9, "", ())
    numbers = {t for t, _, _ in turns if t is not None}
    initials = [r[:1] for _, r, _ in turns]
    cost, audit, lines = best(0, "", 0)
    return (max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0, *counts.values(),
            sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:])),
            cost, audit, hashlib.sha256("\n".join(lines).encode()).hexdigest())


def made_up(draw, longest):
    texts = ["Yes.", "No", "Why?", "", " \n", "Look here!", "and so", *[f"Answer {k}." for k in range(9)]]
    turns = [(draw.choice([None, k, k, k, k + 1]), draw.choice(["system", "user", "user", "assistant", "assistant", "tool"]),
              draw.choice(texts)) for k in range(draw.randrange(1, longest))]
    return sorted(turns, key=lambda t: (t[0] is not None, t[0] or 0, t[1], t[2]))


@pytest.mark.parametrize("chunk", [3, 4096])
def test_repairs_equal_a_plain_search(spark, monkeypatch, chunk):
    monkeypatch.setattr(turn_repair, "CHUNK", chunk)  # short chunks must settle over several rounds
    draw = random.Random(29)
    talks = {k: made_up(draw, 12) for k in range(60)} | {k: made_up(draw, 90) for k in range(60, 64)}
    rows = [(k, *turn) for k, turns in talks.items() for turn in turns]
    draw.shuffle(rows)
    ids = spark.createDataFrame([(k,) for k in [*talks, *talks, 99]], "conv_id int")
    found = {r.conv_id: tuple(r)[1:] for r in turn_repair.repair_report(spark.createDataFrame(rows, SCHEMA), ids).collect()}
    assert found.pop(99) == (0, 0, 0, 0, 0, 0, "", hashlib.sha256(b"").hexdigest())
    assert found == {k: plain_repair(turns) for k, turns in talks.items()}


def test_repaired_turns_take_turns(spark):
    rows = [(1, 0, "system", "Be kind."), (1, 1, "assistant", "Hello."), (1, 2, None, None), (1, 3, "user", "Bye")]
    repaired, report = turn_repair.repair(spark.createDataFrame(rows, SCHEMA))
    assert [(r.role, r.text) for r in repaired.orderBy("chunk", "place").collect()] == [
        ("system", "Be kind."), ("user", ""), ("assistant", "Hello.")]
    row = report.first()
    assert (row.blank, row.truncated, row.cost, row.audit) == (1, 1, 11, "KIKDD")


def test_no_turns_give_no_report(spark):
    repaired, report = turn_repair.repair(spark.createDataFrame([], SCHEMA))
    assert repaired.count() == report.count() == 0


def test_costs_converge_to_the_same_vector():
    draw = random.Random(31)
    codes = bytes(draw.choice([0, 1, 1, 2, 2, 3, 5, 6, 9, 10]) for _ in range(400))
    guess = turn_repair.redo_costs(codes, turn_repair.END, None, None)
    for after in (bytes([0, 3, 3, 0]), bytes([3, 0, 3, 6])):
        assert turn_repair.redo_costs(codes, after, turn_repair.END, guess) == turn_repair.redo_costs(codes, after, None, None)
