"""Conversation repair against a search through all edits, on made-up chat turns."""

import hashlib
import itertools
import random

from lodgeflow.llm.conversation_repair import conversation_report, repaired_conversations

RNG = random.Random(5)
SCHEMA = "conv_id long, turn int, role string, text string, step string, position string"


def by_search(turns):
    """(cost, audit, lines) of the best repair, from the best way to reach each last role, turn by turn."""
    may_follow, names = {"": "su", "s": "u", "u": "a", "a": "u"}, {"u": "user", "a": "assistant"}
    seen, best = set(), {"": (0, "", ())}

    def extended(ways, last, role, way):
        if role and role in may_follow[last] and way < ways.get(role, (1e9,)):
            ways[role] = way

    def with_inserts(ways):
        for _ in range(2):
            for last, (cost, audit, lines) in list(ways.items()):
                role = may_follow[last][-1]
                extended(ways, last, role, (cost + 5, audit + "I", (*lines, names[role] + ":")))
        return ways

    for role, text in turns:
        role, text = (" " if x is None else x for x in (role, text))
        end = text.strip(" \t\n\x0b\x0c\r")[-1:]
        must_go, extra = not end or (role, text) in seen, 0 if end in ".!?" else 5
        seen.add((role, text))
        before = with_inserts(best)
        best = {last: (cost + 2, audit + "D", lines) for last, (cost, audit, lines) in before.items()}
        for last, (cost, audit, lines) in before.items() if not must_go else ():
            extended(best, last, role[:1], (cost + extra, audit + "K", (*lines, f"{role}:{text}")))
            for new in "ua":
                extended(best, last, new, (cost + extra + 1, audit + "R", (*lines, f"{names[new]}:{text}")))
    return min(way for last, way in with_inserts(best).items() if last in ("", "a"))


def chats():
    yield [("user", "Hello?"), ("assistant", "Hello.")]
    yield [("system", "Be kind."), ("user", "Hi!"), ("user", "Well?"), ("assistant", "Yes.")]
    yield [(None, None)]
    yield [("", "A."), ("tool", "B."), ("user", "C")]
    yield from ([*c] for c in itertools.product([("user", "A."), ("assistant", "B."), ("system", "C.")], repeat=3))
    texts = ["One.", "Two!", "Three", "", " \n", "Four?", "Five  ", None, "Six.\t"]
    for _ in range(150):
        yield [(RNG.choice(["user", "assistant", "assistant", "user", "system", "tool", None]),
                RNG.choice(texts) if RNG.random() < 0.5 else f"{RNG.random()}.") for _ in range(RNG.randint(1, 12))]
    yield [(RNG.choice(["user", "assistant"]), f"{i}.") for i in range(700)]


def test_repair_is_the_cheapest_and_least(spark):
    # Made-up turns with planted faults.
    all_chats = list(chats())
    rows = [(i or None, 2 * t, role, text, "x", "y") for i, chat in enumerate(all_chats) for t, (role, text) in enumerate(chat)]
    RNG.shuffle(rows)
    got = {r.conv_id or 0: r for r in conversation_report(spark, spark.createDataFrame(rows, SCHEMA).repartition(5)).collect()}
    assert len(got) == len(all_chats)
    for i, chat in enumerate(all_chats):
        cost, audit, lines = by_search(chat)
        assert (got[i].cost, got[i].audit) == (cost, audit), chat
        assert got[i].repaired_sha256 == hashlib.sha256("\n".join(lines).encode()).hexdigest()
        assert got[i].gaps == len(chat) - 1


def test_faults_and_repaired_turns(spark):
    # Made-up turns with planted faults.
    rows = [(1, None, "user", "Hm."), (1, 1, "user", "Hi."), (1, 1, "user", "Hi."), (1, 4, "assistant", "So it"), (1, 5, "user", " "),
            (1, 6, "assistant", "Yes.")]
    report, turns = repaired_conversations(spark, spark.createDataFrame(rows, "conv_id int, turn long, role string, text string"))
    row = report.first()
    assert (row.gaps, row.blank, row.duplicate, row.truncated, row.illegal) == (2, 1, 1, 1, 2)
    assert (row.cost, row.audit) == (8, "DKDDDK")
    assert [(r.role, r.text, r.edit) for r in turns.orderBy("step").collect()] == [
        ("user", "Hi.", "K"), ("assistant", "Yes.", "K")]
    assert conversation_report(spark, spark.createDataFrame([], SCHEMA)).count() == 0
