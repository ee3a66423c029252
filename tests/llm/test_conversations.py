"""Conversation repair against a search through all edits, on made-up turns."""

from __future__ import annotations

import hashlib
import itertools
import random
import re

from tapline.llm import conversation_repair
from tapline.llm.conversation_repair import repair_conversations, summarize_repairs

TURNS = "conv_id long, turn long, role string, text string, extra string"


def cheapest(turns):
    """Cost, edits and result of the best repair, by trying every one."""
    inserts = [[], ["user"], ["assistant"], ["user", "assistant"], ["assistant", "user"]]
    seen, choices = set(), []
    for _, role, text in turns:
        blank, again = not text.strip(), (role, text) in seen
        seen.add((role, text))
        cut = 5 * (text.strip()[-1:] not in (".", "!", "?"))
        stay = [("K", cut, role), ("R", cut + 1, "user"), ("R", cut + 1, "assistant")]
        choices.append([("D", 2, None)] + (stay if not blank and not again else []))
    best = None
    for edits in itertools.product(*choices):
        for gaps in itertools.product(inserts, repeat=len(turns) + 1):
            cost = sum(e[1] for e in edits) + 5 * sum(map(len, gaps))
            if best and cost > best[0]:
                continue
            audit, out = "I" * len(gaps[0]), [f"{r}:" for r in gaps[0]]
            for (edit, _, role), (_, _, text), gap in zip(edits, turns, gaps[1:], strict=True):
                audit += edit + "I" * len(gap)
                out += ([f"{role}:{text}"] if role is not None else []) + [f"{r}:" for r in gap]
            if re.fullmatch("(s?(ua)+)?", "".join(x[0] for x in out)):
                best = min(best or (cost, audit, out), (cost, audit, out))
    return best


def test_repairs_are_the_cheapest(spark):
    rng, rows = random.Random(3), []
    roles, texts = ["user", "assistant", "user", "assistant", "system", "tool", " "], ["a.", "b!", "c?", "cut off", " \n", "", "d. \t"]
    for conv in range(150):
        turns = sorted((rng.randrange(4), rng.choice(roles), rng.choice(texts)) for _ in range(rng.randint(1, 3)))
        rows += [(conv, *t, "x") for t in turns]
    found = {r.conv_id: r for r in summarize_repairs(repair_conversations(spark.createDataFrame(rows, TURNS).repartition(5))).collect()}
    for conv, turns in itertools.groupby(rows, lambda r: r[0]):
        turns = [t[1:4] for t in turns]
        cost, audit, out = cheapest(turns)
        r = found.pop(conv)
        assert (r.cost, r.audit, r.repaired_sha256) == (cost, audit, hashlib.sha256("\n".join(out).encode()).hexdigest()), turns
        numbers = {t[0] for t in turns}
        assert r.gaps == max(numbers) - min(numbers) + 1 - len(numbers)
        pairs = [(a[1][:1], b[1][:1]) for a, b in itertools.pairwise(turns)]
        assert r.illegal == sum(p not in {("s", "u"), ("u", "a"), ("a", "u")} for p in pairs)
    assert not found


def test_long_conversations_equal_a_plain_search():
    """Ties that stay open for hundreds of turns are settled like short ones."""

    def plain(turns):
        best = {"": (0, "")}
        for turn in turns:
            ways = [(to, (cost + more, audit + edits)) for s, (cost, audit) in best.items() for more, edits, to in conversation_repair.ways(s, turn)]
            best = {to: min(w for t, w in ways if t == to) for to in {t for t, _ in ways}}
        last = [best[s] for s in ("", "a") if s in best] + [(c + 5, e + "I") for c, e in [best.get("u", (10**9, ""))]]
        return min(last)[1]

    rng = random.Random(4)
    for pool in (["user"], ["user", "assistant"], ["user", "user", "user", "assistant", "system"]):
        for _ in range(20):
            turns = [(i, rng.choice(pool), f"{i}.", rng.choice([None, None, None, "truncated", "blank"])) for i in range(300)]
            assert "".join(e[1] for e in conversation_repair.repaired(iter(turns))) == plain(turns)


def test_decided_turns_are_passed_on_at_once():
    """The search asks for few turns beyond those it has already settled."""
    asked = []
    turns = ((asked.append(i), (i, ("user", "assistant")[i % 2], f"{i}.", None))[1] for i in range(10_000))
    ahead = [len(asked) - n for n, _ in enumerate(conversation_repair.repaired(turns))]
    assert max(ahead) < 10 and len(ahead) == 10_000


def test_odd_turns(spark):
    rows = [(1, None, "user", "first?", None), (1, 0, None, None, None), (1, 0, "assistant", "yes.", None), (None, 3, "assistant", "alone.", "x")]
    rows += [(2, 5, "user", "same?", None), (2, 5, "user", "same?", None), (2, 9, "assistant", "long. " * 100_000, None)]
    edits = repair_conversations(spark.createDataFrame(rows, TURNS))
    found = {r.conv_id: (r.gaps, r.blank, r.duplicate, r.truncated, r.cost, r.audit) for r in summarize_repairs(edits).collect()}
    assert found == {1: (0, 1, 0, 0, 2, "KDK"), None: (0, 0, 0, 0, 2, "D"), 2: (3, 0, 1, 0, 2, "KDK")}
    assert [r.text for r in edits.where("conv_id = 1 AND role IS NOT NULL").collect()] == ["first?", "yes."]
    assert summarize_repairs(repair_conversations(spark.createDataFrame([], TURNS))).count() == 0
