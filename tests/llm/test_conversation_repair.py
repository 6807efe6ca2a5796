import hashlib
import heapq
import random
from collections import Counter

import numpy as np

from seglab.llm.conversation_repair import cheapest_edits, repair_conversations, repair_digests, shared_pairs

ORDER = {("", "s"): "s", ("", "u"): "u", ("s", "u"): "u", ("u", "a"): "a", ("a", "u"): "u"}


def search(rows):
    """Cheapest edits of rows ``(role, fault)`` by Dijkstra's algorithm over whole lists of edits."""
    waiting, done = [(0, "", 0, "")], set()
    while waiting:
        cost, edits, i, state = heapq.heappop(waiting)
        if i == len(rows) and state in ("", "a"):
            return cost, edits
        if (i, state) in done:
            continue
        done.add((i, state))
        for (a, role), b in ORDER.items():
            if a == state and role != "s":
                heapq.heappush(waiting, (cost + 2, edits + "I", i, b))
        if i == len(rows):
            continue
        role, fault = rows[i]
        heapq.heappush(waiting, (cost + 3, edits + "D", i + 1, state))
        if fault in (0, 3):
            more = int(fault == 3)
            for (a, needed), b in ORDER.items():
                if a == state and needed == role:
                    heapq.heappush(waiting, (cost + more, edits + "K", i + 1, b))
                elif a == state and needed != "s":
                    heapq.heappush(waiting, (cost + more + 2, edits + "R", i + 1, b))


def test_cheapest_edits_equal_a_plain_search():
    random.seed(3)
    lists = [[(random.choice("suaax"), random.choice((0, 0, 0, 1, 2, 3))) for _ in range(random.randrange(12))] for _ in range(1500)]
    found = cheapest_edits([bytes("suax".index(r) * 4 + f for r, f in rows) for rows in lists])
    assert found == [search(rows) for rows in lists]
    long = bytes(random.choices((4, 8, 4, 8, 0, 7, 9), k=20_000))
    cost, edits = cheapest_edits([long])[0]
    assert len(edits) - edits.count("I") == len(long) and cost >= 3 * sum(x == 9 for x in long)


def test_shared_pairs_expand_to_the_text():
    text = np.array(random.Random(1).choices((1, 1, 2) * 6 + (9,), k=3000))
    short, rules = shared_pairs(text, 9, 10)
    expand = lambda x: [x] if x < 10 else expand(rules[x - 10][0]) + expand(rules[x - 10][1])
    assert [y for x in short.tolist() for y in expand(x)] == text.tolist() and len(short) < len(text) / 2


#: Turns made up for the test: (turn, role, text).
TALKS = {
    1: [(0, "system", "Be kind."), (1, "user", "Hi."), (2, "assistant", "Hello!")],
    2: [(0, "user", "Hi."), (1, "user", "Hi."), (1, "user", "Hi."), (4, "assistant", "Hello"), (4, "assistant", "Hello")],
    3: [(None, "assistant", "Lost. "), (2, None, None), (9, "tool", "42."), (9, "assistant", "Lost. ")],
    4: [(None, None, "")],
    None: [(5, "user", "So?"), (6, "assistant", "Yes.\u00a0")],
}


def test_faults_edits_and_repaired_rows(spark):
    rows = [(c, t, r, x, "extra") for c, talk in TALKS.items() for t, r, x in talk]
    random.Random(2).shuffle(rows)
    repair = repair_conversations(spark.createDataFrame(rows, "conv_id bigint, turn int, role string, text string, symbol string"))
    found = {r.conv_id: tuple(r)[1:] for r in repair_digests(repair).collect()}
    digest = lambda *lines: hashlib.sha256("\n".join(lines).encode()).hexdigest()
    assert found[1] == (0, 0, 0, 0, 0, 0, "KKK", digest("system:Be kind.", "user:Hi.", "assistant:Hello!"))
    assert found[2] == (2, 0, 3, 1, 3, 10, "KDDKD", digest("user:Hi.", "assistant:Hello"))
    # The copy comes before the tool's row of the same turn, whose role becomes the assistant's.
    assert found[3] == (6, 1, 1, 0, 3, 10, "RDDR", digest("user:Lost. ", "assistant:42."))
    assert found[4] == (0, 1, 0, 0, 0, 3, "D", digest())
    assert found[None] == (0, 0, 0, 1, 0, 1, "KK", digest("user:So?", "assistant:Yes.\u00a0"))
    assert Counter(r.conv_id for r in repair.rows.collect()) == {1: 3, 2: 2, 3: 2, None: 2}
    assert repair_digests(repair_conversations(spark.createDataFrame([], "conv_id bigint, turn int, role string, text string"))).count() == 0
