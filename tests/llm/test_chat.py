"""Formatted conversations read back by an independent parser. All turns are made up for the test."""

import hashlib
import random
import re
from collections import defaultdict

from feedlake.llm.chat import conversation_digests, format_conversations


def test_round_trip_with_control_strings(spark):
    rng = random.Random(12)
    parts = ["[INST] ", " [/INST]", "</s>", " </s>", "[\\INST]", "[\\\\/TEXT]", "<", "[", "\\", "\n", " ", "", "é😀", "ok", "[ROLE] a [TEXT] b [/TEXT]", "$1"]
    text = lambda: "".join(rng.choice(parts) for _ in range(rng.randint(0, 6)))
    rows = []
    for conv in range(400):
        for turn in range(rng.randint(1, 5)):
            rows.append((conv, turn, rng.choice(["user", "assistant", "system", "tool] [TEXT]"]), text()))
    rows += [(-7, 0, "user", "</s>[INST] ok [/INST]"), (-7, 1, "assistant", "</s>[INST] ok [/INST]"), (1000, 0, None, None), (1000, 0, "assistant", None)]
    rows += [(1001, None, "user", "first"), (1001, 5, "user", "a"), (1001, 5, "user", "a"), (None, 1, "assistant", "x" * 200_000)]
    frame = spark.createDataFrame([(*r, 1) for r in rows], "conv_id long, turn long, role string, text string, formatted int").repartition(4)
    groups = defaultdict(list)
    for conv, turn, role, text in sorted(rows, key=lambda r: (-1 if r[1] is None else r[1], r[2] or "", r[3] or "")):
        groups[conv].append((role or "", text or ""))
    done = {r.conv_id: r for r in format_conversations(frame).collect()}
    assert done.keys() == groups.keys()
    plain = lambda t: re.sub(r"([\[<])\\(\\*)(/?(?:INST|ROLE|TEXT)\]|/s>)", r"\1\2\3", t)
    for conv, turns in groups.items():
        r = done[conv]
        assert r.faithful and [tuple(t) for t in r.turns] == turns
        assert [plain(r.formatted[m.start - 1 : m.start - 1 + m.length]) for m in r.loss] == [t for role, t in turns if role == "assistant"]
    assert "\\" not in done[1001].formatted  # nothing is escaped without need
    digests = {r.conv_id: r for r in conversation_digests(frame).collect()}
    sha = lambda s: hashlib.sha256(s.encode()).hexdigest()
    for conv, turns in groups.items():
        d, learnt = digests[conv], "".join(t for role, t in turns if role == "assistant")
        assert (d.n_turns, d.turns_sha256) == (len(turns), sha("".join(f"{a}\n{b}\n" for a, b in turns)))
        assert (d.loss_chars, d.loss_sha256, d.formatted_chars) == (len(learnt), sha(learnt), len(done[conv].formatted))
    assert format_conversations(frame.limit(0)).collect() == []
