"""Personal data against plain patterns, and disguised cases. All addresses and numbers are made up for the test."""

import hashlib
import random
import re

from feedlake.llm.pii import KINDS, find_personal_data, find_plain, personal_data, personal_data_report, redact, redacted

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def right(kind, found):
    digits = [int(c) for c in found if c in "0123456789"]
    if kind == "ip":
        return all(int(p) <= 255 for p in found.split("."))
    if kind == "card":
        total = sum(d if i % 2 == 0 else 2 * d - 9 * (d > 4) for i, d in enumerate(reversed(digits)))
        return 13 <= len(digits) <= 19 and total % 10 == 0
    return kind == "email" or 9 <= len(digits) <= 15


def test_plain_findings_equal_the_patterns():
    rng = random.Random(11)
    parts = ["a@b.co", "@", ".", "x.y%z", "@h-1.test", "1.2.3.4", "255.", "300.1.1.1", "00012.1.1.1", "4111 1111 1111 1111", "-", " ", "4", "+1 (555) 010-9999", "+", "(", "é", "42", "1.1"]
    found = 0
    for _ in range(20000):
        text = "".join(rng.choice(parts) for _ in range(rng.randint(0, 9)))
        want = {k: [m.span() for m in re.finditer(p, text) if right(k, m[0])] for k, p in PATTERNS.items()}
        assert find_plain(text) == want, text
        found += sum(map(len, want.values()))
    assert found > 5000


def test_disguises_map_back_to_the_source():
    cases = {
        "write to jane.doe (at) mail [dot] example.test now": ("email", "jane.doe (at) mail [dot] example.test"),
        "ask jane at mail dot example dot test.": ("email", "jane at mail dot example dot test"),
        "jоhn@еxample.test": ("email", "jоhn@еxample.test"),  # two Cyrillic letters
        "call ＋１ ５５５ ０１０ ９９９９ today": ("phone", "＋１ ５５５ ０１０ ９９９９"),
        "call plus one five five five zero one zero nine nine nine nine today": ("phone", "plus one five five five zero one zero nine nine nine nine"),
        "host one nine two dot zero dot two dot seven up": ("ip", "one nine two dot zero dot two dot seven"),
    }
    for text, (kind, want) in cases.items():
        assert [(k, text[s:e]) for k, s, e, hidden in find_personal_data(text) if hidden and k == kind] == [(kind, want)], text
    for clean in ("we met at noon", "one two three go", "the dot at home", "Он был дома в 7", "one or two (at most)"):
        assert find_personal_data(clean) == []
    # Plain findings stay as they are beside disguised ones.
    both = "a@b.test or c (at) d.test"
    assert [(both[s:e], h) for _, s, e, h in find_personal_data(both)] == [("a@b.test", False), ("c (at) d.test", True)]


def test_marks_of_either_form_mix():
    whole = [
        "jane (at) example dot com", "jane@example dot com", "jane dot doe at example dot com", "jane dot doe (at) example.com", "jane at example [dot] com",
        "jane (dot) m dot doe@example dot co (dot) uk", "jane dot doe@example.com", "jane@example.co dot uk", "jоhn@example.com",  # a Cyrillic letter
    ]
    for address in whole:
        assert redact(f"write to {address}, or call") == "write to [EMAIL], or call", address
    for clean in ("look at example.com now", "a dot, then dot and dot", "connect the dot at noon", "@home dot com"):
        assert redact(clean) == clean
    many = "a dot " * 50_000 + "a at b dot c" + " at b dot c" * 50_000
    assert redact(many).startswith("[EMAIL]")


def test_redaction_and_frames(spark):
    assert redact("a@b.test, +4111111111111111 x") == "[EMAIL], +[CARD] x"
    assert redact("") == "" and redact(None) is None
    long = "9" * 300_000 + "a" * 300_000 + "@" * 1000
    rows = [(1, "to a@b.test", "x", 3), (1, "to a@b.test", "x", 3), (None, None, "y", 3), (3, "", "z", 3), (4, long, "z", 3)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, found string, n_chars long")
    got = personal_data(docs).collect()
    assert sorted(len(r.found) for r in got) == [0, 0, 0, 1, 1]
    out = redacted(docs)
    assert out.columns == docs.columns and sorted((r.text or "")[:10] for r in out.collect()) == ["", "", "9999999999", "to [EMAIL]", "to [EMAIL]"]
    assert redacted(docs.limit(0)).collect() == [] and len(KINDS) == 4


def test_report(spark, tmp_path):
    text = "c (at) d.test a@b.test 1.2.3.4 +1 555 010 9999 1.2.3.5"
    spark.createDataFrame([(1, text), (2, None)], "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    one, two = sorted(personal_data_report(spark, str(tmp_path)).collect())
    base = "email:14:22,ip:23:30,ip:47:54,phone:31:46"
    phone = find_plain(text)["phone"][0]
    base = base.replace("31:46", f"{phone[0]}:{phone[1]}")
    assert tuple(one) == (1, 1, 2, 0, 1, hashlib.sha256(base.encode()).hexdigest(), "email:0:13," + base)
    assert tuple(two) == (2, 0, 0, 0, 0, hashlib.sha256(b"").hexdigest(), "")
