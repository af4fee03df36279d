"""Personal data and secrets in texts with very many matches, against the plain patterns.

All addresses, numbers and credentials here are made up for the tests.
"""

import random
import re

from roadpulse.llm import personal_data, secrets

EMAIL = r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+"
IP = r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)"
CARD = r"[0-9]([\x20-]?[0-9])+"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
ASSIGN = r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""


def luhn(number):
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(number))]
    return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0


def personal(text):
    def digits(m):
        return re.sub("[^0-9]", "", m[0])

    checks = [(EMAIL, lambda m: True), (IP, lambda m: all(int(part) <= 255 for part in m[0].split("."))),
              (CARD, lambda m: 13 <= len(digits(m)) <= 19 and luhn(digits(m))), (PHONE, lambda m: 9 <= len(digits(m)) <= 15)]
    return [(kind, m.start(), m.end()) for kind, (pattern, passes) in enumerate(checks) for m in re.finditer(pattern, text or "") if passes(m)]


def keys(text):
    checks = [(ASSIGN, lambda m: len(m[1]) >= 12), ("AKIA[A-Z0-9]+", lambda m: len(m[0]) >= 18), ("[0-9a-f]+", lambda m: len(m[0]) >= 16)]
    return sorted((m.start(), kind, m.end()) for kind, (pattern, passes) in enumerate(checks) for m in re.finditer(pattern, text or "") if passes(m))


def invented(seed, n):
    pick = random.Random(seed)

    def part():
        number = "".join(pick.choice("0123456789") for _ in range(pick.randint(8, 18)))
        return pick.choice([
            f"{pick.choice('abé')}.x{number[:2]}@host.example", ".".join(str(pick.randint(0, 300)) for _ in range(4)), number, f"+{number[:11]}", f"+{number[:2]} ({number[2:5]}) {number[5:]}",
            f"password = {number}", f"api_key:'{number[:5]}'", f"AKIA{number}", f"{int(number):x}" * 2, "wörd", next(number + d for d in "0123456789" if luhn(number + d)), "a@b", "https://host.example/x",
        ])

    return "".join(part() + pick.choice([" ", ", ", "\n", "", "-"]) for _ in range(n))


def test_spans_match_the_plain_patterns(spark):
    texts = {i: invented(i, 60) for i in range(60)} | {60: None, 61: "", 62: invented(62, 4000), 63: "1" * 3000}
    frame = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    for r in personal_data.find_personal_data(frame).collect():
        assert [(s.kind, s.start, s.end) for s in r.confirmed] == personal(texts[r.doc_id]), r.doc_id
        assert {(s.kind, s.start, s.end) for s in r.confirmed} <= {(s.kind, s.start, s.end) for s in r.spans}
    for r in secrets.find_secrets(frame).collect():
        assert [(s.start, s.kind, s.end) for s in r.confirmed] == keys(texts[r.doc_id]), r.doc_id
        assert {(s.kind, s.start, s.end) for s in r.confirmed} <= {(s.kind, s.start, s.end) for s in r.spans}


def test_one_text_of_a_hundred_thousand_addresses(spark):
    text = " ".join(f"10.{i % 256}.{i // 256 % 256}.7" for i in range(100_000))
    frame = spark.createDataFrame([(1, text), (2, "call 555-0100 now")], "doc_id long, text string")
    found = {r.doc_id: r for r in personal_data.find_personal_data(frame).selectExpr("doc_id", "size(confirmed) n", "try_element_at(confirmed, 100000).end last").collect()}
    assert (found[1].n, found[1].last, found[2].n) == (100_000, len(text), 0)
    text = " ".join(f"AKIA{i:016d}" for i in range(100_000))
    found = secrets.find_secrets(spark.createDataFrame([(1, text)], "doc_id long, text string")).selectExpr("size(confirmed) n").collect()
    assert found[0].n >= 100_000
