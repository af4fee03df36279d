"""Each text operator on small invented rows, against a plain restatement of its result."""

import os
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from roadpulse.llm import (
    decontamination,
    line_dedup,
    main_text,
    near_duplicates,
    packing,
    personal_data,
    quality,
    repeated_passages,
    secrets,
    toxicity,
)

WORDS = [a + b for a in "ka lo mi nu re sa ti vo we xy".split() for b in "ban dor fel gim hul jop".split()]


def prose(seed: int, n: int) -> str:
    pick = random.Random(seed)
    return " ".join(pick.choice(WORDS) for _ in range(n))


@pytest.fixture(scope="module")
def texts():
    """Invented texts with nulls, empty and repeated ones, near copies and one very long text."""
    rows = [prose(i, 20 + 11 * i) for i in range(12)]
    rows += [rows[5], rows[7] + " " + prose(99, 3), None, "", "   ", "éü " * 90, prose(50, 9000), f"{rows[3]}\n{rows[8]}\nonly here"]
    return dict(enumerate(rows))


def frame(spark, texts):
    return spark.createDataFrame([(i, t, "x", 1) for i, t in texts.items()], "doc_id long, text string, n_words string, row int")


def words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").lower())


def test_packing_keeps_every_token_once(spark, texts):
    vocabulary = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    texts = {**texts, 900: "a <|endoftext|> inside", 901: "<|endoftext|><|endoftext|>"}
    pieces = packing.pack(frame(spark, texts), length=256).collect()
    found, filled = {}, Counter()
    for p in sorted(pieces, key=lambda p: (p.doc_id, p.start)):
        assert p.start == len(found.setdefault(p.doc_id, b"")) // 4
        found[p.doc_id] += bytes(p.token_ids)
        filled[p.sequence_id] += p.length
    for i, text in texts.items():
        ids = [*vocabulary.encode(text or "", add_special_tokens=False).ids, packing.END_ID]
        assert found[i] == b"".join(t.to_bytes(4, "little") for t in ids)
    assert max(filled.values()) <= 256
    for sequence in filled:
        at = 0
        for p in sorted((p for p in pieces if p.sequence_id == sequence), key=lambda p: p.offset):
            assert p.offset == at
            at += p.length


def test_near_duplicates_link_similar_texts_only(spark, texts):
    sets = {i: set(zip(*(words(t)[k:] for k in range(5)), strict=False)) for i, t in texts.items()}
    linked = {i: [j for j in sets if j != i and sets[i] and len(sets[i] & sets[j]) >= 0.8 * len(sets[i] | sets[j])] for i in sets}
    found = {r.doc_id: r for r in near_duplicates.group_documents(frame(spark, texts)).collect()}
    assert {i: found[i].n_links for i in sets} == {i: len(x) for i, x in linked.items()}
    assert found[12].class_id == 5 and found[13].class_id == 7
    assert all(found[i].class_id == min([i, *linked[i]]) for i in sets)
    assert near_duplicates.one_of_each_group(frame(spark, texts)).count() == len(texts) - sum(found[i].class_id != i for i in sets)


def test_only_the_near_copy_of_a_repeated_id_is_dropped(spark):
    rows = [(1, prose(1, 60)), (2, prose(1, 60) + " more"), (2, prose(2, 60)), (3, None)]
    kept = near_duplicates.one_of_each_group(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(map(tuple, kept), key=str) == sorted([rows[0], *rows[2:]], key=str)


def test_line_dedup_keeps_the_first_of_similar_lines(spark, texts):
    found = {r.doc_id: r.text for r in line_dedup.without_repeated_lines(frame(spark, texts)).collect()}
    assert found[12] == "" and found[5] == texts[5] and found[14] is None and found[15] == ""
    assert found[19] == "only here"
    assert line_dedup.documents_with_new_lines(frame(spark, texts)).columns == ["doc_id", "text", "n_words", "row"]


def test_line_dedup_drops_lines_with_one_changed_character(spark):
    lines = [prose(400 + i, 20)[:60].strip() for i in range(20)]
    changed = [f"{line[:30]}#{line[31:]}" for line in lines]
    found = {r.doc_id: r.text for r in line_dedup.without_repeated_lines(frame(spark, {1: "\n".join(lines), 2: "\n".join(changed)})).collect()}
    assert found == {1: "\n".join(lines), 2: ""}


def test_benchmark_passages_match_every_window(spark, texts):
    items = {"a": " ".join(words(texts[4])[5:18]), "b": "Only, HERE", "c": prose(77, 30), "d": None, "e": texts[18][300:420]}
    benchmark = spark.createDataFrame(list(items.items()), "item_id string, text string")
    found = {r.doc_id: r for r in decontamination.find_passages(frame(spark, texts), benchmark).collect()}
    for i, text in texts.items():
        own, hit, names = words(text), set(), set()
        for name, item in items.items():
            item = words(item)
            n = min(10, len(item))
            windows = {tuple(item[k : k + n]) for k in range(len(item) - n + 1)} if n else set()
            for k in range(len(own) - n + 1):
                if tuple(own[k : k + n]) in windows:
                    hit |= set(range(k, k + n))
                    names.add(name)
        assert {k for h in found[i].hits for k in range(h.start, h.end)} == hit
        assert (found[i].n_words, found[i].item_ids) == (len(own), sorted(names))
    assert decontamination.without_benchmark_passages(frame(spark, texts), benchmark).count() == sum(not r.hits for r in found.values())


def test_quality_counts_and_learned_verdict(spark):
    texts = {i: prose(i, 120) + "." for i in range(60)} | {100 + i: prose(i, 120).replace(" ", "*** ") for i in range(20)}
    texts |= {200: None, 201: "a b c a b c\n\n a\n a\n a", 202: prose(300, 90), 203: prose(301, 90).replace(" ", "$$$ ")}
    labels = spark.createDataFrame([(i, int(i < 100), 0) for i in texts if i < 200], "doc_id long, quality int, toxic int")
    found = {r.doc_id: r for r in quality.judge(frame(spark, texts), labels).collect()}
    assert found[201][1:7] == (9, 9, 0, 2, 7, True) and not found[200].kept
    assert found[202].kept and not found[203].kept
    assert quality.judge(frame(spark, {}), labels).count() == 0


def test_quality_learns_from_every_labelled_document(spark):
    ids = [r.id for r in spark.range(20_100).orderBy(F.xxhash64("id"), "id").collect()]
    texts = {i: prose(i % 500, 55) for i in ids[:-1]} | {ids[-1]: prose(1, 55).replace(" ", "*** ")}
    labels = spark.createDataFrame([(i, int(i != ids[-1])) for i in ids], "doc_id long, quality int")
    assert [r.doc_id for r in quality.judge(frame(spark, texts), labels).where("not kept").collect()].count(ids[-1]) == 1


def test_toxicity_learns_words_and_ignores_held_out_labels(spark):
    insults = ["glorp", "zznak", "frumbo"]
    texts = {i: prose(i, 40) + (f" {insults[i % 3]} {insults[(i + 1) % 3]}" if i % 3 == 0 else "") for i in range(240)} | {999: None}
    labels = spark.createDataFrame([(i, int(i % 3 == 0)) for i in range(160)], "doc_id long, toxic int")
    found = {r.doc_id: r.score for r in toxicity.score_toxicity(frame(spark, texts), labels).collect()}
    assert all((found[i] >= 0.5) == (i % 3 == 0) for i in range(160, 240))
    assert 0 <= found[999] < 0.5


# The personal data, keys and passwords below are made up for these tests.
def test_personal_data_rules_and_added_spans(spark):
    texts = {0: "é a.b@c.de, +1 (918) 555-0124 or 4111 1111 1111 1111 or 300.1.1.1 or 10.0.0.1", 1: None, 2: "1" * 20000, 3: "call (918) 555-0124 now"}
    found = {r.doc_id: r for r in personal_data.find_personal_data(frame(spark, texts)).collect()}
    assert [(s.kind, texts[0][s.start : s.end]) for s in found[0].confirmed] == [
        (0, "a.b@c.de"), (1, "10.0.0.1"), (2, "4111 1111 1111 1111"), (3, "+1 (918) 555-0124")]
    assert not found[1].spans and not found[2].confirmed


def test_personal_data_in_other_forms_is_added(spark):
    forms = ["06 12 34 56 78", "0612345678", "9185550124", "DE89 3704 0044 0532 0130 00", "2001:db8::8a2e:370:7334"]
    known = "mail a.b@c.de or +1 (918) 555-0124 or +19185550124 or 4111 1111 1111 1111 or 10.0.0.1 but not 4111 1111 1111 1112 or x4111111111111113x"
    texts = {i: f"{prose(i, 3)} {known}" for i in range(60)} | {100 + i: f"call {form} now" for i, form in enumerate(forms)}
    found = {r.doc_id: r.spans for r in personal_data.find_personal_data(frame(spark, texts)).collect()}
    assert [[texts[100 + i][s.start : s.end] for s in found[100 + i]] for i in range(len(forms))] == [[form] for form in forms]


def test_personal_data_learns_from_every_example(spark):
    rows = spark.range(20_100).select(F.col("id").alias("row"), F.lit(0).alias("start"), F.lit(9).alias("end"), *(F.lit(1).alias(c) for c in personal_data.FEATURES))
    last = rows.orderBy(F.xxhash64("row", "start", "kind").desc()).first().row
    examples = rows.withColumns({"label": (F.col("row") != last).cast("int"), "known": F.col("row") != last})
    assert personal_data._judged(examples) is not None


def test_weak_secrets_count_only_beside_their_counterparts(spark):
    weak = "wJalrXUtnFEMIK7MDENGbPxRfiCYEXAMPLEKEY"
    texts = {0: f"access_id: bob77 then {weak}", 1: f"alone {weak}", 2: None, 3: "Password: 'abcdefghijkl' AKIA12345678901234 short token=abc"}
    found = {r.doc_id: r for r in secrets.find_secrets(frame(spark, texts)).collect()}
    assert [s.kind for s in found[0].spans] == [3, 4] and not found[1].spans and not found[2].spans
    assert [s.kind for s in found[3].confirmed] == [0, 1]


def test_short_passwords_and_keys_count_beside_their_counterparts(spark):
    texts = {0: "username=bob password=hunter2 at db://host/x", 1: "password=hunter2", 2: "AKIA1234 token=abc"}
    found = {r.doc_id: r for r in secrets.find_secrets(frame(spark, texts)).collect()}
    assert [texts[0][s.start : s.end] for s in found[0].spans] == ["username=bob", "password=hunter2", "db://host/x"]
    assert not found[1].spans and [s.kind for s in found[2].spans] == [1, 0]
    assert not any(r.confirmed for r in found.values())


def test_main_text_leaves_out_everything_around_the_article(spark):
    page = ("<html><head><title>t</title><script>var a='</p>'</script></head><body><nav><a href=x>Home</a></nav><div class='ad'>Buy now</div>"
            "<article><h1>Title</h1><p>One &amp; <b>tw</b>o<p>three\n four<div class=comments>bad</div></article><footer>f</footer>")
    pages = spark.createDataFrame([(1, "u", page), (2, "u", None), (3, "u", "")], "page_id long, url string, html string")
    found = {r.page_id: r.text for r in main_text.extract_main_text(pages).collect()}
    assert found == {1: "Title One & two three four", 2: "", 3: ""}


# The broken markup is made up for this test.
@pytest.mark.parametrize("tag", ['<a href="x"">', "<b title=it's>", '<a href="x>', "<a \"x>", "<svg width='1'/>", '<a title="1 > 0" id=x>', '<a title="1>0"id="x">'])
def test_broken_tags_hide_no_text(tag):
    page = main_text.parse(f'<p>one {tag}two</p><p class="c">it\'s "three"</p> four')
    assert "".join(page.texts) == 'one twoit\'s "three" four'


def test_repeated_passages_match_every_string(spark, texts):
    texts = texts | {30: "a" * 230, 31: "a" * 199, 32: texts[9][:150] * 3, 33: "Y" + texts[10][100:450] + "Z" + texts[11][50:280]}
    data = {i: (t or "").encode() for i, t in texts.items()}
    strings = Counter(t[k : k + 200] for t in data.values() for k in range(len(t) - 199))
    for r in repeated_passages.remove_repeats(frame(spark, texts)).collect():
        text = data[r.doc_id]
        gone = {k + j for k in range(len(text) - 199) if strings[text[k : k + 200]] > 1 for j in range(200)}
        assert bytes(r.kept) == bytes(b for k, b in enumerate(text) if k not in gone)
        assert sum(x.last - x.first for x in r.removed) == len(gone)
