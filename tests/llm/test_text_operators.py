"""Small made-up texts, with odd rows, through every text operator, against plain versions of the same."""

from __future__ import annotations

import math
import os
import random
import re
from collections import Counter, defaultdict

import pyarrow as pa
import pytest

from celltraffic.llm.decontamination import contamination, drop_contaminated
from celltraffic.llm.html_extraction import PageModel, extract_main_text, parse
from celltraffic.llm.interpolated_lm import language_model_scores
from celltraffic.llm.license_scan import scan_licences
from celltraffic.llm.near_duplicates import drop_near_duplicates, near_duplicates
from celltraffic.llm.packing import WordTokenizer, pack, plan
from celltraffic.llm.page_examples import labelled_pages
from celltraffic.llm.quality_classifier import drop_low_quality, quality_scores, train
from celltraffic.llm.quality_rules import apply_quality_rules
from celltraffic.llm.quote_threads import reply_threads
from celltraffic.llm.surrogates import replace_personal_data
from celltraffic.llm.words import text_bytes

WORDS = "river bridge boat water town people engineer flood market harbour storm winter morning letter garden school".split()
SCHEMA = "doc_id long, text string, a string, b string, key string, _id long, _dropped_id long"


def sentence(r: random.Random, n: int) -> str:
    return " ".join(r.choice(WORDS) + str(r.randint(0, 99)) for _ in range(n))


def frame(spark, texts: dict | list):
    """Documents with further columns whose names the operators use inside."""
    rows = texts.items() if isinstance(texts, dict) else texts
    return spark.createDataFrame([(i, t, "a", None, "k", 1, 2) for i, t in rows], SCHEMA)


@pytest.fixture(scope="module")
def texts() -> dict:
    """Documents with exact and near copies, and null, empty, blank, short and long ones."""
    r = random.Random(5)
    found = {i: sentence(r, r.randint(30, 120)) for i in range(10, 40)}
    for i in range(40, 70):
        words = found[10 + i % 4].split()
        for _ in range(r.randint(0, 3)):
            words[r.randrange(len(words))] = "changed"
        found[i] = " ".join(words).upper() if i % 3 else "\n ".join(words)
    return found | {1: None, 2: "", 3: " \t\n", 4: "one two", 5: "ONE two", 6: sentence(r, 30_000), 7: "é" * 40}


@pytest.mark.parametrize("percent", [80, 85])
def test_near_duplicates_equal_all_pairs(spark, texts, percent):
    sets = {}
    for i, text in texts.items():
        w = (text or "").lower().split()
        sets[i] = {tuple(w[k:k + 5]) for k in range(max(1, len(w) - 4))} if w else set()
    root = {i: i for i in sets}
    for _ in sets:
        for i in sets:
            for j in sets:
                if sets[i] and 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j]):
                    root[i] = min(root[i], root[j])
    docs = frame(spark, [*texts.items(), (10, texts[10]), (None, texts[10])])
    rows = near_duplicates(docs, min_percent=percent).collect()
    assert len(rows) == len(texts) + 1
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in rows} == {
        i: (len(sets[i]), root[i], root[i] == i) for i in sets}
    kept = {r.doc_id for r in drop_near_duplicates(docs, min_percent=percent).collect()}
    assert kept == {i for i in sets if root[i] == i} | {None}


def test_one_row_of_each_group_stays_when_ids_repeat(spark, texts):
    other = f"{texts[10]} end"
    docs = frame(spark, [(1, texts[10]), (1, texts[10]), (1, other), (1, texts[11]), (2, texts[10]), (3, ""), (3, None), (None, "x"), (None, "x")])
    rows = [(r.doc_id, r.text) for r in drop_near_duplicates(docs).collect()]
    assert sorted(i or 0 for i, _ in rows) == [0, 0, 1, 1, 3]
    kept = {t for i, t in rows if i == 1}
    assert texts[11] in kept and kept & {texts[10], other}


def test_stages_judge_each_row_when_ids_repeat(spark, texts):
    """A good text stays where a bad one has the same id."""
    item = " ".join(texts[11].split()[:12])
    rows = [(1, texts[10]), (1, texts[11]), (1, texts[12]), (1, texts[12]), (None, texts[11]), (None, texts[10])]
    benchmark = spark.createDataFrame([("q", item)], "item_id string, text string")
    left = drop_contaminated(frame(spark, rows), benchmark)
    assert left.columns == frame(spark, rows).columns
    assert Counter((r.doc_id, r.text) for r in left.collect()) == Counter(r for r in rows if r[1] != texts[11])

    learned = {i: f"good {texts[10]}" if i % 2 else "buy now cheap $$$ !!! " * 9 for i in range(40)}
    labels = spark.createDataFrame([(i, i % 2) for i in learned], "doc_id long, quality int")
    mixed = frame(spark, [(1, learned[1]), (1, learned[2]), (None, learned[1]), (None, learned[2])])
    kept = drop_low_quality(mixed, train(frame(spark, learned), labels)).collect()
    assert Counter((r.doc_id, r.text) for r in kept) == Counter([(1, learned[1]), (None, learned[1])])


def test_contamination_equals_a_search_word_by_word(spark, texts):
    r = random.Random(6)
    items = {i: " ".join(texts[10 + i].split()[5:5 + n]) for i, n in enumerate([12, 10, 25, 3, 1])} | {
        5: None, 6: "...", 7: sentence(r, 14)}
    docs = dict(texts) | {90: f"x, {items[7].upper().replace(' ', ' -- ')}! y", 91: (items[0] + " ") * 3}
    word = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    expected = {}
    for i, text in docs.items():
        w, hit, found = word.findall((text or "").lower()), set(), set()
        for item, passage in items.items():
            p = word.findall((passage or "").lower())
            for k in range(max(1, len(p) - 9) if p else 0):
                for at in range(len(w)):
                    if w[at:at + len(p[k:k + 10])] == p[k:k + 10]:
                        hit |= set(range(at, at + len(p[k:k + 10])))
                        found.add(str(item))
        expected[i] = (len(w), len(hit), sorted(found))
    benchmark = spark.createDataFrame(list(items.items()) + [(None, "one two")], "item_id long, text string")
    table = frame(spark, docs)
    assert {r.doc_id: (r.n_words, r.n_hit, r["items"]) for r in contamination(table, benchmark).collect()} == expected
    assert {r.doc_id for r in drop_contaminated(table, benchmark).collect()} == {i for i, e in expected.items() if not e[1]}


def test_packing_is_gapless_and_tight(spark, texts):
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    from tokenizers import Tokenizer
    path = os.path.join(folder, "word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(path)
    lengths, sequences = defaultdict(int), defaultdict(list)
    for r in pack(frame(spark, texts), path, capacity=300).collect():
        lengths[r.doc_id] += r.length
        sequences[r.sequence_id].append((r.offset, r.length))
    assert lengths == {i: len(tokenizer.encode(t or "", add_special_tokens=False).ids) + 1 for i, t in texts.items()}
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 300
    assert len(sequences) <= 1.1 * sum(lengths.values()) / 300 + 1


@pytest.mark.parametrize("odd", ["", " \x01 a\x01b \x01", " <|endoftext|>x \u0301e e\u0301 'S don't"])
def test_words_encode_as_their_text_does(odd):
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    from tokenizers import Tokenizer
    path = os.path.join(folder, "word_bpe_49k.json")
    texts = [" ".join(f"Word{i}, über-{i}!" for i in range(200)) + odd, "", odd, "Word7, end"]
    found = WordTokenizer(path).encode(*text_bytes(pa.array(texts)))
    whole = Tokenizer.from_file(path)
    assert [ids.tolist() for ids in found] == [whole.encode(t, add_special_tokens=False).ids for t in texts]


@pytest.mark.parametrize("seed", range(5))
def test_plan_places_every_piece_once(seed):
    r = random.Random(seed)
    counts = {r.randint(1, 100): r.randint(1, 500) for _ in range(60)}
    used, placed = Counter(), Counter()
    rows = plan(counts, 100).tolist()
    for k, (length, first, copies, sequence, _) in enumerate(rows):
        end = rows[k + 1][1] if k + 1 < len(rows) and rows[k + 1][0] == length else counts[length]
        for n in range(end - first):
            used[sequence + n // copies] += length
            placed[length] += 1
    assert placed == counts
    assert max(used.values()) <= 100


def test_language_model_beats_single_words_on_held_out_texts(spark):
    r = random.Random(8)
    follow = {w: r.sample(WORDS, 3) for w in WORDS}

    def chain(n: int) -> str:
        words = [r.choice(WORDS)]
        while len(words) < n:
            words.append(r.choice(follow[words[-1]]))
        return " ".join(words)

    docs = {i: chain(60) for i in range(300)} | {300: None, 301: "", 302: "never seen"}
    rows = language_model_scores(frame(spark, [*docs.items(), (None, "river")])).collect()
    assert len(rows) == 304
    learned = [r for r in rows if not r.held_out]
    counts = Counter(w for r in learned for w in [*(docs[r.doc_id] or "").split(), None])
    n, v = counts.total(), len(counts)
    for row in rows:
        tokens = [*((docs[row.doc_id] if row.doc_id is not None else "river") or "").split(), None]
        base = sum(math.log10((counts[t] + 0.1) / (n + 0.1 * (v + 1))) for t in tokens)
        assert (row.n_tokens, row.n_known, row.train_tokens) == (len(tokens), sum(t in counts for t in tokens), n)
        assert row.base_score == pytest.approx(base)
    held = [r for r in rows if r.held_out and r.n_tokens > 50]
    assert held and sum(r.score for r in held) > 0.7 * sum(r.base_score for r in held)


def test_quality_rules_count_what_they_say(spark, texts):
    docs = dict(texts) | {80: "# $ " * 30 + sentence(random.Random(1), 60), 81: (texts[10] + "\n") * 2}
    for row in apply_quality_rules(frame(spark, docs)).collect():
        text = docs[row.doc_id] or ""
        w = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = Counter(tuple(w[k:k + 8]) for k in range(len(w) - 7))
        repeated = {j for k in range(len(w) - 7) if windows[tuple(w[k:k + 8])] > 1 for j in range(k, k + 8)}
        lines = [x for x in text.split("\n") if x.strip()]
        assert (row.n_words, row.word_chars, row.n_dup_lines, row.n_repeat_words) == (
            len(w), sum(map(len, w)), len(lines) - len(set(lines)), len(repeated))
        assert row.base_failed == (len(w) < 20 or 100 * len(repeated) > 30 * len(w))
        assert row.kept == (not row.base_failed and row.doc_id != 80 and not (text.isupper()))


def test_classifier_tells_held_out_documents_apart(spark):
    r = random.Random(9)
    docs = {i: sentence(r, 80) if i % 2 else " ".join(f"{w}$$$" for w in sentence(r, 80).split()) for i in range(200)}
    table = frame(spark, docs | {500: None, 501: ""})
    labels = spark.createDataFrame([(i, i % 2) for i in range(100)] + [(7000, 1), (3, None)], "doc_id long, quality int")
    model = train(table, labels)
    rows = {r.doc_id: r for r in quality_scores(table, model).collect()}
    assert all(rows[i].predicted == i % 2 for i in range(100, 200))
    assert 0 <= rows[500].score == rows[501].score <= 1
    assert drop_low_quality(table, model).where("doc_id < 200").count() == 100


def test_surrogates_keep_format_identity_and_difference(spark):
    # All personal data here is made up for the test.
    text = ("Mail ann.lee@mail.example.org or ANN.LEE@mail.example.org, bob@mail.example.org. Call +1 (203) 555-0147. "
            "Card 4111-1111-1111-1111, again 4111111111111111. Host 10.20.30.40, version 1.2.3. Mrs. Jane Miller met "
            "Иван Петров; Jane Miller left. key 0123456789abcdef0123456789abcdef01234567")
    docs = frame(spark, [(1, text), (2, "bob@mail.example.org"), (None, None), (3, ""), (3, "nothing to hide: 12 boats")])
    rows = replace_personal_data(docs, "secret").collect()
    assert sorted(r.text or "" for r in rows if r.doc_id != 1 and r.doc_id != 2) == ["", "", "nothing to hide: 12 boats"]
    new = next(r.text for r in rows if r.doc_id == 1)
    a, b, c = re.findall(r"[\w.]+@[\w.]+(?<!\.)", new)
    assert a.lower() == b.lower() != c and a.endswith(".org") and next(r.text for r in rows if r.doc_id == 2) == c
    assert re.search(r"Call \+1 \(\d{3}\) \d{3}-\d{4}\.", new) and "version 1.2.3" in new
    card, again = re.search(r"Card ([\d-]{19}), again (\d{16})\.", new).groups()
    assert card.replace("-", "") == again
    assert re.search(r"Mrs\. (\w+ \w+) met [А-я]+ [А-я]+ов; \1 left", new)
    for old in ("ann.lee", "bob@", "203", "4111", "10.20.30.40", "Miller", "Петров", "0123456789abcdef"):
        assert old not in new


def test_surrogates_do_not_run_out(spark, monkeypatch):
    from celltraffic.llm import surrogates
    # Two syllables make 16 surnames, as four make 65,536. All personal data here is made up for the test.
    monkeypatch.setitem(surrogates.SYLLABLES, "latin", ["ba", "cor"])
    names = [f"Mr {a}{b}{c}" for a in "KLMN" for b in "aeiou" for c in ("rt", "st")]
    rows = replace_personal_data(frame(spark, dict(enumerate(names))), "secret").collect()
    assert len({r.text for r in rows}) == len(names) and not {r.text for r in rows} & set(names)


def test_spellings_of_a_phone_number_share_a_surrogate(spark):
    # All numbers here are made up for the test.
    spellings = ["+1 (203) 555-0147", "+12035550147", "+1 203 555 0147", "+44 20 7946 0958", "+442079460958"]
    rows = replace_personal_data(frame(spark, dict(enumerate(spellings))), "secret").collect()
    new = {r.doc_id: re.sub(r"[^\d+]", "", r.text) for r in rows}
    assert new[0] == new[1] == new[2] != spellings[1] and new[0].startswith("+1")
    assert new[3] == new[4] != spellings[4] and new[3].startswith("+44")


def test_licences_are_found_however_lines_break(spark):
    from celltraffic.llm.license_scan import standard_templates
    mit = max((t for n, t in standard_templates() if n == "MIT"), key=len)
    wrapped = re.sub(r"(.{50}\S*) ", r"\1\n", mit)
    docs = frame(spark, {1: f"A poem\n{wrapped}\nabout boats", 2: "Text.\nReleased under the MIT License.\nMore.", 3: None, 4: "",
                         5: "the license plate of a boat", 6: mit})
    found = {r.doc_id: [(m.licence, m.first_line) for m in r.matches] for r in scan_licences(docs).collect()}
    assert found == {1: [("MIT", 1)], 2: [("MIT", 1)], 3: [], 4: [], 5: [], 6: [("MIT", 0)]}


def test_licences_are_found_inside_other_text(spark):
    from celltraffic.llm.license_scan import standard_templates
    known = standard_templates()
    mit, apache = (max((t for n, t in known if n == name), key=len) for name in ("MIT", "Apache-2.0"))
    prose = "\n".join(["The end of the road in the hills led to the harbour and the boats of the town."] * 30)
    docs = frame(spark, {1: f"{prose}\n{mit}\n{prose}", 2: "Copyright 2020 Acme. All rights reserved. Call us.", 3: prose,
                         4: f"{prose} {apache} {prose}", 5: f"{mit} {mit}\nReleased under the MIT License."})
    found = {r.doc_id: [(m.licence, m.first_line) for m in r.matches] for r in scan_licences(docs).collect()}
    second = mit.count("\n")
    assert found == {1: [("MIT", 30)], 2: [("LicenseRef-All-Rights-Reserved", 0)], 3: [], 4: [("Apache-2.0", found[4][0][1])],
                     5: [("MIT", 0), ("MIT", second), ("MIT", 2 * second + 1)]}


def test_threads_follow_quotes(spark):
    # Made-up mail.
    rows = [(1, 0, "Hello all.\nIs the bridge open?"), (1, 1, "Ann wrote:\n> Is the bridge open?\nYes, since noon."),
            (1, 2, "> > Is the bridge open?\n> Yes,  SINCE noon.\nThanks!"), (1, 3, "> Hello all.\nHi."), (1, 3, "> Hello all.\nHi."),
            (2, 0, None), (None, 1, "alone")]
    found = {(r.group, r.id): (r.reply_to, r.depth, r.position, r.text)
             for r in reply_threads(spark.createDataFrame(rows, "conv_id long, turn long, text string")).collect()}
    assert found == {
        (1, 0): (None, 0, 1, "Hello all.\nIs the bridge open?"), (1, 1): (0, 1, 2, "Yes, since noon."), (1, 3): (0, 1, 3, "Hi."),
        (1, 2): (1, 2, 4, "Thanks!"), (2, 0): (None, 0, 1, ""), (None, 1): (None, None, None, "alone")}


def test_messages_with_one_id_are_all_kept(spark):
    # Made-up mail.
    rows = [(1, 0, "Is the bridge open?"), (1, 1, "> Is the bridge open?\nYes."), (1, 1, "> Is the bridge open?\nNo."),
            (1, 1, "> Is the bridge open?\nNo."), (1, 2, "> No.\nWhy?")]
    found = reply_threads(spark.createDataFrame(rows, "conv_id long, turn long, text string")).collect()
    assert sorted((r.id, r.text, r.reply_to, r.thread, r.depth) for r in found) == [
        (0, "Is the bridge open?", None, 0, 0), (1, "No.", 0, 0, 1), (1, "Yes.", 0, 0, 1), (2, "Why?", 1, 0, 2)]
    assert sorted(r.position for r in found) == [1, 2, 3, 4]
    assert next(r.reply_to_hash for r in found if r.id == 2) == next(r.text_hash for r in found if r.text == "No.")


def test_threads_go_on_after_empty_messages(spark):
    # Made-up mail.
    rows = [(1, 0, "Is the bridge open?"), (1, 1, "> Is the bridge open?\n"), (1, 2, "> > Is the bridge open?\n> \nAnyone?"),
            (1, 3, "> > ...\n> Anyone?\nYes.")]
    found = reply_threads(spark.createDataFrame(rows, "conv_id long, turn long, text string")).collect()
    assert sorted((r.id, r.reply_to or 0, r.thread, r.depth) for r in found) == [(0, 0, 0, 0), (1, 0, 0, 1), (2, 0, 0, 1), (3, 2, 0, 2)]


def test_main_text_without_an_element_of_its_own():
    model = PageModel(labelled_pages())
    lines = ["The harbour was full of boats that had come in before the storm.", "Nobody left until the morning, when the wind fell."]
    text = " ".join(lines)
    assert model.extract(f"<html><body><ul class=menu><li><a href=x>Home</a></ul>{'<br>'.join(lines)}</body></html>") == text
    assert model.extract("\n".join(lines)) == model.extract("<br>".join(lines)) == text
    for value in ("home", "", "0"):
        assert model.extract(f'<html><body><article data-main="{value}"><p>{text}</p></article></body></html>') == text


def test_main_text_of_unseen_pages(spark):
    model, right, blocks = PageModel(labelled_pages()), 0, 0
    for page in labelled_pages(100, seed=77):
        nodes, found = parse(page)
        chances = model.marginals(nodes)
        right += sum((chances[i] >= 0.5) == bool(nodes[i].label) for i, _ in found)
        blocks += len(found)
    assert right > 0.97 * blocks
    page = ("<html><body><nav><a href=x>Home</a></nav><div class=content><h1>Boats &amp; tides</h1><p>The  harbour was <b>full</b> of boats "
            "that had come in before the storm.<p>Nobody left.</div><div id=comments><p>I was there too, and it was quite a sight to "
            "see them all.</p></div><script>if (a<b) {}</script><footer>Imprint</footer>")
    rows = [(1, "u", page), (2, None, None), (None, "u", ""), (3, "u", "<"), (4, "u", page * 20)]
    got = {r.page_id: (r.text, r.n_chars) for r in extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    text = "Boats & tides\nThe harbour was full of boats that had come in before the storm.\nNobody left."
    assert got[1] == (text, len(text)) and got[2] == got[None] == ("", 0)


def test_empty_tables_give_empty_results(spark):
    docs = frame(spark, [])
    items = spark.createDataFrame([], "item_id long, text string")
    labels = spark.createDataFrame([], "doc_id long, quality int")
    for result in (near_duplicates(docs), contamination(docs, items), language_model_scores(docs), apply_quality_rules(docs),
                   quality_scores(docs, train(docs, labels)), replace_personal_data(docs, "k"), scan_licences(docs),
                   reply_threads(docs.withColumn("turn", docs.doc_id), "doc_id")):
        assert result.count() == 0
