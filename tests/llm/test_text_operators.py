"""Line templates, chats, leaks, tokens, repetition, quality and secrets on small made-up rows."""

import hashlib
import os
import random
import re

import pytest
from tokenizers import Tokenizer

from tests.llm.rows import documents, odd_documents, prose, words
from tillwise.llm import bpe, chat, decontamination, line_templates, repetition, secrets


def test_recurring_lines_go_but_stay_once(spark):
    # A made-up notice that differs in its date and in one name.
    notice = "Copyright {} by the {} company and its partners in all countries of the known world."
    rows = [(i, f"{prose(20 + i, 28)}\n{notice.format(2000 + i, w)}", None, None, None)
            for i, w in enumerate(["Acme", "Apex", "Acme", "Zeta"])]
    got = {r.doc_id: r for r in line_templates.without_recurring_lines(documents(spark, rows), True).collect()}
    assert got[0].text == rows[0][1] and [got[i].n_dropped for i in range(4)] == [0, 1, 1, 1]
    assert got[1].text == prose(21, 28)


def test_lines_in_two_texts_recur(spark):
    shared = [" ".join(words(70, n)) for n in (60, 12, 5)]
    # Made-up figures: without words in common, two texts are too few.
    figures = "1 2 3 4 5 6 7 8 9 10 11 12"
    rows = [(i, "\n".join([prose(60 + i, 28), *shared, figures]), None, None, None) for i in range(2)]
    got = {r.doc_id: r.text for r in line_templates.without_recurring_lines(documents(spark, rows)).collect()}
    assert got == {0: rows[0][1], 1: prose(61, 28) + "\n" + figures}


def test_short_lines_recur_in_more_texts(spark):
    # Made-up notices; brackets, figures and blank lines are no boilerplate.
    rows = [(i, "\n".join([prose(80 + i, 28), "All rights reserved.", f"Page {i}", "}", "", str(i)]
                          + ["Yes."] * (i < 4)), None, None, None) for i in range(5)]
    got = {r.doc_id: r.text for r in line_templates.without_recurring_lines(documents(spark, rows)).collect()}
    assert got == {0: rows[0][1]} | {
        i: "\n".join([prose(80 + i, 28), "}", "", str(i)] + ["Yes."] * (i < 4)) for i in range(1, 5)}


@pytest.mark.parametrize("notice", [
    "Copyright 2021 {} Inc. All rights reserved.", "All rights reserved by {}",
    "Copyright 2021 {} Inc. All rights reserved in all countries of the known world."])
def test_notices_may_differ_in_a_name(spark, notice):
    # Made-up holders of a made-up notice.
    rows = [(i, f"{prose(90 + i, 28)}\n{notice.format(w)}", None, None, None)
            for i, w in enumerate(["Acme", "Apex", "Zeta"])]
    got = {r.doc_id: r.text for r in line_templates.without_recurring_lines(documents(spark, rows)).collect()}
    assert got == {0: rows[0][1], 1: prose(91, 28), 2: prose(92, 28)}


def test_number_tables_and_code_stay(spark):
    # Made-up tables of figures, and a made-up line of code with another name in each text.
    code = "return self.get({}, default=None) or fallback"
    figure = random.Random(5).random
    rows = [(i, "\n".join([prose(120 + i, 28), code.format(name), "Mean rainfall 3 4 5 6 7 8 9 1 2 {}".format(i)]
                          + [" ".join(f"{figure():.3f}" for _ in range(n)) for n in (3, 6, 14, 14, 14)]), None, None, None)
            for i, name in enumerate(["alpha", "beta", "gamma", "delta", "rho", "tau"])]
    got = {r.doc_id: r.text for r in line_templates.without_recurring_lines(documents(spark, rows)).collect()}
    assert got == {r[0]: r[1] for r in rows}


def test_every_dropped_line_has_a_kept_line_of_its_template(spark):
    # Lines of few different words, so that they share parts with many others.
    rng = random.Random(8)
    half = [" ".join(words(200 + i, 6)) for i in range(6)]
    lead = ["the same start", "the other start"]
    rows = [(i, "\n".join(f"{rng.choice(lead)} {rng.choice(half)} {rng.choice(half)}" for _ in range(2)), None, None, None)
            for i in range(25)]
    got = {r.doc_id: r.text for r in line_templates.without_recurring_lines(documents(spark, rows)).collect()}
    kept = {line for text in got.values() for line in text.split("\n") if line}
    parts = lambda line: (line[:15], line[15:].split()[:6], line[15:].split()[6:])
    dropped = [line for i, text, *_ in rows for line in text.split("\n") if line not in got[i].split("\n")]
    assert dropped and all(any(sum(a == b for a, b in zip(parts(line), parts(k))) >= 2 for k in kept) for line in dropped)
    # Line 2 shares one half with line 1, line 3 the other half with line 2: no half is lost.
    a, b, c, d = half[:4]
    chain = [(i, f"{lead[0]} {x} {y}", None, None, None) for i, (x, y) in enumerate([(a, b), (a, c), (d, c)])]
    left = " ".join(r.text for r in line_templates.without_recurring_lines(documents(spark, chain)).collect())
    assert all(x in left for x in (a, c))


def test_lines_of_odd_documents(spark):
    docs = documents(spark)
    got = line_templates.without_recurring_lines(docs)
    assert got.columns == docs.columns and got.count() == len(odd_documents())
    text = {r.doc_id: r.text for r in got.collect()}
    passage = " ".join(words(99, 30))
    assert text[4] is None and text[5] == "" and text[15] == prose(6)
    assert [passage in text[i] for i in (12, 13, 14)] == [True, False, False]
    assert line_templates.without_recurring_lines(documents(spark, [])).count() == 0


def test_snapshots_collapse_into_the_longest_chat(spark):
    # Made-up chat turns: 2 begins 1, 3 repeats 1, 4 differs in a role.
    said = [("user", "hi"), ("assistant", "hello"), ("user", None), (None, "<|im_end|>")]
    rows = [(1, i, r, t) for i, (r, t) in enumerate(said)] + [(2, i, r, t) for i, (r, t) in enumerate(said[:2])]
    rows += [(3, i, r, t) for i, (r, t) in enumerate(said)] + [(4, 0, "system", "hi"), (None, 0, "user", "x")]
    rows += [rows[0], (5, None, "user", "tie"), (5, None, "user", "also")]
    got = {r.conv_id: r for r in chat.render_chats(
        spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()}
    assert sorted(got) == [1, 4, 5] and got[1].n_turns == 4 and got[5].n_turns == 2
    assert got[1].text == ("<|im_start|>user\nhi<|im_end|>\n<|im_start|>assistant\nhello<|im_end|>\n"
                           "<|im_start|>user\n<|im_end|>\n<|im_start|>unknown\n<| im_end |><|im_end|>")


def test_long_chats_hash_alike_across_blocks(spark):
    n = chat.TURNS_PER_BLOCK + 5
    turns = spark.range(n).selectExpr("1L AS conv_id", "id AS turn", "'user' AS role", "string(id) AS text")
    short = turns.where(f"turn < {n - 2}").selectExpr("2L AS conv_id", "turn", "role", "text")
    assert [r.conv_id for r in chat.maximal_conversations(turns.unionByName(short)).collect()] == [1]


def edits(passage, text):
    """Fewest edits to any part of the text, over the full matrix."""
    row = [0] * (len(text) + 1)
    for i, a in enumerate(passage, 1):
        new = [i]
        for j, b in enumerate(text, 1):
            new.append(min(row[j - 1] + (a != b), row[j] + 1, new[-1] + 1))
        row = new
    return min(row)


@pytest.mark.parametrize("block_bytes", [decontamination.BLOCK_BYTES, 150])
def test_leaks_equal_full_alignment(spark, monkeypatch, block_bytes):
    monkeypatch.setattr(decontamination, "BLOCK_BYTES", block_bytes)
    items = [(i, " ".join(words(50 + i, 20))) for i in range(4)] + [(9, None), (8, "tiny"), (0, " ".join(words(50, 20)))]
    changed = items[1][1].replace("a", "", 2).replace("e", "x", 2)
    texts = [prose(1) + " " + items[0][1].upper(), changed + prose(2), items[2][1][:60] + prose(3), None, "", prose(4)]
    docs = documents(spark, [(i, t, None, None, None) for i, t in enumerate(texts)])
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    got = {(r.doc_id, r.item_id): r.edits for r in decontamination.contaminated_passages(docs, benchmark).collect()}
    expected = {}
    for d, t in enumerate(texts):
        for i, passage in items[:4]:
            p = decontamination.normalized(passage.encode())
            n = edits(p, decontamination.normalized((t or "").encode()))
            if n <= decontamination.edit_budget(len(p)):
                expected[d, i] = n
    assert got == expected and got[0, 0] == 0 and (1, 1) in got
    assert sorted(r.doc_id for r in decontamination.without_contaminated(docs, benchmark).collect()) == [2, 3, 4, 5]
    assert decontamination.contaminated_passages(documents(spark, []), benchmark.where("false")).count() == 0


def test_short_passages_and_long_texts(spark):
    long = words(400, 900)
    copied = " ".join(long[500:560])
    items = [(1, "Yes no"), (2, copied), (3, " "), (4, None), (5, "a"), (6, copied[:200] + copied[204:])]
    texts = [" ".join(long), "well, YES\nno!", "they say yes  no more", "yes", "b a c", "abc"]
    docs = documents(spark, [(i, t, None, None, None) for i, t in enumerate(texts)])
    got = decontamination.contaminated_passages(docs, spark.createDataFrame(items, "item_id long, text string"))
    found = {(r.doc_id, r.item_id): (r.edits, r.found_end) for r in got.collect()}
    end = len(decontamination.normalized(" ".join(long[:560]).encode()))
    size = lambda text: len(decontamination.normalized(text.encode()))
    assert found.pop((0, 6))[0] == size(copied) - size(items[5][1])
    assert found == {(0, 2): (0, end), (2, 1): (0, 15), (4, 5): (0, 3)}


def test_slices_find_what_the_whole_text_holds(monkeypatch):
    long = words(400, 900)
    passages = decontamination.Passages([(i, " ".join(long[i:i + 40]).encode()) for i in (0, 77, 500, 860)])
    text = decontamination.normalized(" ".join(long).encode())
    whole = passages.find(text)
    monkeypatch.setattr(decontamination, "SLICE_BYTES", 300)
    assert len(whole) == 4 and passages.find(text) == whole


def test_tokens_equal_the_library(spark):
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], bpe.VOCABULARY_FILE))
    more = ["don't  stop\r\n ok", "中文 текст 😀 ä", "the" * 400, "1²x ½", "\x1c\x85 x"]
    rows = odd_documents() + [(50 + i, t, None, None, None) for i, t in enumerate(more)]
    got = bpe.encode_corpus(documents(spark, rows)).collect()
    expected = sorted((str(i), library.encode(t or "", add_special_tokens=False).ids, t or "") for i, t, *_ in rows)
    assert sorted((str(r.doc_id), r.token_ids, r.decoded) for r in got) == expected


def test_repetition_counts_equal_brute_force(spark):
    texts = {i: t for i, t, *_ in odd_documents()} | {
        60: "same old line here\nsame old line here\n" + prose(1), 61: "# | a b c d e f a b c d e g"}
    rows = [(i, t, None, None, None) for i, t in texts.items() if i != 9]
    for r in repetition.repetition_measures(documents(spark, rows)).collect():
        text = texts[r.doc_id] or ""
        w = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = [tuple(w[i:i + 5]) for i in range(len(w) - 4)]
        covered = {i + k for i, g in enumerate(windows) if windows.count(g) > 1 for k in range(5)}
        later = {i + k for i, g in enumerate(windows) if g in windows[:i] for k in range(5)}
        lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        assert (r.n_words, r.word_chars, r.n_repeat_words) == (len(w), sum(map(len, w)), len(covered))
        assert r.n_dup_lines == len(lines) - len(set(lines))
        assert r.n_symbols == len(re.findall(r"[#*$%&|<>]", text))
        assert r.ngram_chars[0] == sum(len(w[i]) for i in later)


def plain_secrets(text):
    assign = re.compile(r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
    found = [(m.start(), 0, m.end(), "assign") for m in assign.finditer(text) if len(m[2]) >= 6]
    found += [(m.start(), 1, m.end(), "access") for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
    found += [(m.start(), 2, m.end(), "hex") for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]
    return [(a, b, k) for a, _, b, k in sorted(found)]


def test_secrets_and_their_owners(spark):
    # All credentials here are made up for the test.
    shared, own = hashlib.sha1(b"example").hexdigest(), "Zz9" * 9
    texts = [f'password = "{shared}" é😀 token:abc secret=token:abcdefg', f"API_KEY: {shared}", f"x {shared}",
             f"{own} and AKIA{'Q7' * 8} AKIAshort", None, "", "AKIA" + "A1" * 30 + " passwd='" + "a" * 5000]
    rows = [(i, t, f"owner{i}", None, None) for i, t in enumerate(texts)]
    got = {r.doc_id: r for r in secrets.scan_secrets(documents(spark, [*rows, rows[3]])).collect()}
    for i, text in enumerate(texts):
        assert [(s.start, s.end, s.kind) for s in got[i].base] == plain_secrets(text or "")
    assert [(s.value, s.kind) for s in got[3].added] == [(own, "token")]
    assert got[2].n_example == 1 and got[2].n_live == 0 and got[3].n_live == 2
    assert secrets.scan_secrets(documents(spark, [])).count() == 0


def test_secrets_of_a_text_with_many_matches(spark):
    # Made-up credentials, a hundred thousand in one text.
    text = " ".join(f"token={i:08d} {i:x}Zz9abcdefghijklmnop" for i in range(50_000))
    row = secrets.scan_secrets(documents(spark, [(1, text, "one", None, None)])).first()
    assert [(s.start, s.end, s.kind) for s in row.base] == plain_secrets(text)
    assert len(row.base) == len(row.added) == 50_000 and text[row.added[-1].start:] == row.added[-1].value


@pytest.mark.parametrize("word", ["aaaaaaa", "ababab" * 60, "thethe", "é" * 300])
def test_exact_merging_of_short_and_long_words_agree(word):
    encoder = bpe.Encoder(bpe.read_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], bpe.VOCABULARY_FILE)))
    raw = word.encode()
    assert encoder.merged(raw) == encoder._merged_long([encoder.byte_ids[b] for b in raw])
