"""Operators on texts against brute force and planted cases. All texts and credentials here are made up."""

from __future__ import annotations

import collections
import hashlib
import os
import random
import zlib
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F

from clinicflow.llm import decontamination, html_text, language_model, licenses, pieces, quality, repeats, secrets, simhash

WORDS = [a + b for a in ("an", "ber", "co", "du", "el", "fa") for b in ("lo", "mi", "nu", "pra", "qui", "ro", "sta")]
SCHEMA = "doc_id: bigint, text: string, source: string, n_chars: bigint, key: string, bits: int"


def prose(rng: random.Random, words: int) -> str:
    return " ".join(rng.choice(WORDS) for _ in range(words))


def documents(spark, texts):
    """Rows with extra columns whose names the operators use inside."""
    rows = [(i, t, "s", len(t or ""), "k", 1) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def odd_texts():
    rng = random.Random(1)
    base = prose(rng, 300)
    return [None, "", " \t\n", "a", base, base, base + " tail", prose(rng, 40), "x" * 5000, prose(rng, 20000), "é" * 300, "naïve “text” \U0001f600"]


def test_repeats_equal_brute_force(spark, odd_texts):
    rows = repeats.remove_repeats(documents(spark, odd_texts)).collect()
    texts = [(t or "").encode() for t in odd_texts]
    size = repeats.LENGTH
    seen = collections.Counter(t[i : i + size] for t in texts for i in range(len(t) - size + 1))
    assert len(rows) == len(texts)
    for row in rows:
        text = texts[row.doc_id]
        gone = bytearray(len(text))
        for i in range(len(text) - size + 1):
            if seen[text[i : i + size]] > 1:
                gone[i : i + size] = b"\1" * size
        kept = bytes(b for b, g in zip(text, gone) if not g)
        runs = sum(1 for run in bytes(gone).split(b"\0") if run)
        assert (row.n_bytes, row.n_removed, row.n_spans) == (len(text), sum(gone), runs)
        assert row.kept_sha256 == hashlib.sha256(kept).hexdigest()


def test_simhash_groups_equal_brute_force(spark, odd_texts):
    rng = random.Random(2)
    long = prose(rng, 3000).split()
    near = [" ".join(long[:i] + ["other"] + long[i + 1 :]) for i in range(0, 3000, 60)]
    texts = odd_texts + near + [prose(rng, 100) for _ in range(50)]
    prints = np.array([simhash.fingerprint((t or "").encode()) for t in texts], np.uint64)
    label = np.arange(len(texts))
    for _ in texts:
        label = np.array([label[np.bitwise_count(prints ^ p) <= 3].min() for p in prints])
    rows = {r.doc_id: r for r in simhash.near_duplicates(documents(spark, texts)).collect()}
    assert [rows[i].component_id for i in range(len(texts))] == label.tolist()
    assert [int(rows[i].fingerprint, 16) for i in range(len(texts))] == prints.tolist()
    kept = simhash.keep_one_of_each(documents(spark, texts))
    assert kept.columns == documents(spark, texts).columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(label.tolist()))


def test_one_row_stays_whatever_the_ids(spark):
    rng = random.Random(9)
    a, b, c, d, e = (prose(rng, 50) for _ in range(5))
    rows = [(1, a), (1, a), (2, b), (5, b), (5, c), (None, d), (None, d), (None, e), (7, e)]
    table = spark.createDataFrame(rows, "doc_id: bigint, text: string")
    kept = [tuple(r) for r in simhash.keep_one_of_each(table).collect()]
    assert sorted(kept, key=str) == sorted([(1, a), (2, b), (5, c), (None, d), (7, e)], key=str)


def test_fingerprint_hash_equals_the_engines_own(spark):
    text = "one two three"
    own = spark.range(1).select(F.xxhash64(F.lit(text))).first()[0] % 2**64
    assert simhash.fingerprint(text.encode()) == own


def test_contamination_equals_brute_force(spark, odd_texts):
    rng = random.Random(3)
    items = [prose(rng, n) for n in (5, 12, 13, 20, 40)] + [None, "", "Short, item!"]
    texts = odd_texts + [
        prose(rng, 30) + " " + " ".join(items[4].split()[3:20]) + " " + prose(rng, 30),
        prose(rng, 900) + " " + items[2].upper().replace(" ", ", "),
        "a short item; and a SHORT (item)",
        items[0],
    ]
    benchmark = spark.createDataFrame([(f"i{i}", t) for i, t in enumerate(items)], "item_id: string, text: string")
    found = decontamination.find_contamination(documents(spark, texts), benchmark).collect()

    def split(text):
        return decontamination.split_words((text or "").encode())

    for row in found:
        words, hit, names = split(texts[row.doc_id]), set(), set()
        for i, item in enumerate(map(split, items)):
            size = min(13, len(item))
            for window in {tuple(item[j : j + size]) for j in range(len(item) - size + 1)} if size else ():
                for at in range(len(words) - size + 1):
                    if tuple(words[at : at + size]) == window:
                        hit.update(range(at, at + size))
                        names.add(f"i{i}")
        assert (row.n_words, row.n_hit, row["items"]) == (len(words), len(hit), sorted(names))
        assert row.contaminated == (len(hit) > 0 and 20 * len(hit) >= len(words))
    clean = decontamination.remove_contaminated(documents(spark, texts), benchmark)
    assert {r.doc_id for r in clean.collect()} == {r.doc_id for r in found if not r.contaminated}


def test_large_benchmarks_take_several_automata(spark, monkeypatch):
    rng = random.Random(4)
    items = [prose(rng, 15) for _ in range(20)]
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id: int, text: string")
    texts = documents(spark, [a + " " + b for a, b in zip(items, items[1:])])
    whole = sorted(map(str, decontamination.find_contamination(texts, benchmark).collect()))
    monkeypatch.setattr(decontamination, "AUTOMATON_BYTES", 500)
    assert sorted(map(str, decontamination.find_contamination(texts, benchmark).collect())) == whole


def test_secrets(spark):
    key, token = "AKIA" + "ABCD1234EFGH5678", "aB3" * 13 + "x"
    texts = [
        None,
        f'é password: "hunter22hunter" and {key}',
        "token=token:abcdefgh1 secret=short",
        "f" * 40,
        f"a bare {token} alone",
        f"{key} goes with {token} at https://host.example/login",
    ]
    found = {r.doc_id: [tuple(s) for s in r.spans] for r in secrets.find_secrets(documents(spark, texts)).collect()}
    assert found[0] == found[2] == found[4] == []
    assert [(k, texts[1][a:b]) for k, a, b in found[1]] == [("assign", 'password: "hunter22hunter'), ("access", key)]
    assert found[3] == [("hex", 0, 40)]
    assert [(k, texts[5][a:b]) for k, a, b in found[5]] == [
        ("access", key),
        ("token", token),
        ("address", "https://host.example/login"),
    ]
    clean = {r.doc_id: r for r in secrets.redact_secrets(documents(spark, texts)).collect()}
    assert clean[0].text is None and clean[4].text == texts[4]
    assert clean[1].text == "é [REDACTED]\" and [REDACTED]" and clean[1].n_chars == len(clean[1].text)


def test_quality_learns_a_planted_relation(spark):
    rng = random.Random(5)
    texts = [prose(rng, 80).upper() if i % 4 == 0 else prose(rng, 80).capitalize() for i in range(400)] + [None, ""]
    labels = spark.createDataFrame([(i, int(i % 4 != 0)) for i in range(400)], "doc_id: bigint, quality: int")
    rows = quality.quality_scores(documents(spark, texts), labels).collect()
    assert len(rows) == len(texts) and all(0 <= r.score <= 1 for r in rows)
    held = [r for r in rows if r.held_out and r.doc_id < 400]
    assert held and all(r.predicted == int(r.doc_id % 4 != 0) for r in held)
    kept = quality.keep_good(documents(spark, texts), labels)
    assert {r.doc_id for r in kept.collect()} == {r.doc_id for r in rows if r.predicted}
    unlabelled = quality.quality_scores(documents(spark, texts), labels.limit(0))
    assert unlabelled.filter("predicted = 1").count() == len(texts)


def test_main_text():
    page = """<html><head><title>T</title><style>p{}</style></head><body><nav><a href="/">Home</a></nav>
    <div class="cookie-notice">We use cookies, sorry.</div><article><h1>A &amp; B</h1><p>First  <b>par</b>agraph, with
    text.<p>Second.<br>Line<aside>Advert, buy it.</aside></article><div id="comments"><p>Nice, thanks.</p></div>
    <script>var t="</p>";</script><footer>&copy; us</footer>"""
    assert html_text.main_text(page) == "A & B First paragraph, with text. Second. Line"
    plain = "<body><div class=sidebar>x</div><div><h1>Head</h1><div><p>Long text, with marks, and more.</p></div></div>"
    assert html_text.main_text(plain) == "Head Long text, with marks, and more."
    assert html_text.main_text("just text") == "just text" and html_text.main_text("<p> </p>") == ""


def test_marks_on_wrappers_and_sections_keep_the_article():
    prose = "<p>Long text, with marks, and more of it.</p>"
    text = "Long text, with marks, and more of it."
    for mark in ("site no-sidebar", "comments-open", "page sidebar"):
        assert html_text.main_text(f"<body><div class='{mark}'><article>{prose}</article></div></body>") == text
        assert html_text.main_text(f"<body><div class='{mark}'><div>{prose}</div></div></body>") == text
    sections = f"<article>{prose}<section id='related-work'><h2 id='search'>Search</h2>{prose}</section></article>"
    comments = f"<div id='comments'><article class='comment'>{prose * 3}</article></div>"
    assert html_text.main_text(f"<body>{sections}{comments}</body>") == f"{text} Search {text}"


def test_article_in_sibling_elements():
    prose = "Long text, with marks, and more of it. " * 5
    menu = "<ul><li><a href='/'>Home</a></li><li><a href='/b'>More</a></li></ul>"
    steps = "<div><ol><li>Cut</li><li>Glue</li></ol></div>"
    page = f"<body><div>{menu}</div><div><h1>Head</h1><p>{prose}</p></div>{steps}<div><p>Last, short.</p></div></body>"
    assert html_text.main_text(page) == f"Head {prose}Cut Glue Last, short."


def test_marked_paragraphs_go_up_to_their_end():
    for tag in ("<br>", "<img src=x>", "<button>Go</button>", "<script>x()</script>"):
        page = f"<article><p>Text.</p><p class='advert'>Buy{tag}now</p><p>More.</p></article>"
        assert html_text.main_text(page) == "Text. More."
    assert html_text.main_text("<article><p class='advert'>Buy<div>Text.</div></article>") == "Text."
    cells = "<table><tr><td><p class='advert'>Buy<td>Text.</table>"
    assert html_text.main_text(f"<article>{cells}</article>") == "Text."


def test_licenses(spark):
    mit = dict(licenses.KNOWN_TEXTS)["MIT"]
    texts = ["Copyright (c) 2020 Some One\n\n" + mit.upper().replace("\n", " "), "Hello\nReleased under the MIT licence\nBye", None, ""]
    rows = licenses.find_licenses(documents(spark, texts), licenses.known_licenses(spark)).collect()
    found = {r.doc_id: (r.license_id, r.notices) for r in rows}
    assert found == {0: ("MIT", ["MIT"]), 1: (None, ["MIT"]), 2: (None, []), 3: (None, [])}


def test_copyright_lines_dont_matter(spark):
    bodies = dict(licenses.KNOWN_TEXTS)
    owners = ["The Example Authors.", "Example, Inc. and other contributors.", "<YEAR> <COPYRIGHT HOLDER>", "by Someone", "© 2020 X"]
    texts = {f"MIT License\n\nCopyright {owner}\n\n{bodies['MIT']}": "MIT" for owner in owners}
    texts |= {f"Copyright (c) 2001 Some One\n\n{bodies[name]}": name for name in ("Zlib", "BSL-1.0", "Unlicense")}
    texts |= {bodies["BSD-2-Clause"].replace(" copyright", "\ncopyright"): "BSD-2-Clause"}
    rows = licenses.find_licenses(documents(spark, list(texts)), licenses.known_licenses(spark)).collect()
    assert {r.doc_id: r.license_id for r in rows} == dict(enumerate(texts.values()))


def test_context_tree_is_a_distribution_and_learns(spark, odd_texts):
    rng = random.Random(6)
    rows = language_model.score_texts(documents(spark, odd_texts + [prose(rng, 60) for _ in range(60)])).collect()
    assert len(rows) == len(odd_texts) + 60 and all(r.score < 0 for r in rows)
    held = [r for r in rows if r.held_out and r.n_tokens > 30]
    assert held and sum(r.score for r in held) / sum(r.n_tokens for r in held) > -3
    empty = documents(spark, odd_texts).limit(0)
    assert language_model.score_texts(empty).count() == 0
    # Over all last bytes that follow one context, the chances add up to one.
    context = int.from_bytes(b"    ")
    counts = spark.createDataFrame([(context << 8 | b, int(b in b"ab") * 5) for b in range(256)], "context: bigint, n: bigint")
    total = language_model._context_tree(counts).agg(F.sum(F.pow(F.lit(10.0), "log10_p"))).first()[0]
    assert total == pytest.approx(1)


def test_whole_licenses_with_their_titles(spark):
    bodies = dict(licenses.KNOWN_TEXTS)
    owner = "\n\nCopyright (c) 2020 Some One\n"
    apache = (Path(licenses.__file__).parent / "license_texts" / "Apache-2.0.txt").read_text()
    texts = {
        "MIT License" + owner + "\n" + bodies["MIT"]: "MIT",
        "BSD 3-Clause License" + owner + "All rights reserved.\n\n" + bodies["BSD-3-Clause"]: "BSD-3-Clause",
        bodies["BSD-2-Clause"].replace("1. ", "* ").replace("2. ", "* "): "BSD-2-Clause",
        apache: "Apache-2.0",
        apache.replace("[yyyy] [name of copyright owner]", "2020 Some One"): "Apache-2.0",
        apache.replace("Grant of Patent License", "No Patent License"): None,
    }
    for name in licenses.TITLE_LINES:
        texts[(Path(licenses.__file__).parent / "license_texts" / f"{name}.txt").read_text()] = name
    rows = licenses.find_licenses(documents(spark, list(texts)), licenses.known_licenses(spark)).collect()
    assert {r.doc_id: r.license_id for r in rows} == dict(enumerate(texts.values()))


def test_word_order_counts(spark):
    rng = random.Random(8)
    after = {w: rng.sample(WORDS, 2) for w in WORDS}

    def chain():
        words = [rng.choice(WORDS)]
        while len(words) < 30:
            words.append(rng.choice(after[words[-1]]))
        return words

    texts = [chain() for _ in range(600)]
    held = [i for i in range(600) if zlib.crc32(str(i).encode()) % 10 == 0]
    mixed = held[1::2]
    for i, j in zip(held[::2], mixed):
        texts[j] = rng.sample(texts[i], 30)
    rows = language_model.score_texts(documents(spark, [" ".join(t) for t in texts])).filter("held_out").collect()
    score = {r.doc_id: r.score for r in rows}
    pairs = list(zip(held[::2], mixed))
    assert sum(score[i] for i, _ in pairs) > 0.8 * sum(score[j] for _, j in pairs)


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs a piece model")
def test_pieces_round_trip_and_n_best(spark, odd_texts):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    texts = odd_texts + ["  two  spaces ", "\n\ttabs\r\n", "漢字 and ☃"]
    coded = pieces.encode_pieces(documents(spark, texts), path).checkpoint()
    assert coded.filter("not exact").count() == 0
    back = {r.doc_id: r.text for r in pieces.decode_pieces(coded, path).collect()}
    assert [back[i] for i in range(len(texts))] == [t or "" for t in texts]
    model = pieces.PieceModel(path, 4)

    def every(word):
        if not word:
            yield 0.0
        for end in range(1, len(word) + 1):
            score = model.scores.get(word[:end], model.unknown if end == 1 else None)
            if score is not None:
                yield from (score + rest for rest in every(word[end:]))

    for word in ("▁berlomi", "▁a", "▁x☃y", "▁anlo."):
        ways = [score for score, _ in model.segment(word)]
        assert ways == pytest.approx(sorted(every(word), reverse=True)[:4])


def test_empty_tables(spark):
    none = documents(spark, ["x"]).limit(0)
    items = spark.createDataFrame([], "item_id: string, text: string")
    assert simhash.near_duplicates(none).count() == 0
    assert repeats.remove_repeats(none).count() == 0
    assert secrets.find_secrets(none).count() == 0
    assert decontamination.find_contamination(none, items).count() == 0
    assert decontamination.remove_contaminated(documents(spark, ["x"]), items).count() == 1
