"""The document operators against brute force on small tables, odd rows included."""

from __future__ import annotations

import re
import zlib
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from starloom.llm import (
    embedding_duplicates, mixing, near_duplicates, packing, personal_data, quality_rules, repeated_passages, tokens)

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, quality string"
GAP = r"[^\x20\x09-\x0D]+"


def words(text):
    return re.findall(GAP, text or "")


def made_up_documents():
    """Random words, near copies, exact copies, shared passages and odd rows, all made up for the tests."""
    rng = np.random.default_rng(5)
    pool = ["".join(rng.choice(list("abcdefghiéß"), rng.integers(2, 7))) for _ in range(400)]
    text = lambda n: " ".join(rng.choice(pool, n)) + "."
    passage = text(60)
    texts = [text(int(n)) for n in rng.integers(1, 300, 60)]
    for base in (3, 7, 11):
        texts.append(texts[base])
        for cut in range(4):
            changed = texts[base].split(" ")
            changed[len(changed) * (cut + 1) // 6] = "changed"
            texts.append(" ".join(changed))
    texts += [f"{text(30)}\n{passage} {text(25)}" for _ in range(8)]
    texts += [None, "", " \n\t ", "one", "one", "a b c", "again and again " * 40, text(6000), "x" * 50_000, " lead  and trail "]
    rows = [(i, t, "en", f"s{i % 3}" if i % 7 else None, len(t or ""), "clash") for i, t in enumerate(texts)]
    return rows + [rows[5], (None, text(30), None, None, None, None)]


@pytest.fixture(scope="module")
def rows():
    return made_up_documents()


@pytest.fixture(scope="module")
def documents(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def bag(text, size=5):
    w = words(text)
    return Counter(tuple(w[i:i + size]) for i in range(len(w) - size + 1)) or Counter([tuple(w)] if w else [])


def expected_groups(texts, linked):
    group = {i: i for i in texts}
    for a, b in combinations(sorted(texts), 2):
        if group[a] != group[b] and linked(texts[a], texts[b]):
            low, high = sorted((group[a], group[b]))
            group = {i: low if g == high else g for i, g in group.items()}
    return group


@pytest.mark.parametrize("cell_rows", [2000, 2])
def test_near_duplicates_match_brute_force(documents, rows, cell_rows):
    bags = {r[0]: bag(r[1]) for r in rows if r[0] is not None}
    similar = lambda a, b: bool(a and b) and sum((a & b).values()) >= 0.8 * sum((a | b).values())
    found = near_duplicates.near_duplicates(documents, cell_rows=cell_rows).collect()
    assert len(found) == len(rows)
    assert {r.doc_id: r.group_id for r in found if r.doc_id is not None} == expected_groups(bags, similar)
    assert all(r.kept == (r.doc_id == r.group_id or r.doc_id is None) for r in found)


def test_repeated_passages_match_brute_force(documents, rows):
    seen, expected = {}, {}
    for doc, text in sorted({(r[0], r[1]) for r in rows if r[0] is not None}, key=lambda r: r[0]):
        own = words(text)
        gone = set()
        for at in range(len(own) - 19):
            if seen.setdefault(tuple(own[at:at + 20]), (doc, at)) != (doc, at):
                gone |= set(range(at, at + 20))
        expected[doc] = (len(own), len(gone), " ".join(w for i, w in enumerate(own) if i not in gone))
    found = repeated_passages.remove_repeated_passages(documents).collect()
    assert len(found) == len(rows)
    assert {r[0]: tuple(r[1:]) for r in found if r[0] is not None} == expected
    assert sum(e[1] for e in expected.values()) > 500


def test_quality_measures_match_brute_force(documents, rows):
    found = quality_rules.apply_line_rules(documents).select("doc_id", "quality.*").collect()
    texts = {r[0]: r[1] or "" for r in rows}
    for r in found:
        own, text = words(texts[r.doc_id]), texts[r.doc_id]
        runs = Counter(tuple(own[i:i + 5]) for i in range(len(own) - 4))
        repeated = {i + k for i in range(len(own) - 4) if runs[tuple(own[i:i + 5])] > 1 for k in range(5)}
        lines = [x for x in text.split("\n") if words(x)]
        assert (r.n_words, r.word_chars, r.n_symbols) == (len(own), len("".join(own)), len(re.findall(r"[#*$%&|<>]", text)))
        assert (r.n_dup_lines, r.n_repeat_words) == (len(lines) - len(set(lines)), len(repeated))
        assert r.base_failed == (len(own) < 10 or 100 * len(repeated) > 20 * len(own))
        assert not (r.kept and r.base_failed)


def test_menus_line_by_line_and_notices_in_four_languages_are_removed(spark):
    prose = "This is a line of ordinary prose that says something, and it goes on until there is enough of it to keep the text."
    more = "Behind the gap the same author adds another thought, which is long enough to count as a paragraph of its own."
    verse = "Home again\nAnd glad of it.\nAbout time"
    furniture = ["Home\nAbout us\nContact", "Home\nNews\nOur team\n\nJobs\nContact", "Tous droits réservés 2023", "LIRE LA SUITE",
                 "Alle Rechte vorbehalten", "Unsere DATENSCHUTZERKLÄRUNG", "Política de privacidad", "SÍGUENOS EN la red"]
    rows = [(i, f"{prose}\n{part}\n{more}") for i, part in enumerate([verse, *furniture])]
    kept = quality_rules.good_documents(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: r.text for r in kept} == {0: rows[0][1]} | {
        i: f"{prose}\n{more}" for i in range(1, len(rows))}


def test_lines_that_are_not_prose_are_removed(spark):
    first, second = "This is a line of ordinary prose that says something.", "Another one follows it and says the rest in full."
    text = "\n".join(["Home | News | Sport | About", first, "We use cookies", second, "@@ $$$ ### %%%"])
    menu = "\n".join(["Home | News | Sport | About us and others", "A | B | C | D | E | F | G | H | I | J"])
    kept = quality_rules.good_documents(spark.createDataFrame([(1, text), (2, menu)], "doc_id long, text string")).collect()
    assert [(r.doc_id, r.text) for r in kept] == [(1, f"{first}\n{second}")]


def test_mixing_levels_targets_and_keeps_to_them(documents, rows):
    found = mixing.mixing_plan(documents.where("doc_id is not null").dropDuplicates(["doc_id"])).collect()
    sizes = {r[0]: len(words(r[1])) for r in rows if r[0] is not None}
    source = {r[0]: r[3] for r in rows}
    totals = Counter()
    for doc, size in sizes.items():
        totals[source[doc]] += size
    weights = dict(zip(sorted(totals, key=lambda s: (s is None, s or "")), (5, 2, 1, 5)))
    targets, open_, left = {}, set(totals), sum(totals.values())
    while True:
        share = left / sum(weights[s] for s in open_)
        full = {s for s in open_ if share * weights[s] >= 3 * totals[s]}
        if not full:
            break
        targets |= {s: 3 * totals[s] for s in full}
        left -= sum(3 * totals[s] for s in full)
        open_ -= full
    targets |= {s: share * weights[s] for s in open_}
    for r in found:
        assert (r["size"], r.source_size) == (sizes[r.doc_id], totals[source[r.doc_id]])
        assert r.target == pytest.approx(targets[source[r.doc_id]])
        assert r.copies <= 3
    mixed = mixing.mix_documents(documents)
    assert mixed.columns == documents.columns
    assert mixed.where("doc_id is not null").groupBy("doc_id").count().where("count > 6").isEmpty()


@pytest.fixture(scope="module")
def tokenizer():
    return packing.default_tokenizer()


def test_token_ids_equal_the_tokenizers_own(tokenizer):
    library = pytest.importorskip("tokenizers")
    rng = np.random.default_rng(1)
    parts = [*"ab .,9é²\n\t\x1f  世", "  ", "'s", "<|endoftext|>"]
    texts = ["".join(rng.choice(parts, rng.integers(0, 12))) for _ in range(3000)] + [None, ""]
    ends, ids = tokens.token_ids(pa.array(texts), tokenizer)
    own = library.Tokenizer.from_file(tokenizer)
    for row, text in enumerate(texts):
        assert ids[ends[row]:ends[row + 1]].tolist() == own.encode(text or "", add_special_tokens=False).ids


def test_packing_is_an_exact_cover(documents, rows, tokenizer):
    ends, ids = tokens.token_ids(pa.array([r[1] for r in rows]), tokenizer)
    expected = {r[0]: [*ids[ends[i]:ends[i + 1]].tolist(), 1] for i, r in enumerate(rows)}
    found = packing.pack_documents(documents).collect()
    filled = Counter()
    for r in sorted(found, key=lambda r: (r.sequence_id, r.offset)):
        part = expected[r.doc_id][r.start:r.start + r.length]
        assert (len(part), r.doc_tokens) == (r.length, len(expected[r.doc_id]))
        assert zlib.crc32(np.array(part, "<u4").tobytes()) == r.ids_crc32
        assert r.offset == filled[r.sequence_id]
        filled[r.sequence_id] += r.length
    assert max(filled.values()) <= 2048
    assert sum(filled.values()) == sum(len(expected[r[0]]) for r in rows)


def test_plan_holds_the_demand_with_little_waste():
    rng = np.random.default_rng(2)
    sizes, demand = np.unique(rng.integers(20, 400, 5000), return_counts=True)
    plan = packing.plan_patterns(sizes, demand, 512)
    assert (sum(p * n for p, n in plan) == demand).all()
    assert all(p @ sizes <= 512 for p, _ in plan)
    assert sum(n for _, n in plan) <= 1.01 * (sizes @ demand) / 512 + 1


# Addresses and numbers below are made up for the tests.
@pytest.mark.parametrize("text, expected", [
    ("write to jo.e+x@mail.example.com.", {"email": ["jo.e+x@mail.example.com"]}),
    ("jane (at) example [dot] org", {"email": ["jane (at) example [dot] org"]}),
    ("ｊane＠example.com", {"email": ["ｊane＠example.com"]}),
    ("ring +1 five five five oh one two three four five six", {"phone": ["+1 five five five oh one two three four five six"]}),
    ("from 10.0.0.256 or 10.0.0.25", {"ip": ["10.0.0.25"]}),
    ("4111 1111 1111 1111, not 4111 1111 1111 1112", {"card": ["4111 1111 1111 1111"]}),
    ("we met at one. the dot is small", {}),
    ("a" * 200_000 + "1" * 200_000, {}),
])
def test_personal_data_is_found_at_its_source_place(text, expected):
    plain = personal_data.plain_spans(text)
    more = personal_data.disguised_spans(text, plain)
    found = {k: [text[a:b] for a, b in plain[k] + more[k]] for k in personal_data.KINDS}
    assert {k: v for k, v in found.items() if v} == expected


# Made-up texts, each with the identifiers in it and what is left when these are masked.
DISGUISED = [
    ("write to jane at example.com", ["jane at example.com"], "write to [EMAIL]"),
    ("write to jane at example dot com", ["jane at example dot com"], "write to [EMAIL]"),
    ("jane (at) example.com", ["jane (at) example.com"], "[EMAIL]"),
    ("jane [\u2003at\u2003] example.com", ["jane [\u2003at\u2003] example.com"], "[EMAIL]"),
    ("ｊane＠example.com", ["ｊane＠example.com"], "[EMAIL]"),
    ("ring +five 5 five 0 one 2 three 4 now", ["+five 5 five 0 one 2 three 4"], "ring [PHONE] now"),
    ("ring +fıve fıve five oh one two ſix four", ["+fıve fıve five oh one two ſix four"], "ring [PHONE]"),
    # Other scripts' letters and digits, and signs between lines and spaces.
    ("MARY@\u0395XAMPLE.COM", ["MARY@\u0395XAMPLE.COM"], "[EMAIL]"),
    ("jane@\U0001d41example.com", ["jane@\U0001d41example.com"], "[EMAIL]"),
    ("ring +\u0664\u0669 30 1234567", ["+\u0664\u0669 30 1234567"], "ring [PHONE]"),
    ("jane_at_example_dot_com", ["jane_at_example_dot_com"], "[EMAIL]"),
    ("jane -at- example -dot- com", ["jane -at- example -dot- com"], "[EMAIL]"),
    ("jane @ example . com", ["jane @ example . com"], "[EMAIL]"),
    # Ordinary prose.
    ("worked at booking.com", [], "worked at booking.com"),
    ("me at node.js", [], "me at node.js"),
    ("look at one.two three", [], "look at one.two three"),
    ("it at home dot the end", [], "it at home dot the end"),
    ("opens at 9.30, see us at www.example.com", [], "opens at 9.30, see us at www.example.com"),
]


def test_plain_spans_equal_the_stated_patterns():
    """Random made-up texts of signs and digits, searched by simple patterns and checked by hand-written rules."""
    rng = np.random.default_rng(17)
    digits = lambda t: re.sub("[^0-9]", "", t)

    def luhn(number):
        doubled = [int(d) * (2 if i % 2 else 1) for i, d in enumerate(reversed(number))]
        return sum(d - 9 if d > 9 else d for d in doubled) % 10 == 0

    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda t: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda t: all(int(p) <= 255 for p in t.split("."))),
        "card": (r"[0-9]([\x20-]?[0-9])+", lambda t: 16 <= len(digits(t)) <= 19 and luhn(digits(t))),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda t: 8 <= len(digits(t)) <= 15),
    }
    for signs in ("ab1.@-_ ", "0123456789 -", "12.5 ", "+123 ().-", "a@.+12 -٣é\n"):
        for _ in range(1500):
            text = "".join(rng.choice(list(signs), rng.integers(1, 60)))
            expected = {kind: [m.span() for m in re.finditer(pattern, text) if passes(m.group())]
                        for kind, (pattern, passes) in rules.items()}
            assert personal_data.plain_spans(text) == expected, text


def test_disguised_identifiers_are_reported_and_masked(spark):
    table = spark.createDataFrame([(i, text) for i, (text, _, _) in enumerate(DISGUISED)], "doc_id long, text string")
    found = {r.doc_id: r for r in personal_data.find_personal_data(table).collect()}
    masked = {r.doc_id: r.text for r in personal_data.mask_personal_data(table).collect()}
    for i, (text, identifiers, left) in enumerate(DISGUISED):
        spans = [span.split(":") for span in found[i].spans.split(",") if span]
        assert [text[int(a):int(b)] for _, a, b in spans] == identifiers
        assert masked[i] == left


@pytest.mark.parametrize("text, kind, left", [
    # Made-up identifiers with one look-alike or hidden character, so that the plain search finds a part of them.
    ("to first.l\u0430st@example.com now", "email", "to [EMAIL] now"),
    ("to jane@example.c\u043em now", "email", "to [EMAIL] now"),
    ("to jane@mail.ex\u0430mple.com now", "email", "to [EMAIL] now"),
    ("ring +49 30 123456\u2011789 now", "phone", "ring [PHONE] now"),
])
def test_a_partly_disguised_identifier_is_masked_whole(spark, text, kind, left):
    table = spark.createDataFrame([(1, text)], "doc_id long, text string")
    found = personal_data.find_personal_data(table).first()
    whole = f"{kind}:{left.index('[')}:{len(text) - len(' now')}"
    assert whole in found.spans.split(",") and found[f"n_{kind}"] == 1
    assert set(found.plain.split(",")) <= set(found.spans.split(","))
    assert personal_data.mask_personal_data(table).first().text == left


def test_masking_keeps_rows_and_columns(documents, rows):
    masked = personal_data.mask_personal_data(documents)
    assert masked.schema == documents.schema
    assert masked.count() == len(rows)


@pytest.mark.parametrize("cell_rows", [1000, 3])
def test_embedding_links_match_brute_force(spark, cell_rows):
    rng = np.random.default_rng(3)
    base = rng.normal(size=(30, 16))
    near = [b + rng.normal(size=16) * 0.08 * k for b in base[:8] for k in range(6)]
    vectors = [list(map(float, v)) for v in [*base, *near, base[0], base[0]]]
    odd = [None, [], [0.0] * 16, [float("nan")] * 16, [1.0] * 15 + [None], [1.0] * 15 + [float("inf")], vectors[0][:8]]
    table = spark.createDataFrame(list(enumerate(vectors + odd)), "vec_id long, embedding array<double>")
    unit = np.array(vectors) / np.linalg.norm(vectors, axis=1, keepdims=True)
    linked = unit @ unit.T >= 0.95
    group = expected_groups({i: i for i in range(len(vectors))}, lambda a, b: linked[a, b])
    found = {r.vec_id: r for r in embedding_duplicates.embedding_duplicates(table, cell_rows=cell_rows).collect()}
    for i in range(len(vectors)):
        assert (found[i].n_links, found[i].component_id) == (linked[i].sum() - 1, group[i])
    for i in range(len(vectors), len(vectors + odd)):
        assert (found[i].n_links, found[i].component_id, found[i].kept) == (0, i, True)


@pytest.mark.parametrize("job", [
    near_duplicates.near_duplicates, repeated_passages.remove_repeated_passages, quality_rules.good_documents,
    mixing.mix_documents, packing.pack_documents, personal_data.find_personal_data])
def test_an_empty_table_gives_an_empty_result(documents, job):
    assert job(documents.where(F.lit(False))).count() == 0
