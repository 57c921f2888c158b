"""The text operators against plain readings of what they promise, on made-up texts."""

import collections
import os
import random
import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tidemark.llm import (
    bpe,
    decontamination,
    jobs,
    language,
    licenses,
    near_duplicates,
    passages,
    quality,
    sharding,
    suffixes,
    url_templates,
)
from tidemark.llm.components import connected_components

SCHEMA = "doc_id long, text string, lang string, source string, n_chars int, spans string, version string"
VOCABULARY = bpe.Vocabulary.read(os.path.join(os.environ["TOKENIZER_DIR"], jobs.VOCABULARY))


def invented(seed, size, letters="abcdefgh"):
    order = random.Random(seed)
    return ["".join(order.choices(letters, k=order.randint(2, 5))) for _ in range(size)]


def texts():
    """Copies, near copies, shared passages, repeats within a text, and odd ones."""
    base, other, shared = invented(1, 120), invented(2, 90), invented(3, 130)
    near = [*base[:60], "changed", *base[61:]]
    return [
        " ".join(base), " ".join(near), " ".join(base), " ".join([*other, *shared]),
        " ".join([*invented(4, 40), *shared, *invented(5, 20)]).replace(" ", "\n ", 9), " ".join(other[:30] * 5),
        None, "", " \t\n", "word", "é" * 700, "a" * 900, "x  y z <|endoftext|> it's 42!\r\n", " ".join(invented(6, 4000)),
        " ".join(base).upper(), "Ω ≈ ç √ \U0001f600 " * 60,
    ]


@pytest.fixture(scope="module")
def documents(spark):
    rows = [(i, t, "xx", None, 0, "own", "own") for i, t in enumerate(texts())]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def odd(spark):
    """Repeated rows, repeated and null ids, and columns with names that the operators use."""
    rows = [(i % 5 if i % 4 else None, t, None, "s", None, None, "v") for i, t in enumerate(texts() * 2)]
    return spark.createDataFrame(rows, SCHEMA)


def by_id(frame):
    return {r.doc_id: r for r in frame.collect()}


def split(text):
    return re.findall("[^\x20\x09-\x0d]+", text or "")


def test_near_duplicates_match_all_pairs(documents):
    how = near_duplicates.Similarity(shingle=2)
    got = by_id(near_duplicates.group_near_duplicates(documents, how))
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    sets = []
    for text in texts():
        w = split((text or "").translate(lower))
        sets.append(set(zip(w, w[1:], strict=False)) or ({tuple(w)} if w else set()))
    group = list(range(len(sets)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and 100 * len(a & b) >= 80 * len(a | b):
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    assert [got[i].n_shingles for i in range(len(sets))] == [len(s) for s in sets]
    assert [got[i].component_id for i in range(len(sets))] == group
    assert [got[i].kept for i in range(len(sets))] == [i == g for i, g in enumerate(group)]


@pytest.mark.parametrize(("shingle", "size", "edits"), [(5, 200, 4), (2, 100, 5)])
def test_copies_with_edits_of_their_own_join_their_original(spark, shingle, size, edits):
    """Each copy is like the original only; the texts are made up."""
    original, order = invented(40, size, "abcdefghijklmnop"), random.Random(41)
    made = [original]
    for i in range(2000):
        copy = list(original)
        for p in order.sample(range(size), edits):
            copy[p] = f"edit{i}x{p}"
        made.append(copy)
    sets = [{tuple(w[p : p + shingle]) for p in range(size - shingle + 1)} for w in made]
    counts = collections.Counter(x for found in sets for x in found)
    shared = np.array([[x in found for x, n in counts.items() if n > 1] for found in sets], dtype=np.float32)
    common, sizes = shared @ shared.T, np.array([len(found) for found in sets])
    alike = 100 * common >= 80 * (sizes[:, None] + sizes - common)
    # All pairs: the original is like every copy, so that all are one group.
    assert alike[0].all() and alike[1:, 1:].sum() < 2 * len(made)
    docs = spark.createDataFrame([(i, " ".join(w)) for i, w in enumerate(made)], "doc_id long, text string")
    got = by_id(near_duplicates.group_near_duplicates(docs, near_duplicates.Similarity(shingle=shingle)))
    assert {got[i].component_id for i in range(len(made))} == {0}


def test_components_of_chains_and_stars(spark):
    chain = [(i, i + 1) for i in range(200)]
    star = [(1000, 1001 + i) for i in range(300)]
    links = spark.createDataFrame([*chain, *star, (5, 5), (7, None)], "a long, b long")
    groups = collections.defaultdict(set)
    for r in connected_components(links).collect():
        groups[r.component].add(r.node)
    assert sorted(map(len, groups.values())) == [201, 301]
    assert connected_components(links.limit(0)).count() == 0


def test_repeated_bytes_match_a_count_of_all_strings(documents):
    length, raw = 400, [(t or "").encode() for t in texts()]
    counts = collections.Counter(t[p : p + length] for t in raw for p in range(len(t) - length + 1))
    got = by_id(suffixes.remove_repeated_passages(documents, length))
    for i, text in enumerate(raw):
        lost = set()
        for p in range(len(text) - length + 1):
            if counts[text[p : p + length]] > 1:
                lost |= set(range(p, p + length))
        assert bytes(got[i].kept) == bytes(b for p, b in enumerate(text) if p not in lost)
        assert got[i].n_bytes == len(text)
        assert sum(s.end - s.begin for s in got[i].removed) == len(lost)


def test_suffixes_are_compared_to_the_full_length():
    order = np.random.default_rng(5)
    data = order.integers(0, 2, 6000, dtype=np.uint8)
    data[3000:3300] = data[100:400]
    for length in (16, 21, 40):
        starts = np.arange(len(data) - length)
        strings = [data[s : s + length].tobytes() for s in starts]
        counts = collections.Counter(strings)
        first = {s: i for i, s in reversed(list(enumerate(strings)))}
        expected = [
            suffixes.ALONE if counts[s] == 1 else suffixes.FIRST if first[s] == i else suffixes.LATER
            for i, s in enumerate(strings)
        ]
        assert suffixes.equal_suffixes(data, starts, length).tolist() == expected


def test_repeated_words_match_a_look_at_all_windows(documents):
    got, first = by_id(passages.remove_repeated_words(documents)), {}
    for i, text in enumerate(texts()):
        w, lost = split(text), set()
        for p in range(len(w) - 12):
            if first.setdefault(tuple(w[p : p + 13]), i) < i:
                lost |= set(range(p, p + 13))
        assert got[i].kept == " ".join(x for p, x in enumerate(w) if p not in lost)
        assert (got[i].n_words, got[i].n_removed) == (len(w), len(lost))


def test_quality_measures_match_a_plain_count(documents):
    got = by_id(quality.measure_documents(documents))
    for i, text in enumerate(texts()):
        w = split(text)
        counts = collections.Counter(tuple(w[p : p + 8]) for p in range(len(w) - 7))
        repeated = {q for p in range(len(w) - 7) if counts[tuple(w[p : p + 8])] > 1 for q in range(p, p + 8)}
        lines = [x for x in (text or "").split("\n") if split(x)]
        r = got[i]
        assert (r.n_words, r.word_chars, r.n_repeat_words) == (len(w), sum(map(len, w)), len(repeated))
        assert (r.n_symbols, r.n_dup_lines) == (sum(c in "#*$%&|<>" for c in text or ""), len(lines) - len(set(lines)))
        assert r.base_failed == (len(w) < 20 or 100 * len(repeated) > 30 * len(w))


def test_failing_lines_go_and_documents_of_them(spark):
    prose = " ".join(invented(8, 40)) + "."
    menu = "home | news | about | contact"
    rows = [(1, f"{menu}\n{prose}\nAll rights reserved."), (2, "\n".join([menu + str(i) for i in range(9)])), (3, prose)]
    kept = {r.doc_id: r.text for r in quality.clean_documents(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert kept == {1: prose, 3: prose}


def test_tokens_equal_the_library_and_decode_back(documents):
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], jobs.VOCABULARY))
    encoded = bpe.encode_documents(documents, VOCABULARY)
    got = by_id(bpe.decode_documents(encoded, VOCABULARY))
    for i, text in enumerate(texts()):
        ids = library.encode(text or "", add_special_tokens=False).ids
        assert np.frombuffer(bytes(got[i].token_ids), "<u4").tolist() == ids
        assert got[i].decoded == (text or "")


def test_a_batch_of_long_texts_is_encoded_in_slices():
    texts = ["word " * 100_000, None, "end"] * 8
    batch = pa.record_batch({"doc_id": list(range(24)), "text": texts})
    encoder = bpe.Encoder(VOCABULARY)
    parts = list(bpe.encode_batches(encoder, [batch]))
    assert max(pc.sum(pc.binary_length(p["token_ids"])).as_py() for p in parts) < bpe.SLICE
    whole = pa.Table.from_batches(parts).to_pydict()
    assert whole == {"doc_id": batch["doc_id"].to_pylist(), "token_ids": encoder.encode_all([t or "" for t in texts])}


def test_fragments_join_to_the_whole(documents):
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], jobs.VOCABULARY))
    order, encoder = random.Random(9), bpe.Encoder(VOCABULARY)
    letters = ["a", "b", " ", "  ", "\n", "'s", "'", "é", "漢", "7", ".", "\x1c", " ", "<|endoftext|>", "thing"]
    made = ["".join(order.choices(letters, k=order.randint(0, 30))) for _ in range(2000)]
    ids = [np.frombuffer(x, "<u4").tolist() for x in encoder.encode_all(made)]
    assert ids == [e.ids for e in library.encode_batch(made, add_special_tokens=False)]


def test_edited_benchmark_passages_are_found_and_clean_texts_are_not(spark):
    item = invented(20, 30)
    edited = [w for i, w in enumerate(item) if i != 12]
    edited[5:5], edited[20] = ["added"], "swapped"
    rows = [
        (1, " ".join([*invented(21, 50), *item, *invented(22, 50)])), (2, ", ".join(edited).upper()),
        (3, " ".join(invented(23, 3000))), (4, None), (5, ""), (6, " ".join(reversed(item))),
    ]
    benchmark = spark.createDataFrame([(7, " ".join(item)), (8, None), (9, "too short")], "item_id long, text string")
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = decontamination.find_contamination(docs, benchmark).collect()
    assert sorted((r.doc_id, r.item_id) for r in found) == [(1, 7), (2, 7)]
    assert {r.doc_id for r in decontamination.drop_contaminated(docs, benchmark).collect()} == {3, 4, 5, 6}
    assert decontamination.drop_contaminated(docs, benchmark.limit(0)).count() == len(rows)


def test_shards_are_even_gapless_and_keep_copies_together(spark):
    order = random.Random(3)
    rows = [(i, "t" * order.randint(0, 400) + str(i), "a", f"s{i % 7}") for i in range(3000)]
    rows += [(3000 + i, "copy" * 20, "b", f"s{i % 7}") for i in range(20)] + [(None, None, None, None)] * 2
    placed = sharding.shard_documents(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string"), 7).collect()
    assert len(placed) == len(rows)
    sizes, slots = collections.Counter(), collections.defaultdict(list)
    for r in placed:
        sizes[r.shard] += r.size
        slots[r.shard].append(r.slot)
    assert len(sizes) == 7 and max(sizes.values()) < 1.05 * min(sizes.values())
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert len({r.shard for r in placed if r.doc_id and r.doc_id >= 3000}) == 1


def test_urls_follow_the_longest_rule_then_their_template(spark):
    rules = (*jobs.URL_RULES, url_templates.Rule("block", "shop.example", "/promo/"), url_templates.Rule("allow", "shop.example", "/promo/info"))
    urls = {
        1: ("http://A.Net/x", "net/", "block"), 2: ("https://w.example.net/en/1?q", "example.net/en/", "allow"),
        3: ("http://net.example.com/en/1", None, "allow"), 4: (None, None, "allow"), 5: ("no scheme", None, "allow"),
        6: ("https://shop.example/promo/info", "shop.example/promo/info", "allow"), 7: ("http://b.net?x=/", None, "allow"),
    }
    got = {r.page_id: r for r in url_templates.filter_urls(
        spark.createDataFrame([(i, u[0]) for i, u in urls.items()], "page_id long, url string"), rules).collect()}
    assert {i: (r.rule, r.verdict) for i, r in got.items()} == {i: u[1:] for i, u in urls.items()}
    assert (got[2].host, got[2].path) == ("w.example.net", "/en/1")


def test_templates_with_unwanted_labels_are_rejected(spark):
    rows = [("h", "/spam/<number>", 1)] * 30 + [("h", "/spam/<number>", None)] * 5 + [("h", "/news/<number>", 0)] * 30 + [("h", "/new", None)]
    verdicts = url_templates.template_verdicts(spark.createDataFrame(rows, "host string, template string, label long")).collect()
    assert {r.template: r.verdict for r in verdicts} == {"/spam/<number>": "block", "/news/<number>": "allow", "/new": "allow"}


def test_licences_are_told_apart_by_their_telling_words(spark):
    rows = [
        (1, "Hello.\nThis code is released under the MIT License."), (2, "Licensed under CC BY-NC 4.0"),
        (3, "licensed under the GNU General Public License, version 2."), (4, "A license to dream."), (5, None),
        (6, "Licensed under the GNU Lesser General Public License, version 3"),
    ]
    found = licenses.scan_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {(r.doc_id, r.line, r.license) for r in found} == {(1, 2, "MIT"), (2, 1, "CC-BY-NC-4.0"), (3, 1, "GPL-2.0"), (6, 1, "LGPL-3.0")}


def test_languages_are_recognised_on_held_out_texts(spark):
    """Invented languages: related ones share most of their letters."""
    letters = {"de": "abcdeeennnrst", "en": "abcdeeeoohhtt", "fr": "iiuuqqlmvoéé", "es": "iiuuqqlmvañña"}
    rows = [(i, " ".join(invented(i, 40, letters[lang])), lang) for i, lang in enumerate(list(letters) * 60)]
    docs = spark.createDataFrame([*rows, (900, "12 !?", "de"), (901, None, "fr")], "doc_id long, text string, lang string")
    held_out = language.held_out(F.col("doc_id"))
    identifier = language.fit_identifier(docs.where(~held_out))
    got = by_id(language.identify_languages(docs, identifier))
    tested = [r.doc_id for r in docs.where(held_out & (F.col("doc_id") < 900)).collect()]
    assert sum(got[i].lang_pred == rows[i][2] for i in tested) >= 0.95 * len(tested) > 50
    assert got[900].lang_pred == got[901].lang_pred == "und"
    assert all(0 <= r.score <= 1 for r in got.values())
    assert language.fit_identifier(docs.limit(0)) is None


OPERATORS = {
    "near duplicates": near_duplicates.group_near_duplicates,
    "repeated bytes": suffixes.remove_repeated_passages,
    "repeated words": passages.remove_repeated_words,
    "quality": quality.measure_documents,
    "shards": sharding.shard_documents,
    "tokens": lambda d: bpe.encode_documents(d, VOCABULARY),
}


@pytest.mark.parametrize("name", OPERATORS)
def test_odd_and_empty_tables_keep_their_rows(odd, name):
    assert OPERATORS[name](odd).count() == odd.count()
    assert OPERATORS[name](odd.limit(0)).count() == 0
