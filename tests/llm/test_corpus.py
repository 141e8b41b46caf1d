"""Corpus operators against brute force on small rows that the tests make up."""

from __future__ import annotations

import base64
import hashlib
import json
import os
import random
import re

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece

import corpus_pipeline
from hirescope.llm import decontamination, exact_dedup, line_dedup, near_dedup, passage_dedup, secret_scan, toxicity
from hirescope.llm.catalog import tokenizer_file
from hirescope.llm.columns import slices
from hirescope.llm.components import connected_components
from hirescope.llm.language_id import fit_trigrams, identify_languages
from hirescope.llm.piece_codec import PieceCodec, piece_digests
from hirescope.llm.token_counts import PieceCounter, TokenTree, count_after_edits

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, band string, row long"


def invented(seed: int, words: int, vocabulary: int = 4000) -> str:
    pick = random.Random(seed)
    return " ".join(f"w{pick.randrange(vocabulary)}" for _ in range(words))


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    """Copies, near copies, odd and long texts, all made up."""
    base = invented(1, 120)
    near = [base.replace(w, f"x{k}", 1) for k, w in enumerate(base.split()[10:100:18])]
    odd = [None, "", "  \n\t ", "one", "One", "one two", "É é", "a" * 20_000, "a\x00b ſ K"]
    lines = ["first line\nsecond line\nthird", "x\nfirst line\n\nsecond line\ny", "first line"]
    return [base, base.upper(), *near, *odd, *lines, invented(2, 20_000), invented(3, 50), invented(3, 49), base]


@pytest.fixture(scope="module")
def docs(spark, texts):
    # The last columns have names that operators use for their own.
    return spark.createDataFrame([(k, t, "en", None, None, "b", 1) for k, t in enumerate(texts)], SCHEMA).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def lower(text):
    return (text or "").encode().lower().decode()


def test_exact_duplicates(docs, texts, empty):
    groups: dict[str, list[int]] = {}
    for k, t in enumerate(texts):
        groups.setdefault(lower(t), []).append(k)
    found = {r.doc_id: r for r in exact_dedup.exact_duplicates(docs).collect()}
    for text, ids in groups.items():
        for k in ids:
            digest = hashlib.sha256(text.encode()).hexdigest()
            assert tuple(found[k]) == (k, max(ids), len(ids), k == max(ids), digest)
    assert exact_dedup.exact_duplicates(empty).count() == 0


def test_exact_duplicates_when_an_id_repeats(spark):
    rows = [(5, "A"), (5, "B"), (6, "A"), (6, "b"), (5, "C"), (5, None), (None, "C")]
    docs, three = (spark.createDataFrame(r, "doc_id long, text string") for r in (rows, rows[:3]))
    found = [(r.doc_id, r.keep_id, r.group_size, r.kept) for r in exact_dedup.exact_duplicates(three).collect()]
    assert sorted(found) == [(5, 5, 1, True), (5, 6, 2, False), (6, 6, 2, True)]
    assert sorted(map(tuple, exact_dedup.drop_exact_duplicates(three).collect())) == [(5, "B"), (6, "A")]
    assert set(map(tuple, exact_dedup.drop_exact_duplicates(docs).collect())) == {*rows[2:]}


def without_passages(texts: dict[int, bytes], length: int) -> dict[int, tuple]:
    """Brute force over every window."""
    seen, result = set(), {}
    for k, text in sorted(texts.items()):
        gone = np.zeros(len(text) + 1, np.int8)
        for at in range(len(text) - length + 1):
            window = text[at : at + length]
            if window in seen:
                gone[at : at + length] = 1
            seen.add(window)
        kept = bytes(b for b, g in zip(text, gone) if not g)
        spans = int(np.count_nonzero(np.diff(gone, prepend=0) == 1))
        result[k] = (k, len(text), int(gone.sum()), spans, hashlib.sha256(kept).hexdigest(), kept)
    return result


@pytest.mark.parametrize("many", [1000, 1])
def test_repeated_passages(spark, docs, texts, empty, monkeypatch, many):
    monkeypatch.setattr(passage_dedup, "MANY_SEGMENTS", many)
    # A made-up passage that many texts share, each time between other words.
    passage = invented(7, 30)
    shared = [f"{invented(50 + k, 9)} {passage[k % 3:]} {invented(90 + k, 9)}" for k in range(40)]
    shared += ["abcab" * 60, "cab" * 50 + passage[:99], passage[5:104], passage[5:105]]
    both = docs.unionByName(spark.createDataFrame([(100 + k, t) for k, t in enumerate(shared)], "doc_id long, text string"), True)
    known = {k: (t or "").encode() for k, t in [*enumerate(texts), *enumerate(shared, 100)]}
    expected = without_passages(known, passage_dedup.LENGTH)
    found = passage_dedup.drop_repeated_passages(both).collect()
    assert {r.doc_id: (*r[:5], bytes(r.kept)) for r in found} == expected
    assert passage_dedup.drop_repeated_passages(empty).count() == 0


def test_passages_of_rows_without_id_stay(spark):
    rows = spark.createDataFrame([(None, "a" * 300), (1, "a" * 300), (None, None)], "doc_id long, text string")
    found = passage_dedup.drop_repeated_passages(rows).collect()
    assert sorted((r.doc_id or 0, r.n_bytes, r.n_removed) for r in found) == [(0, 0, 0), (0, 300, 0), (1, 300, 299)]


def test_common_prefixes():
    pick = random.Random(3)
    for size in (1, 2, 7, 300):
        data = bytes(pick.choice(b"ab") for _ in range(size)) * 2
        order, common = passage_dedup.common_prefixes(np.frombuffer(data, np.uint8))
        turned = [(data[k:] + data * 200)[:128] for k in order]
        assert turned == sorted(turned)
        shared = [len(os.path.commonprefix([a[:100], b[:100]])) for a, b in zip(turned, turned[1:])]
        assert common[1:].tolist() == shared


def shingles(text, n):
    words = re.findall("[^\x20\x09-\x0d]+", lower(text))
    return {tuple(words[k : k + n]) for k in range(max(1, len(words) - n + 1))} if words else set()


def test_near_duplicates(docs, texts, empty):
    sets = [shingles(t, 4) for t in texts]
    component = list(range(len(sets)))
    for _ in sets:
        for a, x in enumerate(sets):
            for b, y in enumerate(sets):
                if x and y and 100 * len(x & y) >= 80 * len(x | y):
                    component[a] = component[b] = min(component[a], component[b])
    found = sorted(near_dedup.near_duplicates(docs, 4).collect())
    assert [tuple(r) for r in found] == [(k, len(s), component[k], component[k] == k) for k, s in enumerate(sets)]
    assert near_dedup.near_duplicates(empty).count() == 0


def test_near_duplicates_when_an_id_repeats(spark):
    # Two made-up texts share id 5; each has a near copy under another id.
    one, two, alone = invented(31, 90), invented(32, 90), invented(33, 90)
    rows = [(5, one), (5, two), (5, alone), (3, f"{one} end"), (7, f"{two} end")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = near_dedup.near_duplicates(docs, 4).collect()
    assert sorted((r.doc_id, r.component_id) for r in found) == [(3, 3), (5, 3), (5, 5), (5, 5), (7, 5)]
    assert set(map(tuple, near_dedup.drop_near_duplicates(docs, 4).collect())) == {*rows[1:4]}


def test_many_edits_of_one_text(spark, monkeypatch):
    """Texts made up from one base, about as similar as the threshold."""
    monkeypatch.setattr(near_dedup, "PART_TEXTS", 7)
    base, pick = invented(11, 150).split(), random.Random(5)
    texts = []
    for k in range(80):
        words = list(base)
        for at in pick.sample(range(150), k % 9):
            words[at] = f"y{k}x{at}"
        texts.append(" ".join(words))
    sets = [shingles(t, 4) for t in texts]
    links = [(a, b) for b in range(80) for a in range(b) if 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    component = list(range(80))
    for _ in texts:
        for a, b in links:
            component[a] = component[b] = min(component[a], component[b])
    assert 1 < len(set(component)) < 60
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = near_dedup.near_duplicates(docs, 4).collect()
    assert {r.doc_id: r.component_id for r in found} == dict(enumerate(component))


def test_parity_bits_never_outnumber_differences():
    pick = np.random.default_rng(4)
    pool = pick.integers(0, 1 << 63, 900, np.uint64)
    sets = [np.unique(pick.choice(pool, size)) for size in (0, 1, 50, 60, 800, 850)]
    bits = near_dedup.parities(sets)
    for x, s in zip(bits, sets):
        for y, t in zip(bits, sets):
            assert sum(int(v).bit_count() for v in (x ^ y).view(np.uint64)) <= len(np.setxor1d(s, t))


def test_components_of_a_long_path(spark):
    links = spark.createDataFrame([(k, k + 1) for k in range(10, 60)] + [(5, 4)], "a long, b long")
    spark.sparkContext.setCheckpointDir(spark.conf.get("spark.checkpoint.dir"))
    assert {tuple(r) for r in connected_components(links).collect()} == {(k, 10) for k in range(10, 61)} | {(4, 4), (5, 4)}


def test_contamination(spark, docs, texts, empty):
    items = {"a": " ".join(texts[0].split()[20:45]), "b": "ONE", "c": None, "d": "É é"}
    benchmark = spark.createDataFrame(list(items.items()), "item_id string, text string")
    words = lambda t: re.findall("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", lower(t))
    grams: dict[tuple, set] = {}
    for item, text in items.items():
        w = words(text)
        for k in range(max(1, len(w) - 9) if w else 0):
            grams.setdefault(tuple(w[k : k + 10]), set()).add(item)
    found = {r.doc_id: r for r in decontamination.find_contamination(docs, benchmark).collect()}
    for k, text in enumerate(texts):
        w, hit, held = words(text), set(), set()
        for at in range(len(w)):
            for size in {len(g) for g in grams}:
                gram = tuple(w[at : at + size])
                if gram in grams:
                    hit |= set(range(at, at + len(gram)))
                    held |= grams[gram]
        digest = hashlib.sha256(",".join(sorted(held)).encode()).hexdigest()
        assert tuple(found[k])[1:6] == (len(w), len(hit), len(held), digest, bool(hit))
    assert decontamination.find_contamination(empty, benchmark).count() == 0
    assert not decontamination.find_contamination(docs, benchmark.limit(0)).filter("contaminated").count()


def test_ssh_private_keys_are_read_to_their_end():
    """The key is made up; only its lengths matter."""
    field = lambda data: len(data).to_bytes(4, "big") + data
    public = field(field(b"ssh-ed25519") + field(b"k" * 32))
    head = secret_scan.SSH_PRIVATE + field(b"none") + field(b"none") + field(b"") + (1).to_bytes(4, "big")
    key = head + public + field(b"p" * 100)
    assert secret_scan.is_ssh_key(key)
    bad = [key[:-1], key + b"x", head, secret_scan.SSH_PRIVATE + b"\xff" * 60, secret_scan.SSH_PRIVATE]
    assert not any(map(secret_scan.is_ssh_key, bad))


def test_repeated_lines(docs, texts, empty):
    found = {r.doc_id: r for r in line_dedup.drop_repeated_lines(docs).collect()}
    at = texts.index("x\nfirst line\n\nsecond line\ny")
    assert (found[at].n_lines, found[at].n_removed, found[at].text) == (4, 2, "x\n\ny")
    assert all(r.text == (texts[k] or "") for k, r in found.items() if k != at)
    assert line_dedup.drop_repeated_lines(empty).count() == 0


def test_long_line_between_unlike_neighbours(spark):
    # Made-up passages: one of 50 words, one of 49 and one in a script without spaces.
    long, short, unspaced = invented(21, 50), invented(22, 49), "".join(chr(0x4E00 + k) for k in range(50))
    texts = [f"a\n{long}\nb\n{short}\nc\n{unspaced}", f"d\n{long}\ne", f"f\n{short}\ng", long, f"{unspaced}\n\nh\n{long}"]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: (r.n_removed, r.text) for r in line_dedup.drop_repeated_lines(rows, 2, 50).collect()}
    assert found == {0: (0, texts[0]), 1: (1, "d\ne"), 2: (0, texts[2]), 3: (1, ""), 4: (2, "\nh")}


def test_encoder_holds_few_texts_at_a_time():
    codec = PieceCodec(tokenizer_file("piece_bpe_32k.model"))
    read = []
    texts = (read.append(k) or "the same few words again " * 4_000 for k in range(50))
    found = codec.digests(texts)
    first = next(found)
    assert len(read) < 20
    assert [first] * 49 == list(found)


def test_pieces_equal_the_library(docs, texts):
    model = tokenizer_file("piece_bpe_32k.model")
    library, codec = sentencepiece.SentencePieceProcessor(model_proto=model), PieceCodec(model)
    pick = random.Random(5)
    made = ["".join(pick.choices(" ab①é\n▁<s>中文😀", k=pick.randrange(60))) for _ in range(500)]
    made += [" " * k + "a" + " " * k for k in range(60)]
    for text in made:
        ids = library.encode(text)
        assert codec.encode(text) == ids
        assert codec.decode(ids) == library.decode(ids)
    for r in piece_digests(docs, model).collect():
        ids = library.encode(texts[r.doc_id] or "")
        assert r.n_tokens == len(ids)
        assert r.ids_sha256 == hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest()
        assert r.decoded_sha256 == hashlib.sha256(library.decode(ids).encode()).hexdigest()


def test_token_tree_follows_edits(spark):
    ranks = tokenizer_file("byte_bpe_50k.tiktoken")
    counter, pick = PieceCounter(ranks), random.Random(3)
    parts = ["a", "b", " ", "  ", "\n", "'s", "'re", "é", "23", "!", " the", "\t", "中"]
    make = lambda most: "".join(pick.choices(parts, k=pick.randrange(most)))
    for _ in range(300):
        text = make(400)
        tree = TokenTree(text, counter)
        for _ in range(5):
            start, length, new = pick.randrange(len(text) + 2), pick.choice([0, 1, 5, 300]), make(pick.choice([1, 9, 900]))
            tree.edit(start, length, new)
            text = text[:start] + new + text[start + length :]
            assert (tree.text, tree.n_chars) == (text, len(text))
            assert tree.n_tokens == len(counter.encoding.encode_ordinary(text))
    rows = [(1, "some text", [(0, 4, "any"), (99, 9, "!")]), (2, None, None), (None, "x", [None])]
    edited = spark.createDataFrame(rows, "doc_id long, text string, edits array<struct<start:int,length:int,new:string>>")
    assert [r.n_chars for r in count_after_edits(edited, ranks).collect()] == [9, 0, 1]


def test_secrets_are_confirmed_by_structure(docs, texts):
    # Made-up credentials: an RSA-like key of small numbers and a signed token.
    number = lambda n: b"\x02\x20" + bytes([n]) * 32
    body = b"".join(number(n) for n in range(1, 7))
    key = base64.b64encode(b"\x30\x81" + bytes([len(body)]) + body).decode().rstrip("=")
    head = base64.urlsafe_b64encode(json.dumps({"alg": "none"}).encode()).decode().rstrip("=")
    kinds = lambda text: [s[2] for s in secret_scan.confirmed_spans(text)]
    assert kinds(f"key: {key}\nplain words") == ["der_key"]
    assert kinds(f"{head}.abc.def") == ["signed_token"]
    assert kinds(key[:-8]) == kinds("eyJub25l.abc.def") == kinds("A" * 500) == []
    assert secret_scan.base_spans('Api_Key = "abc123" token:xy') == [(0, 17, "assign")]
    assert secret_scan.scan_secrets(docs).count() == len(texts)


def test_wrapped_keys_are_found_whole():
    # Made-up keys: RSA-like ones of nine small numbers, and an SSH one of equal bytes.
    number = lambda n: b"\x02\x81\x80" + bytes([n]) * 128
    field = lambda data: len(data).to_bytes(4, "big") + data
    body = b"".join(number(n) for n in range(1, 10))
    der = b"\x30\x82" + len(body).to_bytes(2, "big") + body
    ssh = field(b"ssh-dss") + b"".join(field(bytes([n]) * 129) for n in range(4))
    for kind, data in (("der_key", der), ("ssh_key", ssh)):
        digits = base64.b64encode(data).decode()
        lines = re.findall(".{1,64}", digits)
        for gap in ("\n", "\r\n", "\n    ", "\\n", "\\r\\n", "\\\\n"):
            key = gap.join(lines)
            for before in ("-----BEGIN KEY-----", "-----BEGIN KEY-----" + gap + "ab" * 32):
                for after in ("-----END KEY-----", "word", "word" + gap + "words" + gap + "a b"):
                    # Without padding, a word after the key looks like more of it.
                    for whole in {key, key.rstrip("=")}:
                        text = before + gap + whole + gap + after
                        start = text.index(lines[0])
                        found = secret_scan.confirmed_spans(text)
                        assert found == [(start, start + len(whole), kind)], (gap, before, after)
        two = digits.rstrip("=") + "\n" + digits
        assert [two[a:b] for a, b, _ in secret_scan.confirmed_spans(two)] == two.split("\n")


def test_toxicity_on_held_out_texts(spark, empty):
    # 'grumble' and 'snarl' stand for insults.
    rows = []
    for k in range(400):
        words = invented(k, 40, 300).split()
        if k % 4 == 0:
            words[k % 40 : k % 40] = ["grumble"] * (k % 8 == 0) + ["snarl"]
        rows.append((k, " ".join(words), int(k % 4 == 0)))
    docs = spark.createDataFrame([r[:2] for r in rows] + [(999, None)], "doc_id long, text string")
    labels = spark.createDataFrame([(r[0], r[2]) for r in rows if r[0] < 300], "doc_id long, toxic int")
    model = toxicity.fit_severity(docs, labels)
    assert model.thresholds == sorted(model.thresholds)
    found = {r.doc_id: r for r in toxicity.grade_toxicity(docs, model).collect()}
    assert np.mean([found[k].toxic == bool(t) for k, _, t in rows[300:]]) > 0.95
    assert not found[999].toxic
    assert not toxicity.grade_toxicity(docs, toxicity.fit_severity(docs, labels.limit(0))).filter("toxic").count()


def test_pages_without_texts_to_learn_from_are_undetermined(spark):
    model = fit_trigrams(spark.createDataFrame([(1, None, "some text"), (2, "en", None)], "doc_id long, lang string, text string"))
    pages = spark.createDataFrame([(1, "http://a.de", "<html lang='de'>Hallo"), (2, None, None)], "page_id long, url string, html string")
    assert {(r.page_id, r.lang) for r in identify_languages(pages, model).collect()} == {(1, "und"), (2, "und")}
    assert identify_languages(pages.limit(0), model).count() == 0


def test_page_language_weighs_all_evidence(spark):
    samples = {"en": "the house and the garden with that", "de": "das haus und der garten mit dem", "fr": "la maison et le jardin avec les"}
    rows = [(10 * k + i, lang, " ".join([text] * 3)) for k in range(30) for i, (lang, text) in enumerate(samples.items())]
    model = fit_trigrams(spark.createDataFrame(rows, "doc_id long, lang string, text string"))
    pages = [(k, f"http://h.{lang}/x", f"<html lang='{lang}'><p>{text}</p>") for k, lang, text in rows]
    pages += [(1000, "http://h.de/y", "<html><script>the the</script>"), (1001, None, None)]
    found = {r.page_id: r.lang for r in identify_languages(spark.createDataFrame(pages, "page_id long, url string, html string"), model).collect()}
    assert all(found[k] == lang for k, lang, _ in rows)
    assert found[1000] == "de" and len(found) == len(pages)


def test_filters_judge_each_row_by_its_own_text(spark, empty):
    """Ids repeat and are null; bad texts go and clean ones stay all the same."""
    leak = invented(7, 30)
    rows = [(5, "vile vile"), (5, "a clean text"), (None, "vile words"), (None, "clean"), (6, None), (5, leak), (None, leak)]
    docs = spark.createDataFrame([(t, k, 1) for k, t in rows], "text string, doc_id long, toxic int")
    model = toxicity.SeverityModel({"vile": 9.0}, [1.0, 20.0, 30.0])
    found = toxicity.drop_toxic(docs, model)
    assert found.columns == docs.columns
    assert sorted(found.collect(), key=repr) == sorted([r for r in docs.collect() if "vile" not in (r.text or "")], key=repr)
    benchmark = spark.createDataFrame([("i", leak)], "item_id string, text string")
    found = decontamination.drop_contaminated(docs, benchmark)
    assert sorted(found.collect(), key=repr) == sorted([r for r in docs.collect() if r.text != leak], key=repr)
    assert toxicity.drop_toxic(empty, model).count() == decontamination.drop_contaminated(empty, benchmark).count() == 0


def test_near_copies_below_the_limit_make_each_pair_once(spark, monkeypatch):
    """A large group of texts that are a little less than 80 % alike, and the joined rows they cause."""
    base = invented(11, 150).split()
    texts = []
    for k in range(60):
        words = list(base)
        for place in random.Random(k).sample(range(150), 3):
            words[place] = f"x{k}y{place}"
        texts.append(" ".join(words))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    sets = [{tuple(t.split()[k : k + 5]) for k in range(146)} for t in texts]
    component = list(range(60))
    for b in range(60):
        for a in range(b):
            if 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                old, new = max(component[a], component[b]), min(component[a], component[b])
                component = [new if c == old else c for c in component]
    seen = []
    confirmed = near_dedup._confirmed
    monkeypatch.setattr(near_dedup, "_confirmed", lambda pairs, *a: seen.append(pairs.count()) or confirmed(pairs, *a))
    found = {r.doc_id: r.component_id for r in near_dedup.near_duplicates(docs).collect()}
    assert found == dict(enumerate(component)) and len(set(component)) > 1
    assert sum(seen) < 60 * 59 / 2


def test_pipeline_keeps_columns_and_clean_documents(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, folder)
        assert kept.columns == docs.columns
    encoded = corpus_pipeline.run(spark, folder)
    assert encoded.count() > 0.6 * docs.count()
    assert encoded.filter("size(ids) <> n_tokens or sha2(array_join(cast(ids as array<string>), ','), 256) <> ids_sha256").count() == 0


def test_a_task_takes_few_texts_at_a_time():
    """As Python objects, texts take several times their size."""
    batch = pa.RecordBatch.from_pydict({"doc_id": list(range(120)), "text": ["x" * 100_000] * 120})
    parts = list(slices([batch]))
    assert [i for p in parts for i in p.column("doc_id").to_pylist()] == list(range(120))
    assert max(p.num_rows for p in parts) * 100_000 <= 5_000_000
