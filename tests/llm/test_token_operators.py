"""Token counts, token alignment and word use of sources against brute-force versions."""

import gc
import hashlib
import os
import random
import re
import tracemalloc
from collections import Counter, defaultdict

import pytest
import sentencepiece
from tokenizers import Tokenizer

from pipewright.llm import source_audit, token_alignment, token_counts

PARTS = ["'", "re", "l", "s", "t", " ", "  ", "\n", "\t", "the", "ing", "é", "日本", "1", "23", "-", "=", "<|endoftext|>", "▁", "A", "<s>", "😀", "<0x41>", "\x1c", "　"]


@pytest.fixture(scope="module")
def vocabulary():
    return token_counts.read_vocabulary_file()


@pytest.fixture(scope="module")
def odd_texts():
    """Made-up texts of parts that tokenizers treat specially."""
    rng = random.Random(3)
    return ["".join(rng.choices(PARTS, k=rng.randint(1, 15))) for _ in range(3000)]


def test_token_counts_equal_the_tokenizers(odd_texts, vocabulary):
    library, own = Tokenizer.from_str(vocabulary), token_counts.Transducer(vocabulary)
    for text in odd_texts:
        n = len(library.encode(text, add_special_tokens=False).ids)
        assert own.count(text) == n, text
        for size in (1, 3, 7):
            assert own.total([own.state_map(text[i:i + size]) for i in range(0, len(text), size)]) == n, (text, size)


def test_forgetting_states_and_stretches_keeps_counts(odd_texts, vocabulary, monkeypatch):
    monkeypatch.setattr(token_counts, "MOST_STATES", 50)
    monkeypatch.setattr(token_counts, "_REMEMBERED_STRETCHES", 5)
    library, own = Tokenizer.from_str(vocabulary), token_counts.Transducer(vocabulary)
    for text in odd_texts[:300]:
        assert own.count(text) == len(library.encode(text, add_special_tokens=False).ids), text
    assert len(own._stretches) <= 5


def test_garbage_collection_passes_over_compiled_states(odd_texts, vocabulary):
    with token_counts.compiled(vocabulary) as transducer:
        for text in odd_texts[:300]:
            transducer.count(text)
    try:
        assert transducer._states and not any(isinstance(x, token_counts.State) for x in gc.get_objects())
    finally:
        gc.unfreeze()


def test_counts_of_documents_in_chunks(docs, no_docs, texts, vocabulary):
    library = Tokenizer.from_str(vocabulary)
    text_of = dict(enumerate(texts)) | {None: texts[4]}
    want = Counter()
    for r in docs.select("doc_id").collect():
        text = text_of[r.doc_id] or ""
        want[r.doc_id, len(text.encode()), len(library.encode(text, add_special_tokens=False).ids)] += 1
    for size in (50, 1 << 16):
        assert Counter(map(tuple, token_counts.count_tokens(docs, vocabulary, size).collect())) == want
    assert token_counts.count_tokens(no_docs, vocabulary).count() == 0


def test_alignment_equals_comparing_all_token_ranges(spark, no_docs, docs, odd_texts, vocabulary):
    library = Tokenizer.from_str(vocabulary)
    library.encode_special_tokens = True
    to_byte = token_counts.byte_characters()
    pieces = sentencepiece.SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], token_alignment.PIECE_MODEL_FILE))

    def ranges(tokens):
        ends = [0]
        for _, token in tokens:
            ends.append(ends[-1] + len(token))
        return [(start, end, i) for start, end, (i, _) in zip(ends, ends[1:], tokens)]

    def piece(i):
        byte = re.fullmatch("<0x(..)>", pieces.id_to_piece(i))
        return bytes([int(byte[1], 16)]) if byte else pieces.id_to_piece(i).replace("▁", " ").encode()

    rows = [(i, t) for i, t in enumerate(odd_texts[:600])] + [(r.doc_id, r.text) for r in docs.collect() if len(r.text or "") < 2000]
    links, shapes = [], []
    for i, text in rows:
        found = library.encode(" " + (text or ""), add_special_tokens=False)
        a = [(x, bytes(map(to_byte.__getitem__, t))) for x, t in zip(found.ids, found.tokens)]
        b = [(x, piece(x)) for x in pieces.encode(text or "")]
        if not text or b"".join(t for _, t in b) != b" " + text.encode():
            links.append([])
            shapes.append((i, 0, 0, 0, ""))
            continue
        a, b = ranges(a), ranges(b)
        links.append([(x[2], y[2]) for x in a for y in b if x[0] < y[1] and y[0] < x[1]])
        ends = sorted({x[1] for x in a} & {y[1] for y in b})
        inside = lambda ts, low, high: ",".join(str(t[2]) for t in ts if low < t[1] <= high)
        groups = ";".join(f"{inside(a, low, high)}|{inside(b, low, high)}" for low, high in zip([0, *ends], ends))
        shapes.append((i, len(a), len(b), len(ends), hashlib.sha256(groups.encode()).hexdigest()))
    counts = Counter(p for ps in links for p in ps)
    highest = defaultdict(int)
    for (_, b), n in counts.items():
        highest[b] = max(highest[b], n)
    want = Counter((i, n_a, n_b, groups, len(ps), sha, sum(counts[p] == highest[p[1]] for p in ps), sum(map(counts.__getitem__, ps)))
                   for (i, n_a, n_b, groups, sha), ps in zip(shapes, links))
    scored = token_alignment.score_alignments(spark.createDataFrame(rows, "doc_id bigint, text string"), vocabulary, token_alignment.read_piece_model())
    got = Counter(map(tuple, scored.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256", "n_best", "count_sum").collect()))
    assert got == want
    assert token_alignment.score_alignments(no_docs, vocabulary, token_alignment.read_piece_model()).count() == 0


def test_remembered_windows_take_little_memory(vocabulary):
    aligner = token_alignment.Aligner(vocabulary, token_alignment.read_piece_model())
    rng = random.Random(4)
    made_up = [" ".join("".join(rng.choices("abcdeilmnorstu", k=9)) for _ in range(20)) for _ in range(500)]
    tracemalloc.start()
    try:
        for text in made_up:
            aligner.align(text)
        taken = tracemalloc.get_traced_memory()[0]
    finally:
        tracemalloc.stop()
    assert taken / len(aligner._windows) * token_alignment._REMEMBERED < 200e6


def test_source_distances_equal_direct_sums(spark, no_docs, monkeypatch):
    monkeypatch.setattr(source_audit, "BLOCK_TERMS", 7)
    rng = random.Random(1)
    words = ["The", "the", "é", "É", "x1y", *("".join(rng.choices("abcd", k=3)) for _ in range(40))]
    rows = [(i, " ".join(rng.choices(words, k=rng.randint(0, 60))), rng.choice("ab"), f"s{int(rng.random() ** 2 * 4)}", 1) for i in range(150)]
    rows += [(1, None, "a", "empty", 1), (2, "the the", None, None, 1), (2, "the the", None, None, 1), (3, "rare", "c", "s1", 1), (4, "", "c", "s2", 1)]
    docs = spark.createDataFrame(rows, "doc_id int, text string, lang string, source string, term int")

    counts, held = defaultdict(Counter), defaultdict(Counter)
    for _, text, lang, source, _ in rows:
        found = Counter(re.findall("[^\x00-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")))
        counts[lang or "", source or ""].update(found)
        held[lang or ""].update(found.keys())
    want = set()
    for lang in held:
        kept = [t for t, n in held[lang].items() if n >= 5]
        prices = lambda c: {t: 1 + 10**9 * (c[t] + 5) // (sum(c[k] for k in kept) + 5 * len(kept)) for t in kept}
        own = {s: prices(c) for (x, s), c in counts.items() if x == lang}
        usual = prices(sum((c for (x, _), c in counts.items() if x == lang), Counter()))
        for s, p in own.items():
            pairs = sorted((-sum(abs(p[t] - q[t]) for t in kept), o.encode()) for o, q in own.items() if o != s)
            terms = sorted((usual[t] - p[t], t.encode()) for t in kept if counts[lang, s][t] and p[t] > usual[t])[:6]
            want |= {(lang, s, part, item.decode(), -v, i + 1) for part, found in (("pair", pairs), ("term", terms)) for i, (v, item) in enumerate(found)}
    got = source_audit.compare_sources(docs, min_docs=5, top_terms=6).collect()
    assert len(got) == len(want) and set(map(tuple, got)) == want
    nothing = no_docs.withColumn("lang", no_docs["source"])
    assert source_audit.compare_sources(nothing).count() == 0
