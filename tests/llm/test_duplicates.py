"""Exact, near and partial duplicates against brute-force versions on small rows."""

import hashlib
import random
import re
from collections import Counter, defaultdict

import pytest
import xxhash

from pipewright.llm import exact_dedup, line_dedup, links, simhash, substring_dedup


def lowered(text):
    return (text or "").encode().lower()


def groups(nodes, linked):
    root = {n: n for n in nodes}

    def find(n):
        while root[n] != n:
            n = root[n]
        return n

    for a in nodes:
        for b in nodes:
            if a < b and linked(a, b):
                x, y = sorted((find(a), find(b)))
                root[y] = x
    return {n: find(n) for n in nodes}


def test_exact_duplicates(docs, no_docs):
    rows = [(r.doc_id, lowered(r.text)) for r in docs.collect()]
    same = defaultdict(list)
    for i, text in rows:
        same[text].append(i)
    want = Counter()
    for i, text in rows:
        keep = max((x for x in same[text] if x is not None), default=None)
        want[i, keep, len(same[text]), i == keep, hashlib.sha256(text).hexdigest()] += 1
    assert Counter(map(tuple, exact_dedup.exact_duplicates(docs).collect())) == want
    assert exact_dedup.exact_duplicates(no_docs).count() == 0


def brute_fingerprint(text):
    words = [w.decode() for w in re.findall(rb"[^\x20\x09-\x0D]+", lowered(text))]
    shingles = [" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_duplicates(docs, no_docs):
    rows = [(r.doc_id, brute_fingerprint(r.text)) for r in docs.collect()]
    found = groups({f for _, f in rows}, lambda a, b: (a ^ b).bit_count() <= 4)
    first = {}
    for i, f in rows:
        if i is not None:
            first[found[f]] = min(i, first.get(found[f], i))
    want = Counter((i, f"{f:016x}", first.get(found[f])) for i, f in rows)
    assert Counter(map(tuple, simhash.near_duplicates(docs).collect())) == want
    assert simhash.near_duplicates(no_docs).count() == 0
    kept = simhash.one_per_group(docs)
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == set(first.values())


def test_dense_groups_of_fingerprints_lose_no_link(spark):
    # made-up fingerprints: a chain whose ends are far apart, a dense ball, and strangers
    chain = [sum(15 << 4 * j for j in range(i)) for i in range(12)]
    ball = [(0x123456789ABCDEF << 3) ^ (1 << a) ^ (1 << b) for a in range(0, 60, 7) for b in range(0, 60, 5)]
    signed = {f - (1 << 64) if f >> 63 else f for f in [*chain, *ball, 0x7777777777777777, -5 & (1 << 64) - 1]}
    want = groups(signed, lambda a, b: ((a ^ b) & (1 << 64) - 1).bit_count() <= 4)
    got = {r.fp: r.root for r in links.linked_fingerprints(spark.createDataFrame([(f,) for f in signed], "fp bigint"), 4, 7).collect()}
    parts = lambda m: {frozenset(n for n in signed if m.get(n, n) == root) for root in {m.get(n, n) for n in signed}}
    assert parts(got) == parts(want)


@pytest.mark.parametrize("crowd", [substring_dedup.CROWD, 1])
def test_repeated_strings(docs, no_docs, monkeypatch, crowd):
    monkeypatch.setattr(substring_dedup, "CROWD", crowd)
    span = substring_dedup.SPAN
    rows = [(r.doc_id, (r.text or "").encode()) for r in docs.collect()]
    seen = Counter(t[i:i + span] for _, t in rows for i in range(len(t) - span + 1))
    want = Counter()
    for i, t in rows:
        hit = bytearray(len(t))
        for at in range(len(t) - span + 1):
            if seen[t[at:at + span]] > 1:
                hit[at:at + span] = b"\1" * span
        spans = tuple(m.span() for m in re.finditer(rb"\x01+", hit))
        want[i, len(t), bytes(c for c, h in zip(t, hit) if not h), spans] += 1
    got = Counter((r.doc_id, r.n_bytes, bytes(r.kept), tuple(map(tuple, r.spans))) for r in substring_dedup.remove_repeats(docs).collect())
    assert got == want
    assert substring_dedup.remove_repeats(no_docs).count() == 0


def test_repeats_of_rows_without_id_stay_apart(spark):
    # made-up texts without ids: the hashes of two of them agree in their last 24 bits, and one repeats a passage
    passage, unique = "".join(random.Random(1).choices("abcdef ", k=260)), "".join(random.Random(2).choices("ghijkl ", k=600))
    short = lambda text: xxhash.xxh64_intdigest(text.encode(), seed=42) & 0xFFFFFF
    cut = {short(t): t for t in (f"{i} {passage} {passage}" for i in range(12_000))}
    kept = next(t for t in (f"{i} {unique}" for i in range(100_000)) if short(t) in cut)
    rows = [(None, cut[short(kept)]), (None, kept)]
    got = {r.n_bytes: r for r in substring_dedup.remove_repeats(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()}
    assert bytes(got[len(kept)].kept).decode() == kept
    assert len(got[len(rows[0][1])].kept) < 10


def test_one_occurrence_of_each_line_stays(spark, no_docs):
    words = [f"word{i}" for i in range(60)]
    line = " ".join(words)
    rows = [(3, f"new three\n{line}\n\nlast"), (1, f"{line}\nfirst\n"), (2, f" {line.upper()} \n\nFIRST\nsecond"), (4, None), (5, ""), (6, line), (6, line)]
    got = {r.doc_id: r.text for r in line_dedup.deduplicate_lines(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()}
    assert got == {1: f"{line}\nfirst\n", 2: "\nsecond", 3: "new three\n\nlast", 4: None, 5: "", 6: ""}
    assert line_dedup.deduplicate_lines(no_docs).count() == 0


def word_edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_every_similar_line_is_found(spark):
    # made-up lines of 3 to 60 words, each with variants on both sides of the allowed share of edits
    rng = random.Random(3)
    vocabulary = ["".join(rng.choices("abcdeiklmnorstu", k=rng.randint(1, 9))) for _ in range(400)]
    lines = []
    for n in [*range(3, 27), 39, 40, 60]:
        line = rng.choices(vocabulary, k=n)
        lines.append(line)
        for edits in {1, n // 5, n // 5 + 1}:
            for kind in ("replace", "insert", "delete", "mixed"):
                new = list(line)
                for at in sorted(rng.sample(range(n), min(edits, n - 1)), reverse=True):
                    do = rng.choice(["replace", "insert", "delete"]) if kind == "mixed" else kind
                    new[at:at + (do != "insert")] = [] if do == "delete" else [rng.choice(vocabulary)]
                lines.append(new)
    texts = [" ".join(line) for line in lines]
    alike = lambda i, j: word_edits(lines[i], lines[j]) <= max(len(lines[i]), len(lines[j])) // 5
    root = groups(range(len(lines)), lambda i, j: abs(len(lines[i]) - len(lines[j])) <= 12 and alike(i, j))
    got = line_dedup.deduplicate_lines(spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")).collect()
    assert {r.doc_id for r in got if r.text} == set(root.values())


def test_runs_that_only_unlike_lines_share_are_dropped(spark):
    long = [f"word{i}" for i in range(40)]
    passage = "extraordinarily longwinded"
    texts = ["one two three " + passage, " ".join([*long, passage]), " ".join([passage, "again", *long[:20]]), " ".join([passage, "again", *long[:19]])]
    rows = spark.createDataFrame([(i, 0, text) for i, text in enumerate(texts)], "doc_id bigint, mark bigint, text string")
    lines = line_dedup.different_lines(line_dedup.line_places(rows))
    first = {r.a: r.first.doc_id for r in lines.collect()}
    assert {first[r.a] for r in line_dedup.shared_runs(lines.where("first.doc_id < 2")).collect()} == set()
    assert {first[r.a] for r in line_dedup.shared_runs(lines.where("first.doc_id > 1")).collect()} == {2, 3}


def test_very_long_lines_are_compared_whole(spark):
    words = [f"w{i}" for i in range(12_001)]
    rows = [(1, " ".join(words[:-2])), (2, " ".join(words))]
    got = line_dedup.deduplicate_lines(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    assert {r.doc_id: r.text for r in got} == {1: rows[0][1], 2: ""}


def test_lines_that_differ_in_a_fourth_of_their_words_stay(spark):
    text = "\n".join(f"total price is {i}" for i in range(1500))
    assert line_dedup.deduplicate_lines(spark.createDataFrame([(1, text)], "doc_id int, text string")).first().text == text


def test_long_lines_that_differ_in_their_longest_words_are_similar(spark):
    line = " ".join(f"w{i}" + ("" if i % 5 else "x" * 20) for i in range(100))
    rows = [(1, line), (2, line.replace("x", "y"))]
    got = line_dedup.deduplicate_lines(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    assert {r.doc_id: r.text for r in got} == {1: line, 2: ""}
