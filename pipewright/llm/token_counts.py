"""Count tokens with a byte-level BPE tokenizer compiled to a finite-state transducer.

Reading a text character by character, the transducer adds on each transition
how many tokens the text read so far has gained (or lost, where a character
merges earlier ones).  No tokens are built.  States and transitions are
compiled the first time a text needs them.

Long texts are cut into chunks that any task may read.  A chunk is reduced to
its state map: what it adds to the count, whatever state it is entered in.
Maps compose associatively, so those of a text can be combined in any grouping.
"""

from __future__ import annotations

import functools
import gc
import json
import os
import re
from collections.abc import Iterator
from contextlib import contextmanager
from typing import NamedTuple

import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from pipewright.llm.common import text_mark

VOCABULARY_FILE = "byte_bpe_50k.json"
CHUNK_CHARS = 1 << 16
#: Compiled states are thrown away beyond this number, which bounds a worker's memory; counts don't depend on it.
MOST_STATES = 250_000
_REMEMBERED, _REMEMBERED_STRETCHES = 1 << 17, 1 << 18

_CLASS = regex.compile(r"(\s)|(\p{L})|(\p{N})").match
_SPACE, _LETTER, _NUMBER, _OTHER = 1, 2, 3, 4
#: Endings that stay with their apostrophe: those of one letter, and the second letters of the others.
_SHORT_ENDINGS, _LONG_ENDINGS = "stmd", {"r": "e", "v": "e", "l": "l"}
#: A blank before anything but white space always starts a pre-token, so texts can be counted in stretches between these.
_STRETCHES, _BLANK_ALONE = re.compile(r" (?=\S)").split, re.compile(r" (?:\s|$)").search
_FIRST_CUT, _LAST_CUT = regex.compile(r"(?<=\S)\s"), regex.compile(r"(?r)(?<=\S)\s")


def byte_characters() -> dict[str, int]:
    """The character that stands for each byte in byte-level vocabularies, and that byte.

    Visible Latin-1 characters stand for themselves; the other bytes take the
    characters from U+0100 on, in order.
    """
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in set(visible)]
    return {chr(b): b for b in visible} | {chr(0x100 + i): b for i, b in enumerate(hidden)}


class Piece(NamedTuple):
    """What the beginning of a pre-token leaves open.

    ``tail`` is its longest ending that longer tokens may start with.  For each
    place from there to the end at which such a token may start, ``last`` holds
    the last token before that place, and ``counts`` the number of tokens up to
    it less that of the whole.  Other places are left out, so that beginnings
    with the same future share a state.
    """

    tail: bytes = b""
    last: tuple = (None,)
    counts: tuple = (0,)


class Ending(NamedTuple):
    """What the open bytes of a pre-token decide, whatever comes before them.

    ``tokens`` are those they may end with, longest first, each after the number
    of the place where it starts.  ``tail`` stays open, and ``places`` are the
    numbers of the places that stay with it, the last one being the end.
    """

    tokens: list[tuple[int, str]]
    tail: bytes
    places: list[int]


class Counts(dict):
    """Tokens by stretch, found by ``run`` the first time; all are forgotten when there are too many."""

    __slots__ = ("run",)

    def __missing__(self, stretch: str) -> int:
        if len(self) >= _REMEMBERED_STRETCHES:
            self.clear()
        self[stretch] = n = self.run(stretch)
        return n


class Kinds(dict):
    """White space, letter, number or other, by character."""

    def __missing__(self, char: str) -> int:
        found = _CLASS(char)
        self[char] = kind = found.lastindex if found else _OTHER
        return kind


class State(dict):
    """Transitions by character: the next state and the tokens it adds."""

    __slots__ = ("compile", "key")

    def __missing__(self, char: str) -> tuple[State, int]:
        self[char] = step = self.compile(self.key, char)
        return step


class Transducer:
    """Token counts of texts for one vocabulary file of the ``tokenizers`` library."""

    def __init__(self, raw: str):
        to_byte = byte_characters()
        self._model = Tokenizer.from_str(raw).model
        content = json.loads(raw)
        special = [t["content"] for t in content["added_tokens"]]
        self._tokens = {bytes(map(to_byte.__getitem__, t)): t for t in content["model"]["vocab"] if t not in special}
        self._open = {t[:i] for t in self._tokens for i in range(1, len(t))}
        self._special = regex.compile("|".join(map(regex.escape, sorted(special, key=len, reverse=True))) or r"(?!)")
        self._kinds = Kinds()
        self._bytes = [bytes([b]) for b in range(256)]
        self._ending = functools.lru_cache(_REMEMBERED)(self._end)
        self._apart = functools.lru_cache(_REMEMBERED)(self._stay_apart)
        self._feed_byte = functools.lru_cache(_REMEMBERED)(self._extend)
        self._stretches = Counts()
        self._stretches.run = self._run
        self._states: dict[tuple, State] = {}

    def _stay_apart(self, left: str | None, right: str) -> bool:
        """Whether merging leaves exactly these two neighbours (or the one token, at the start)."""
        want = [right] if left is None else [left, right]
        return [t.value for t in self._model.tokenize("".join(want))] == want

    def _end(self, text: bytes) -> Ending:
        starts = [i for i in range(len(text)) if i == len(text) - 1 or text[i:-1] in self._open]
        tokens = [(place, self._tokens[text[i:]]) for place, i in enumerate(starts) if text[i:] in self._tokens]
        kept = [place for place, i in enumerate(starts) if text[i:] in self._open]
        return Ending(tokens, text[starts[kept[0]]:] if kept else b"", [*kept, len(starts)])

    def _extend(self, piece: Piece, byte: int) -> tuple[Piece, int]:
        """The piece with one more byte, and the tokens that adds.

        Tokens are those of the merged text exactly if each pair of neighbours
        stays apart, so the last token follows from those before it.
        """
        tail, last, counts = piece
        tokens, tail, places = self._ending(tail + self._bytes[byte])
        for place, token in tokens:
            if self._apart(last[place], token):
                break
        else:
            raise ValueError("the vocabulary lacks a byte")
        added = counts[place] + 1
        last, counts = (*last, token), (*counts, added)
        return Piece(tail, tuple([last[i] for i in places]), tuple([counts[i] - added for i in places])), added

    def _feed(self, piece: Piece, text: str) -> tuple[Piece, int]:
        total = 0
        for byte in text.encode():
            piece, added = self._feed_byte(piece, byte)
            total += added
        return piece, total

    def _state(self, *key) -> State:
        """The state for a kind of pre-token, its piece and what that kind needs besides."""
        state = self._states.get(key)
        if state is None:
            state = self._states[key] = State()
            state.compile, state.key = self._step, key
        return state

    def _begin(self, char: str) -> tuple[State, int]:
        kind = self._kinds[char]
        piece, n = self._feed(Piece(), char)
        return self._state("'" if char == "'" else kind, piece, *((char, n) if kind == _SPACE else ())), n

    def _step(self, key: tuple, char: str) -> tuple[State, int]:
        """Follow the split into pre-tokens: endings such as 's, runs of one kind after at most one blank, white space."""
        if not key:
            return self._begin(char)
        (now, piece, *rest), kind = key, self._kinds[char]
        if now == _SPACE:
            before, last_added = rest
            if kind == _SPACE:
                piece, n = self._feed(piece, char)
                return self._state(_SPACE, piece, char, n), n
            if before == " ":  # the last blank of a run belongs to what follows it
                piece, n = self._feed(Piece(), " " + char)
                return self._state(kind, piece), n - last_added
            state, n = self._begin(char)
            return state, n + self._feed(Piece(), before)[1] - last_added
        if now == "'":
            if char in _SHORT_ENDINGS:
                return self._state(), self._feed(Piece(), "'" + char)[1] - 1
            if char in _LONG_ENDINGS:
                piece, n = self._feed(Piece(), char)
                return self._state(char, piece), n
            now = _OTHER
        elif now in _LONG_ENDINGS:
            if char == _LONG_ENDINGS[now]:
                return self._state(), self._feed(Piece(), "'" + now + char)[1] - 2
            now = _LETTER
        if kind != now:
            return self._begin(char)
        piece, n = self._feed(piece, char)
        return self._state(kind, piece), n

    def _run(self, stretch: str, before: str = " ") -> int:
        """The tokens that all transitions of a stretch add, the blank before it included."""
        if len(self._states) > MOST_STATES:
            self._states.clear()
            gc.unfreeze()
            gc.collect()
        state, total = self._state()[before] if before else (self._state(), 0)
        for char in stretch:
            state, added = state[char]
            total += added
        return total

    def count(self, text: str) -> int:
        """Tokens of a text that ends here; a special token's string is one token."""
        sections = self._special.split(text)
        total = len(sections) - 1
        for section in sections:
            first, *others = _STRETCHES(section) if _BLANK_ALONE(section) else section.split(" ")
            total += self._run(first, "") + sum(map(self._stretches.__getitem__, others))
        return total

    def state_map(self, chunk: str) -> tuple[str, int | None, str | None]:
        """What a chunk does in any state: ``head, tokens, tail``.

        White space after something else always starts a pre-token, so beyond
        the first such place the state no longer depends on how the chunk was
        entered.  ``head`` is what lies before it, ``tail`` what follows the
        last such place.  A chunk without one is all head.
        """
        first = _FIRST_CUT.search(chunk)
        if first is None:
            return chunk, None, None
        a, b = first.start(), _LAST_CUT.search(chunk).start()
        return chunk[:a], self.count(chunk[a:b]), chunk[b:]

    def compose(self, maps: list[tuple]) -> tuple:
        """The map of neighbouring chunks from theirs; halves are combined first, in any grouping the same."""
        if len(maps) == 1:
            return maps[0]
        (head, n, tail), (next_head, m, next_tail) = self.compose(maps[:len(maps) // 2]), self.compose(maps[len(maps) // 2:])
        if n is None:
            return head + next_head, m, next_tail
        if m is None:
            return head, n, tail + next_head
        return head, n + self.count(tail + next_head) + m, next_tail

    def total(self, maps: list[tuple]) -> int:
        """Tokens of the whole text that the maps make up."""
        head, n, tail = self.compose(maps)
        return self.count(head) + (n + self.count(tail) if n is not None else 0)


@functools.lru_cache(2)
def _compiled(raw: str) -> Transducer:
    gc.set_threshold(100_000, 50, 100)  # the many states live long, so looking through them for garbage rarely pays
    return Transducer(raw)


@contextmanager
def compiled(raw: str) -> Iterator[Transducer]:
    """The transducer of a vocabulary file's content, with all that it has compiled in this process.

    Afterwards garbage collection passes over what is compiled.  Python workers
    collect in full after every task, and looking through the states would take
    longer than a small task itself.
    """
    try:
        yield _compiled(raw)
    finally:
        gc.freeze()


def read_vocabulary_file(tokenizer_dir: str | None = None) -> str:
    """The vocabulary file's content; the folder defaults to ``TOKENIZER_DIR``."""
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], VOCABULARY_FILE), encoding="utf-8") as f:
        return f.read()


def count_tokens(docs: DataFrame, raw: str, chunk_chars: int = CHUNK_CHARS) -> DataFrame:
    """``doc_id, n_bytes, n_tokens`` of every whole text, one row per input row.

    Null and empty texts have no tokens.  Repeated rows, null ids and ids
    shared by different texts are all kept apart; other columns are dropped.
    Only chunks after a text's first move between executors.
    """
    shared = docs.sparkSession.sparkContext.broadcast(raw)

    @F.arrow_udf("struct<head string, n bigint, tail string>")
    def state_map(chunks: pa.Array) -> pa.Array:
        with compiled(shared.value) as transducer:
            maps = [*map(transducer.state_map, chunks.to_pylist())]
        return pa.StructArray.from_arrays(
            [pa.array(c, t) for c, t in zip([*zip(*maps)] or [[]] * 3, (pa.string(), pa.int64(), pa.string()))], ["head", "n", "tail"])

    @F.arrow_udf("bigint")
    def total(maps: pa.Array) -> pa.Array:
        with compiled(shared.value) as transducer:
            return pa.array((transducer.total([(m["map"]["head"], m["map"]["n"], m["map"]["tail"]) for m in ms]) for ms in maps.to_pylist()), pa.int64())

    text = F.coalesce("text", F.lit(""))
    texts = docs.select("doc_id", text_mark(F.col("text")).alias("mark"), F.octet_length(text).cast("long").alias("n_bytes"), text.alias("text"))
    key = ["doc_id", "mark", "n_bytes"]
    first = texts.select(*key, F.lit(0).alias("at"), F.substring("text", 1, chunk_chars).alias("chunk"))
    further = texts.where(F.length("text") > chunk_chars).select(
        *key, F.posexplode(F.regexp_extract_all("text", F.lit(f"(?s).{{1,{chunk_chars}}}"), F.lit(0))).alias("at", "chunk"),
    ).where("at > 0").repartition("doc_id", "mark", "at")
    mapped = first.select(*key, "at", state_map("chunk").alias("map")).union(further.select(*key, "at", state_map("chunk").alias("map")))
    whole = mapped.groupBy(*key).agg(F.sort_array(F.collect_set(F.struct("at", "map"))).alias("maps"), F.count_if(F.col("at") == 0).alias("rows"))
    return whole.select("doc_id", "n_bytes", total("maps").alias("n_tokens"), F.explode(F.sequence(F.lit(1), F.col("rows"))).alias("row")).drop("row")
