"""Remove lines that repeat across the corpus, word for word or nearly so.

Lines are compared lower-cased and without surrounding blanks.  Two lines are
similar if at most a fifth of the longer one's words are inserted, deleted or
replaced.  So few edits always leave some pairs of neighbouring words intact, and
shared ones lead to every similar pair of lines, however long.  Everything runs on
Spark's own expressions.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from pipewright.llm.common import staged, text_mark
from pipewright.llm.links import components

SIMILARITY = 0.8
#: Words in a run.
RUN = 2
#: Below four words only equal lines are similar.
FEWEST_WORDS = 4
_LAST_PLACE = 0xFFFF
#: More runs than this are shuffled in slices, one after the other, to need less disk at a time: at most eight.
SLICE_RUNS = 6_000_000
MOST_SLICES = 8
#: Lists of at most so many lines (some 40 bytes each) are broadcast to the texts.
MOST_SENT_LINES = 1_000_000


def _normalised(line: Column) -> Column:
    return F.trim(F.lower(line))


def line_places(texts: DataFrame) -> DataFrame:
    """Every line that is not blank, from ``doc_id, mark, text``: ``line``, its place and two hashes ``a, b``."""
    lines = texts.select("doc_id", "mark", F.posexplode(F.split("text", "\n")).alias("at", "line")).select(
        "doc_id", "mark", "at", _normalised(F.col("line")).alias("line")).where("line != ''")
    return lines.select(F.xxhash64("line").alias("a"), F.xxhash64(F.lit(1), "line").alias("b"), "doc_id", "mark", "at", "line")


def _runs(words: Column, codes: Column) -> Column:
    """The runs of two words a line is filed under, each as one number: hash, then place.

    An edit breaks at most two runs.  Lines sort their runs by length, longest
    first as those are rare, then by place.  Edits leave the order of unbroken
    runs as it is, so the first of them is among the first ``2 * edits + 1`` of
    both lines.  ``codes`` has the hash of each word.
    """
    n = F.size(words)
    size = lambda w, i: F.octet_length(w) + F.octet_length(F.get(words, i + 1))
    in_order = F.sort_array(F.transform(F.slice(words, F.lit(1), n - 1), lambda w, i: i - size(w, i) * F.lit(1 << 32)))
    enough = F.floor(n * RUN * (1 - SIMILARITY) + 1e-9).cast("int") + 1

    def run(start: Column) -> Column:
        place = start.bitwiseAND(F.lit((1 << 32) - 1)).cast("int")
        return F.shiftleft(F.xxhash64(F.get(codes, place), F.get(codes, place + 1)), 16).bitwiseOR(
            F.least(place, F.lit(_LAST_PLACE)).cast("long"))

    return F.transform(F.slice(in_order, F.lit(1), enough), run)


def _parities(codes: Column) -> Column:
    """256 bits, four numbers: each tells whether the words that hash to it are odd in number."""
    none, one = F.lit(0).cast("long"), F.lit(1).cast("long")
    flip = lambda bits, c: bits.bitwiseXOR(F.call_function("shiftleft", one, c))  # by the last six bits of the hash
    return F.struct(*[F.aggregate(F.filter(codes, lambda c: F.shiftright(c, 30) == top), none, flip).alias(f"p{i}")
                      for i, top in enumerate((-2, -1, 0, 1))])


def different_lines(places: DataFrame) -> DataFrame:
    """One row per different line: ``a, b``, its ``first`` place, ``total`` occurrences, ``words``, their parities ``odd``, and filed ``runs``."""
    words, codes, n = F.col("words"), F.col("codes"), F.size("words")
    runs = F.when(n >= FEWEST_WORDS, _runs(words, codes)).otherwise(F.array().cast("array<bigint>"))
    coded = places.withColumn("words", F.split("line", " ")).withColumn("codes", F.transform("words", lambda w: F.hash(w)))
    filed = coded.select("a", "b", F.struct(
        "doc_id", "mark", "at", n.alias("words"), _parities(codes).alias("odd"), runs.alias("runs")).alias("first"))
    return filed.groupBy("a", "b").agg(F.min("first").alias("first"), F.count(F.lit(1)).alias("total")).select(
        "a", "b", F.struct("first.doc_id", "first.mark", "first.at").alias("first"), "total", "first.words", "first.odd", "first.runs")


def _in_slices(runs: DataFrame, number: int, step: Callable[[DataFrame], DataFrame], name: str) -> DataFrame:
    """What ``step`` makes of the runs, ``number`` in all, for one slice of their ``key`` after the other."""
    slices = min(MOST_SLICES, 1 + number // SLICE_RUNS)
    return reduce(DataFrame.union, [staged(step(runs.where(F.pmod("key", F.lit(slices)) == i)), name) for i in range(slices)])


def shared_runs(lines: DataFrame) -> DataFrame:
    """``key, a, n, at`` for runs that may lead from a line to a similar one: line, its length, the run's place.

    Lines that share a run are put in order by length.  A line stays if one next
    to it may be similar, or if the one after that is still near enough in length.
    Most runs that only two strangers share thus go at once.
    """
    keyed = lines.select("a", F.col("words").alias("n"), F.explode("runs").alias("run")).select(
        F.shiftright("run", 16).alias("key"), "a", "n", F.col("run").bitwiseAND(F.lit(_LAST_PLACE)).cast("int").alias("at"))
    by_length, line = W.partitionBy("key").orderBy("n", "a"), F.struct("a", "n", "at")

    def in_company(some: DataFrame) -> DataFrame:
        beside = some.repartition("key").select("key", line.alias("x"), *[
            side(line, i).over(by_length).alias(f"{name}{i}") for name, side in (("before", F.lag), ("after", F.lead)) for i in (1, 2)])
        stays = [(F.col("x.a") != F.col(f"{y}1.a")) & _may_be_alike("x", f"{y}1") | (
            F.abs(F.col("x.n") - F.col(f"{y}2.n")) <= _most_edits(F.greatest("x.n", f"{y}2.n"))) for y in ("before", "after")]
        return beside.where(stays[0] | stays[1]).select("key", "x.*")

    return _in_slices(keyed, lines.agg(F.sum(F.size("runs"))).first()[0] or 0, in_company, "shared-runs")


def _letters(line: Column, coding: int) -> Column:
    """The line with each word as one of a million characters, picked by hash; each ``coding`` picks others."""
    code = lambda w: F.lpad(F.hex(F.pmod(F.xxhash64(F.lit(coding), w), F.lit(1 << 20)) + 0x10000), 8, "0")
    return F.decode(F.unhex(F.array_join(F.transform(F.split(line, " "), code), "")), "UTF-32")


def _most_edits(n: Column) -> Column:
    return F.floor(n * (1 - SIMILARITY) + 1e-9).cast("int")


def _alike(a: str, b: str) -> Column:
    """At most a fifth of the longer line's words inserted, deleted or replaced, in both codings of the words.

    Different words that share a character in one coding practically never do so in the other.
    """
    size = lambda side: F.length(f"{side}.first")
    most = _most_edits(F.greatest(size(a), size(b)))
    close = lambda coding: F.call_function("levenshtein", F.col(f"{a}.{coding}"), F.col(f"{b}.{coding}"), most) >= 0
    return (F.abs(size(a) - size(b)) <= most) & close("first") & close("second")


def _few_odd(x: str, y: str) -> Column:
    """Whether few enough edits can lead from one line's parities to the other's: each changes two bits at most.

    This rules out lines that merely share a passage before their words are moved and compared.
    """
    differ = [F.bit_count(F.col(f"{x}.odd.p{i}").bitwiseXOR(F.col(f"{y}.odd.p{i}"))) for i in range(4)]
    return sum(differ[1:], differ[0]) <= 2 * _most_edits(F.greatest(f"{x}.n", f"{y}.n"))


def _may_be_alike(x: str, y: str) -> Column:
    """Whether few enough edits can make up for what one line has more, or less, before the shared run and after it."""
    most = _most_edits(F.greatest(f"{x}.n", f"{y}.n"))
    before = F.col(f"{x}.at") - F.col(f"{y}.at")
    return (most > 0) & (F.abs(before) + F.abs(F.col(f"{x}.n") - F.col(f"{y}.n") - before) <= most)


def _beside_texts(cuts: DataFrame, lines: str) -> DataFrame:
    """``cuts`` as the right side of a join with the texts: sent to each of them if it lists few ``lines`` in all.

    Up to ``MOST_SENT_LINES`` the texts then stay where they are; beyond that, both sides are shuffled.
    """
    listed = cuts.agg(F.sum(F.size(lines))).first()[0] or 0
    return F.broadcast(cuts) if listed <= MOST_SENT_LINES else cuts


def _lines_of(texts: DataFrame, lines: DataFrame) -> DataFrame:
    """``a, line`` for each of ``lines`` (``a`` and its ``first`` place)."""
    wanted = _beside_texts(staged(lines.groupBy(F.col("first.doc_id").alias("line_id"), F.col("first.mark").alias("line_mark")).agg(
        F.collect_list(F.struct("a", F.col("first.at").alias("at"))).alias("wanted")), "wanted-lines"), "wanted")
    same = texts["doc_id"].eqNullSafe(wanted["line_id"]) & (texts["mark"] == wanted["line_mark"])
    return texts.join(wanted, same).select(F.split("text", "\n").alias("lines"), F.explode("wanted").alias("w")).select(
        "w.a", _normalised(F.element_at("lines", F.col("w.at") + 1)).alias("line"))


def _confirmed(pairs: DataFrame, texts: DataFrame, lines: DataFrame) -> DataFrame:
    """Those of the pairs ``a, b`` whose lines are similar."""
    marks = lines.select("a", F.struct(F.col("words").alias("n"), "odd").alias("x"))
    pairs = staged(pairs.distinct().join(marks, "a").join(marks.select(F.col("a").alias("b"), F.col("x").alias("y")), "b").where(
        _few_odd("x", "y")).select("a", "b"), "line-pairs")
    named = pairs.select("a").union(pairs.select("b")).distinct()
    coded = F.struct(_letters(F.col("line"), 1).alias("first"), _letters(F.col("line"), 2).alias("second"))
    found = staged(_lines_of(texts, lines.select("a", "first").join(named, "a")).select(
        "a", coded.alias("line")).dropDuplicates(["a"]), "compared-lines")
    words = found.select("a", "line")
    other = words.select(F.col("a").alias("b"), F.col("line").alias("line_b"))
    return staged(pairs.join(words, "a").join(other, "b").where(_alike("line", "line_b")).select("a", "b"), "similar-pairs")


def _rooted(runs: DataFrame, roots: DataFrame) -> DataFrame:
    """The runs with each line's ``root``: itself while it is alone."""
    return runs.join(roots.withColumnRenamed("node", "a"), "a", "left").select("key", "a", "n", "at", F.coalesce("root", "a").alias("root"))


def _with_first(rooted: DataFrame) -> DataFrame:
    """``a, b`` for lines and the smallest line ``b`` that shares a run with them, if it may be similar and has another root."""
    line = F.struct("a", "n", "at", "root")
    return rooted.select(line.alias("x"), F.min(line).over(W.partitionBy("key")).alias("y")).where(
        (F.col("x.root") != F.col("y.root")) & _may_be_alike("x", "y")).select(F.col("x.a").alias("a"), F.col("y.a").alias("b"))


def similar_lines(texts: DataFrame, lines: DataFrame) -> DataFrame:
    """``node, root`` for lines (by their hash ``a``) connected through confirmed similarity.

    ``lines`` has one row per different line, as ``different_lines`` makes them.
    Each run leads its lines to the smallest of them.  A line is first compared
    with the one that most of its runs lead to, then with the others outside its
    component.  At last, those outside the component of a run's smallest line are
    compared with all that are not yet in theirs.  Every similar pair that shares
    a run thus ends in one component, while thousands of variants of a line cost
    about one comparison each.
    """
    runs = shared_runs(lines)
    nearest = _confirmed(_with_first(runs.withColumn("root", F.col("a"))).groupBy("a").agg(F.mode("b", True).alias("b")), texts, lines)
    near_first = nearest.union(_confirmed(_with_first(_rooted(runs, components(nearest))), texts, lines))
    roots = components(near_first)

    marks = lines.select("a", "odd")

    def bridges(some: DataFrame) -> DataFrame:
        rooted = _rooted(some, roots).select("key", "a", F.struct("n", "at").alias("x"), "root")
        split = rooted.groupBy("key").agg(
            F.min("root").alias("low"), F.max("root").alias("high"), F.min_by("root", "a").alias("main")).where("low != high")
        open_runs = staged(rooted.join(split.select("key", "main"), "key"), "open-runs").join(marks, "a").select(
            "key", "a", F.struct("x.n", "x.at", "odd").alias("x"), "root", "main")
        outside = open_runs.where("root != main").select(
            "key", F.col("a").alias("b"), F.col("x").alias("y"), F.col("root").alias("other_root"))
        return open_runs.join(outside, "key").where("root != other_root AND (root = main OR a < b)").where(
            _may_be_alike("x", "y") & _few_odd("x", "y")).select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))

    return components(near_first.union(_confirmed(_in_slices(runs, runs.count(), bridges, "bridges"), texts, lines)))


def deduplicate_lines(docs: DataFrame) -> DataFrame:
    """The documents with one occurrence left of each group of equal or similar lines.

    The occurrence in the smallest ``doc_id`` stays, the first one there.
    Blank lines stay.  All rows and columns stay, with ``text`` replaced; a
    document may end up empty, and null stays null.  Repeated rows are one
    document and keep the same lines.
    """
    texts = docs.select("doc_id", text_mark(F.col("text")).alias("mark"), F.coalesce("text", F.lit("")).alias("text"))
    places = line_places(texts)
    lines = staged(different_lines(places), "different-lines")
    place = F.struct("doc_id", "mark", "at")
    groups = similar_lines(texts, lines)
    rooted = lines.join(groups, lines["a"] == groups["node"], "left").select(
        "a", "b", "first", "total", F.coalesce("root", "a").alias("group"))
    kept = rooted.groupBy("group").agg(F.min("first").alias("kept"), F.sum("total").alias("total")).where("total > 1")
    repeated = staged(rooted.join(kept, "group").select("a", "b", "kept"), "repeated-lines")
    dropped = _beside_texts(staged(places.join(repeated, ["a", "b"]).where(~place.eqNullSafe(F.col("kept"))).groupBy(
        F.col("doc_id").alias("cut_id"), F.col("mark").alias("cut_mark")).agg(F.collect_list("at").alias("cut_lines")), "cut-lines"), "cut_lines")

    same = docs["doc_id"].eqNullSafe(dropped["cut_id"]) & (text_mark(docs["text"]) == dropped["cut_mark"])
    lines_of = F.split(docs["text"], "\n")
    stay = F.array_except(F.sequence(F.lit(0), F.size(lines_of) - 1), dropped["cut_lines"])
    text = F.when(dropped["cut_lines"].isNull(), docs["text"]).otherwise(F.element_at(F.transform(
        F.array(lines_of), lambda ls: F.array_join(F.transform(stay, lambda i: F.get(ls, i)), "\n")), 1))
    return docs.join(dropped, same, "left").select(*[text.alias(c) if c == "text" else docs[c] for c in docs.columns])
