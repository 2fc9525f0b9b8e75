"""How the sources of each language differ in the words they use.

Every source, and every language as a whole, prices each word of the
vocabulary by its smoothed share of the words.  A price depends on nothing but
the count, so words with equal counts in two sources can be priced together:
indicator columns for (source, count), multiplied by their own transpose, give
the number of words for each pair of counts.  The products are taken over
blocks of words and added up; all arithmetic is on whole numbers.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from pipewright.llm.common import staged

MIN_DOCS = 30
TOP_TERMS = 50
SMOOTHING = 5
SCALE = 1_000_000_000
#: Words in a block.  Indicator products stay below this number squared, for each pair of sources.
BLOCK_TERMS = 1024
#: For each byte of UTF-8: letters and whatever is not ASCII stay, A-Z in lower case; the rest separates words.
_LETTERS = bytes(b if b > 0x7F or chr(b).isalpha() else 0x20 for b in bytes(range(256)).lower())
_TERM_COUNTS = "lang string, source string, term string, n bigint, docs bigint"


def term_counts(docs: DataFrame) -> DataFrame:
    """``lang, source, term, n, docs``: occurrences of each word, and the documents that hold it."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n: dict[tuple, Counter] = {}
            held: dict[tuple, Counter] = {}
            for lang, source, text in zip(*(c.to_pylist() for c in batch.columns)):
                found = text.encode().translate(_LETTERS).split()
                n.setdefault((lang, source), Counter()).update(found)
                held.setdefault((lang, source), Counter()).update(set(found))
            for (lang, source), terms in n.items():
                if terms:
                    yield pa.RecordBatch.from_arrays([
                        pa.repeat(lang, len(terms)), pa.repeat(source, len(terms)), pa.array(terms.keys(), pa.string()),
                        pa.array(terms.values(), pa.int64()), pa.array(map(held[lang, source].__getitem__, terms), pa.int64()),
                    ], ["lang", "source", "term", "n", "docs"])

    filled = docs.select(*[F.coalesce(c, F.lit("")).alias(c) for c in ("lang", "source", "text")])
    return filled.mapInArrow(count, _TERM_COUNTS).groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))


def _price(n: Column, total: Column, vocabulary: Column) -> Column:
    """One more than the smoothed share of ``n`` in billionths, rounded down."""
    raised = (n + SMOOTHING).cast("decimal(20,0)") * F.lit(SCALE).cast("decimal(10,0)")
    return F.call_function("div", raised, (total + SMOOTHING * vocabulary).cast("decimal(20,0)")) + 1


def _indicators(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The different counts of a source, and for each a column that marks the words with that count."""
    levels, level = np.unique(counts, return_inverse=True)
    return levels, (level[:, None] == np.arange(len(levels))).astype(np.float32)


def block_distances(counts: np.ndarray, totals: list[int], vocabulary: int) -> np.ndarray:
    """Sum over a block's words of the price differences between each two sources (``counts``: words x sources)."""
    sources = counts.shape[1]
    columns = [_indicators(counts[:, s]) for s in range(sources)]
    prices = [np.array([1 + SCALE * (int(c) + SMOOTHING) // (total + SMOOTHING * vocabulary) for c in levels], np.int64)
              for (levels, _), total in zip(columns, totals)]
    distances = np.zeros((sources, sources), np.int64)
    for a in range(sources):
        for b in range(a + 1, sources):
            joint = (columns[a][1].T @ columns[b][1]).astype(np.int64)  # exact: each entry is at most BLOCK_TERMS
            distances[a, b] = distances[b, a] = (joint * np.abs(prices[a][:, None] - prices[b][None, :])).sum()
    return distances


def source_distances(kept: DataFrame, groups: DataFrame) -> DataFrame:
    """``lang, source, item, value``: how far apart the prices of two sources lie, summed over the vocabulary.

    ``kept`` holds ``lang, source, term, n`` of the vocabulary, ``groups`` each
    source's ``lang, source, total, vocabulary``.
    """
    blocks = F.ceil(F.greatest("vocabulary", F.lit(1)) / BLOCK_TERMS).cast("int")
    sizes = groups.groupBy("lang").agg(F.first(blocks).alias("blocks"))
    terms = kept.join(sizes, "lang").select("lang", F.pmod(F.xxhash64("term"), F.col("blocks")).cast("int").alias("block"), "source", "term", "n")
    priced = groups.select("*", F.explode(F.sequence(F.lit(0), blocks - 1)).alias("block"))

    def distances(left: pa.Table, right: pa.Table) -> pa.Table:
        right = right.sort_by("source")
        sources, terms = right["source"].to_pylist(), left["term"].combine_chunks().dictionary_encode()
        counts = np.zeros((len(terms.dictionary), len(sources)), np.int64)
        counts[terms.indices.to_numpy(), pc.index_in(left["source"], right["source"]).to_numpy()] = left["n"].to_numpy()
        found = [block_distances(counts[at:at + BLOCK_TERMS], right["total"].to_pylist(), right["vocabulary"][0].as_py())
                 for at in range(0, len(counts), BLOCK_TERMS)]
        a, b = np.nonzero(~np.eye(len(sources), dtype=bool))
        names = pa.array(sources, pa.string())
        return pa.table({"lang": pa.repeat(right["lang"][0], len(a)), "source": names.take(pa.array(a)), "item": names.take(pa.array(b)),
                         "value": sum(found, np.zeros((len(sources),) * 2, np.int64))[a, b]})

    return terms.groupBy("lang", "block").cogroup(priced.groupBy("lang", "block")).applyInArrow(
        distances, "lang string, source string, item string, value bigint").groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))


def compare_sources(docs: DataFrame, min_docs: int = MIN_DOCS, top_terms: int = TOP_TERMS) -> DataFrame:
    """``lang, source, part, item, value, rank`` for every source of every language.

    Part ``pair`` ranks the language's other sources by their distance, part
    ``term`` the words that the source uses more than its language does, up to
    ``top_terms``.  The vocabulary of a language are the words in at least
    ``min_docs`` of its documents.  Needs ``text, lang, source``; null counts as
    an empty text or name, repeated rows count each, other columns are ignored.
    A source without words has the distances that smoothing gives it.
    """
    counts = staged(term_counts(docs), "term-counts")
    vocabulary = staged(counts.groupBy("lang", "term").agg(F.sum("docs").alias("docs"), F.sum("n").alias("lang_n")).where(
        F.col("docs") >= min_docs).select("lang", "term", "lang_n"), "vocabulary")
    kept = staged(counts.join(vocabulary, ["lang", "term"]).select("lang", "source", "term", "n", "lang_n"), "kept-terms")
    langs = vocabulary.groupBy("lang").agg(F.count(F.lit(1)).alias("vocabulary"), F.sum("lang_n").alias("lang_total"))
    named = docs.select(F.coalesce("lang", F.lit("")).alias("lang"), F.coalesce("source", F.lit("")).alias("source")).distinct()
    groups = staged(
        named.join(langs, "lang", "left").join(kept.groupBy("lang", "source").agg(F.sum("n").alias("total")), ["lang", "source"], "left").na.fill(0),
        "sources")

    pairs = source_distances(kept, groups).withColumn("part", F.lit("pair"))
    own = _price(F.col("n"), F.col("total"), F.col("vocabulary"))
    usual = _price(F.col("lang_n"), F.col("lang_total"), F.col("vocabulary"))
    typical = kept.join(groups, ["lang", "source"]).select("lang", "source", F.col("term").alias("item"), (own - usual).alias("value"), F.lit("term").alias("part"))
    in_order = W.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    ranked = [part.withColumn("rank", F.row_number().over(in_order)) for part in (pairs, typical.where("value > 0"))]
    return ranked[0].unionByName(ranked[1].where(F.col("rank") <= top_terms)).select("lang", "source", "part", "item", "value", "rank")
