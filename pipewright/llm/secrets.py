"""Find credentials in text, and tell live ones from examples that everyone copies.

Patterns find candidates.  Each candidate value is then counted over the whole
corpus: a value that turns up under several owners or in many repositories is
a documented example, any other looks live.  Everything runs on Spark's own
expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from pipewright.llm.common import staged, text_mark

ASSIGNMENT = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
_LEAST_ASSIGNED = 6

#: Kinds that count wherever they stand, in the order in which spans at one place are listed.
BASE_KINDS = {
    "assign": ASSIGNMENT,
    "access": r"AKIA[A-Z0-9]{16,}",
    "hex": r"[0-9a-f]{24,}",
}
#: Kinds that are reported beside those, each with its verdict.
ADDED_KINDS = {
    "provider": r"\b(?:gh[pousr]_[A-Za-z0-9]{36}|xox[abprs]-[A-Za-z0-9-]{10,}|AIza[A-Za-z0-9_-]{35}|[sr]k_live_[A-Za-z0-9]{16,})",
    "signed": r"\beyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}",
    "private_key": r"-----BEGIN [A-Z ]*PRIVATE KEY-----[A-Za-z0-9+/=\s]{40,}",
    "login": r"\b[a-z][a-z0-9+]{1,15}://[^\s:/@]{1,64}:[^\s:/@]{4,128}@",
}
#: A value seen under more owners, or in more repositories, than this is a copied example.
MOST_OWNERS = 1
MOST_REPOSITORIES = 10


def _any_of(kinds: dict[str, str]) -> str:
    return "|".join(f"(?:{p})" if not p.startswith("(?i)") else f"(?i:{p[4:]})" for p in kinds.values())


def candidates(texts: DataFrame) -> DataFrame:
    """One row per match in ``text``: the other columns, ``kind, rank, start, end, value``.

    Places count code points.  Splitting at a pattern gives the text between
    its matches, so running lengths of both give each match's place.
    """
    keep = [c for c in texts.columns if c != "text"]
    kinds = {**BASE_KINDS, **ADDED_KINDS}
    parts = F.array(*[
        F.struct(F.lit(kind).alias("kind"), F.lit(i).alias("rank"), F.split("text", pattern, -1).alias("gaps"),
                 F.regexp_extract_all("text", F.lit(pattern), F.lit(0)).alias("found"))
        for i, (kind, pattern) in enumerate(kinds.items())
    ])
    split = texts.where(F.col("text").rlike(_any_of(kinds))).select(*keep, F.explode(parts).alias("p")).where(F.size("p.found") > 0)
    pieces = split.select(
        *keep, "p.kind", "p.rank", F.posexplode(F.arrays_zip("p.gaps", "p.found")).alias("i", "piece")
    ).select(*keep, "kind", "rank", "i", F.length("piece.gaps").alias("gap"), F.col("piece.found").alias("match")).distinct()
    so_far = W.partitionBy(*keep, "kind").orderBy("i").rowsBetween(W.unboundedPreceding, W.currentRow)
    size = F.length("match")
    end = F.sum(F.col("gap") + F.coalesce(size, F.lit(0))).over(so_far)
    value = F.when(F.col("kind") == "assign", F.regexp_extract("match", ASSIGNMENT, 2)).otherwise(F.col("match"))
    return (
        pieces.select(*keep, "kind", "rank", "match", end.alias("end"), value.alias("value")).where("match IS NOT NULL")
        .where((F.col("kind") != "assign") | (F.length("value") >= _LEAST_ASSIGNED))
        .select(*keep, "kind", "rank", (F.col("end") - size).alias("start"), "end", "value")
    )


def ownership(found: DataFrame) -> DataFrame:
    """``value_hash, repositories, owners``: in how many places, and under how many owners, each value occurs.

    Copies of one text (equal ``mark``) are one place, that of the first owner
    and repository.  Counts build up from distinct rows, each step combining
    within tasks first, so a value copied everywhere stays cheap.
    """
    texts = found.groupBy("value_hash", "mark").agg(F.min(F.struct("owner", "repository")).alias("place"))
    places = texts.select("value_hash", "place.owner", "place.repository").distinct()
    owners = places.groupBy("value_hash", "owner").agg(F.count(F.lit(1)).alias("repositories"))
    return owners.groupBy("value_hash").agg(
        F.sum("repositories").alias("repositories"), F.count(F.lit(1)).alias("owners"))


def listed(spans: str) -> Column:
    """Spans as ``kind:start:end``, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def judged_spans(spans: str) -> Column:
    """Spans as ``kind:start:end:verdict``, comma-joined; the verdict is ``live`` or ``example``."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", s["kind"], s["start"], s["end"], F.when(s["live"], "live").otherwise("example"))), ",")


def find_secrets(docs: DataFrame, owner: str = "source", repository: str = "doc_id", most_owners: int = MOST_OWNERS,
                 most_repositories: int = MOST_REPOSITORIES) -> DataFrame:
    """Credentials of every document.

    Returns one row per input row: ``doc_id``; ``base``, the spans of
    ``BASE_KINDS``; ``spans``, those and the spans of ``ADDED_KINDS`` (which
    may lie inside a base span), each with its verdict ``live``; and ``live``,
    how many of all spans are live: their value has at most ``most_owners``
    owners and ``most_repositories`` repositories.  Spans are structs ``start,
    rank, kind, end`` in code points, end exclusive, sorted by start and then
    kind.  Null counts as empty; copies of one text are one place; a null owner
    is an owner like any other.
    """
    texts = docs.select(
        "doc_id", text_mark(F.col("text")).alias("mark"), docs[owner].cast("string").alias("owner"),
        docs[repository].cast("string").alias("repository"), F.coalesce("text", F.lit("")).alias("text"))
    found = staged(
        candidates(texts).withColumn("value_hash", F.sha2("value", 256)).drop("value").distinct(), "secrets")
    known = staged(ownership(found), "owners")
    judged = found.join(known, "value_hash").withColumn("live", (F.col("owners") <= most_owners) & (F.col("repositories") <= most_repositories))
    base = F.col("kind").isin(*BASE_KINDS)
    span = F.struct("start", "rank", "kind", "end")
    with_verdict = F.struct("start", "rank", "kind", "end", "live")
    spans = judged.groupBy(F.col("doc_id").alias("hit_id"), F.col("mark").alias("hit_mark")).agg(
        F.collect_set(F.when(base, span)).alias("base"), F.collect_set(with_verdict).alias("spans"),
        F.count_distinct(F.when(F.col("live"), span)).alias("live"))
    rows = texts.select("doc_id", "mark")
    same = rows["doc_id"].eqNullSafe(spans["hit_id"]) & (rows["mark"] == spans["hit_mark"])
    none = F.array().cast("array<struct<start:bigint,rank:int,kind:string,end:bigint>>")
    no_verdict = F.array().cast("array<struct<start:bigint,rank:int,kind:string,end:bigint,live:boolean>>")
    return rows.join(spans, same, "left").select(
        "doc_id", F.coalesce(F.array_sort("base"), none).alias("base"), F.coalesce(F.array_sort("spans"), no_verdict).alias("spans"),
        F.coalesce("live", F.lit(0)).alias("live"))
