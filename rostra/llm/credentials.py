"""Find secrets in texts, and link credentials whose parts stand apart.

Some patterns are secrets by themselves.  Others are weak: a login, a random-looking
key or an endpoint means little alone.  A weak part is reported only if a part that
completes it starts close by in the same text, which an interval join finds: parts
are summed up by stretch of text, and each weak part meets its own stretch and the
two beside it.  A key within a link or login does not complete what it is part of.

Everything is DataFrame functions.  The texts are scanned once; only positions are
stored, joined and shuffled.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rostra.sources.tables import read
from rostra.storage import publish


class Kind(NamedTuple):
    name: str
    pattern: str
    role: str
    #: The least length of the pattern's first group; shorter matches are dropped.
    least: int = 0


STRONG = [
    Kind("assign", r"""(?i)(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", "secret", 8),
    Kind("access", r"AKIA[A-Z0-9]{12,}", "identifier"),
    Kind("hex", r"[0-9a-f]{32,}", "secret"),
]
WEAK = [
    Kind("login", r"""(?i)\b(?:user_?name|user|login|account|client_?id)["']?\x20*[:=]\x20*["']?[\w.@+-]{3,}""", "identifier"),
    Kind("key", r"(?<![\w+/-])(?=[\w+/-]*[0-9])(?=[\w+/-]*[a-z])(?=[\w+/-]*[A-Z])[\w+/-]{20,}", "secret"),
    Kind("endpoint", r"""\b[a-z][a-z0-9+.-]{1,20}://[^\s"'<>]+""", "endpoint"),
]
COMPLETED_BY = {"identifier": "secret", "secret": "identifier", "endpoint": "secret"}
KINDS = [*STRONG, *WEAK]
SPANS = "array<struct<start: int, kind: int, end: int>>"


def _spans(text: Column, kind: Kind) -> Column:
    """Start, kind number and end of every match, from the lengths between matches."""
    hit_is_long = lambda hit: F.length(F.regexp_extract(hit, kind.pattern, 1)) >= kind.least if kind.least else F.lit(True)
    steps = F.zip_with(F.split(text, kind.pattern, -1), F.regexp_extract_all(text, F.lit(kind.pattern), F.lit(0)),
                       lambda gap, hit: F.struct(F.length(gap).alias("gap"), F.length(hit).alias("n"), hit_is_long(hit).alias("ok")))

    def add(done: Column, step: Column) -> Column:
        start = done["at"] + step["gap"]
        span = F.struct(start.alias("start"), F.lit(KINDS.index(kind)).alias("kind"), (start + step["n"]).alias("end"))
        spans = F.when(step["ok"] & step["n"].isNotNull(), F.concat(done["spans"], F.array(span))).otherwise(done["spans"])
        return F.struct((start + F.coalesce(step["n"], F.lit(0))).alias("at"), spans.alias("spans"))

    none = F.array().cast(SPANS)
    found = F.aggregate(steps, F.struct(F.lit(0).alias("at"), none.alias("spans")), add, lambda done: done["spans"])
    return F.when(text.rlike(kind.pattern), found).otherwise(none)


def _holder(part: Column) -> Column:
    """1 for endpoints and keys within one, plus 2 for keys within a login and such logins:
    parts that share a bit may be one and the same stretch of text."""
    in_order = Window.partitionBy("id", "version").orderBy("part.start")
    is_a = lambda name: part["kind"] == [k.name for k in KINDS].index(name)
    inside = lambda name: F.coalesce(F.max(F.when(is_a(name), part["end"])).over(in_order) >= part["end"], F.lit(False))
    next_key = F.min(F.when(is_a("key"), part["start"])).over(in_order.rangeBetween(Window.currentRow, Window.unboundedFollowing))
    in_link = is_a("endpoint") | is_a("key") & inside("endpoint")
    in_login = is_a("login") & F.coalesce(next_key < part["end"], F.lit(False)) | is_a("key") & inside("login")
    return in_link.cast("int") + 2 * in_login.cast("int")


def find_secrets(docs: DataFrame, *, key: str = "doc_id", text: str = "text", reach: int = 200) -> DataFrame:
    """Per row of ``docs``: ``key``, ``version`` (a hash of the text) and ``spans``.

    Spans have ``start`` and ``end``, the end exclusive, in characters, and ``kind``, a
    place in ``KINDS``; they are ordered by start, then kind.  A weak span is there only
    if a separate part of the role that completes it starts within ``reach`` characters.  Null
    and empty texts have no spans.  Keys may be null or repeat.
    """
    spans = lambda kinds: F.flatten(F.array(*(_spans(F.coalesce(text, F.lit("")), k) for k in kinds)))
    scanned, _ = publish(docs.select(F.col(key).alias("id"), F.hash(text).alias("version"), spans(STRONG).alias("strong"), spans(WEAK).alias("weak")),
                         docs.sparkSession, "secret-parts")
    role = lambda roles: F.element_at(F.array(*(F.lit(roles(k)) for k in KINDS)), F.col("part.kind") + 1)
    stretch = F.floor(F.col("part.start") / reach)
    parts = scanned.where(F.size("weak") > 0).distinct()
    every = parts.select("id", "version", F.explode(F.concat("strong", "weak")).alias("part")).withColumn("holder", _holder(F.col("part")))
    there = (every.groupBy("id", "version", "holder", role(lambda k: k.role).alias("role"), stretch.alias("stretch"))
             .agg(F.min("part.start").alias("first"), F.max("part.start").alias("last")))
    weak = (every.where(F.col("part.kind") >= len(STRONG))
            .select(F.col("id").alias("weak_id"), F.col("version").alias("weak_version"), "part", F.col("holder").alias("weak_holder"), role(lambda k: COMPLETED_BY[k.role]).alias("role"),
                    F.explode(F.array(stretch - 1, stretch, stretch + 1)).alias("stretch")))
    linked = (weak.join(there, F.col("id").eqNullSafe(F.col("weak_id")) & (F.col("version") == F.col("weak_version"))
                        & (weak["role"] == there["role"]) & (weak["stretch"] == there["stretch"])
                        & (F.col("holder").bitwiseAND(F.col("weak_holder")) == 0)
                        & (F.col("last") >= F.col("part.start") - reach) & (F.col("first") <= F.col("part.start") + reach))
              .groupBy("weak_id", "weak_version").agg(F.collect_set("part").alias("linked")))
    return (scanned.join(linked, F.col("id").eqNullSafe(F.col("weak_id")) & (F.col("version") == F.col("weak_version")), "left")
            .select(F.col("id").alias(key), "version", F.array_sort(F.concat("strong", F.coalesce("linked", F.array().cast(SPANS)))).alias("spans")))


def mask_secrets(docs: DataFrame, *, key: str = "doc_id", text: str = "text", mask: str = "[secret]", **options) -> DataFrame:
    """``docs`` with every span that :func:`find_secrets` reports replaced by ``mask``;
    spans that overlap get one mask.  Other texts, nulls included, stay as they are."""
    found = (find_secrets(docs, key=key, text=text, **options).where(F.size("spans") > 0)
             .select(F.col(key).alias("secret_id"), F.col("version").alias("secret_version"), F.col("spans").alias("secret_spans")).distinct())

    def add(done: Column, span: Column) -> Column:
        before = F.substring(docs[text], done["at"] + 1, span["start"] - done["at"])
        return (F.when(span["start"] >= done["at"], F.struct(span["end"].alias("at"), F.concat(done["out"], before, F.lit(mask)).alias("out")))
                .otherwise(F.struct(F.greatest(done["at"], span["end"]).alias("at"), done["out"].alias("out"))))

    masked = F.aggregate("secret_spans", F.struct(F.lit(0).alias("at"), F.lit("").alias("out")), add,
                         lambda done: F.concat(done["out"], F.substring(docs[text], done["at"] + 1, F.length(docs[text]))))
    same = docs[key].eqNullSafe(found["secret_id"]) & (F.hash(docs[text]) == found["secret_version"])
    columns = [F.coalesce(masked, docs[text]).alias(text) if c == text else docs[c] for c in docs.columns]
    return docs.join(found, same, "left").select(*columns)


def secrets_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: counts of each kind of secret, and where all of them stand."""
    found = find_secrets(read(spark, folder, "documents").select("doc_id", "text"))
    name = lambda span: F.element_at(F.array(*(F.lit(k.name) for k in KINDS)), span["kind"] + 1)
    listed = lambda spans: F.array_join(F.transform(spans, lambda x: F.concat_ws(":", name(x), x["start"], x["end"])), ",")
    strong = F.filter("spans", lambda x: x["kind"] < len(STRONG))
    count = lambda k: F.size(F.filter("spans", lambda x: x["kind"] == k)).cast("long")
    return found.select("doc_id", *(count(i).alias(f"n_{k.name}") for i, k in enumerate(STRONG)),
                        F.sha2(listed(strong), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))
