"""Mix sources to target weights with a low-discrepancy schedule.

Each source is a shuffled stream of words cut into equal blocks.  The schedule is a
row of slots.  Slot i takes the i-th golden-ratio point, the fractional part of i
times the golden ratio, and gives the slot to the source whose stretch of the
cumulative weights holds it, so every stretch of the schedule has the sources in
proportion.  The r-th slot of a source takes its r-th block, from the start again
when all are taken.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rostra.sources.tables import read
from rostra.storage import publish

#: 2^64 divided by the golden ratio: whole-number steps keep the points exact.
GOLDEN_STEP = Decimal(11400714819323198485)
CELLS = 1024
PARTS = 4096


def _add_total_before(rows: DataFrame, by: str, part: str, order: list[str], value: Column, into: str) -> DataFrame:
    """The sum of ``value`` over the earlier rows of the same ``by``, in order of ``part``,
    then ``order``.  Parts are summed on their own and offset, so a large group is spread."""
    earlier = lambda window: window.rowsBetween(Window.unboundedPreceding, -1)
    zero = F.lit(0).cast("long")
    offsets = (rows.groupBy(by, part).agg(F.sum(value).alias("_sum"))
               .select(by, part, F.coalesce(F.sum("_sum").over(earlier(Window.partitionBy(by).orderBy(part))), zero).alias("_offset")))
    inside = F.coalesce(F.sum(value).over(earlier(Window.partitionBy(by, part).orderBy(*order))), zero)
    return rows.withColumn(into, inside).join(offsets, [by, part]).withColumn(into, F.col(into) + F.col("_offset")).drop("_offset")


def source_targets(sizes: DataFrame, repeats: int = 3, block_words: int = 256) -> DataFrame:
    """One row a source of ``sizes`` (source, size) with its number, words and target.

    Sources weigh 1, 2, 3 and so on again in code point order, null last, and share the
    words of all.  None gets more than ``repeats`` times its own words; what is left
    over goes to the others by weight.  The windows hold one row a source.
    """
    everything = Window.partitionBy(F.lit(0))
    sources = (sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
               .withColumn("number", F.row_number().over(everything.orderBy(F.col("source").asc_nulls_last())))
               .withColumn("weight", (F.col("number") - 1) % 3 + 1).withColumn("room", F.col("source_size") * repeats))
    by_room = everything.orderBy(F.col("room") / F.col("weight"), "number")
    full = F.coalesce(F.sum("room").over(by_room.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    others = F.sum("weight").over(by_room.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    # Sources fill up in this order; the level at which the rest stay is the highest.
    level = F.max("level").over(everything)
    block = F.greatest(F.lit(1), F.least(F.lit(block_words), F.floor(F.col("source_size") / 64)))
    share = F.col("target") / F.col("block")
    return (sources.withColumn("level", (F.sum("source_size").over(everything) - full) / others)
            .withColumn("target", F.least(F.col("room").cast("double"), level * F.col("weight"))).withColumn("block", block.cast("long"))
            .withColumn("slots", F.sum(share).over(everything)).withColumn("high", F.sum(share).over(everything.orderBy("number")))
            .select("source", "number", "source_size", "target", "block", "slots", (F.col("high") - share).alias("low"), "high",
                    (F.col("number") == F.max("number").over(everything)).alias("last")))


def schedule(sources: DataFrame, repeats: int = 3) -> DataFrame:
    """The slots: ``slot``, the source's ``number``, and the ``block`` of it that is taken."""
    spark = sources.sparkSession
    slots = sources.agg(F.ceil(F.max("slots")).alias("n")).first().n or 0
    step = F.col("slot").cast("decimal(17,0)") * F.lit(GOLDEN_STEP) % F.lit(Decimal(1 << 64))
    points = spark.range(slots).select(F.col("id").alias("slot")).withColumn("point", step.cast("double") / float(1 << 64))
    low, high = F.col("low") / F.col("slots"), F.when(F.col("last"), 2.0).otherwise(F.col("high") / F.col("slots"))
    cell = lambda x: F.least(F.floor(x * CELLS), F.lit(CELLS - 1))
    stretches = (sources.where("target > 0").select("number", "source_size", "block", low.alias("low"), high.alias("high"))
                 .withColumn("cell", F.explode(F.sequence(cell(F.col("low")), cell(F.col("high"))))))
    given = (points.withColumn("cell", cell(F.col("point"))).join(stretches, "cell").where("low <= point and point < high")
             .select("slot", F.floor(F.col("slot") / 65536).alias("part"), "number", F.ceil(F.col("source_size") / F.col("block")).alias("blocks")))
    ranked = _add_total_before(given, "number", "part", ["slot"], F.lit(1), "turn")
    return ranked.where(F.col("turn") < F.col("blocks") * repeats).select("slot", "number", (F.col("turn") % F.col("blocks")).alias("nth"))


def mix(docs: DataFrame, *, key: str = "doc_id", text: str = "text", source: str = "source", repeats: int = 3,
        block_words: int = 256) -> tuple[DataFrame, DataFrame]:
    """The documents' places and the mix.

    Places have one row for each of ``docs``: ``id``, ``version`` (a hash of the text),
    ``size`` in words, ``source_size``, ``target``, and ``number`` and ``start``, its place
    in its source's stream.  The mix has a row for each piece of a document that a slot
    takes: ``slot``, ``number``, ``start``, and the words from ``from_word`` to before
    ``to_word``.  A document without words has a place and no pieces.  Nothing is
    drawn at random, so reruns agree.
    """
    words = F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")
    sizes, _ = publish(docs.select(F.col(key).alias("id"), F.hash(text).alias("version"), F.col(source).alias("source"), words.alias("size"),
                                   F.xxhash64(key, text).alias("shuffled")), docs.sparkSession, "mix-sizes")
    sources, _ = publish(source_targets(sizes, repeats, block_words), docs.sparkSession, "mix-sources")
    named = sources.select(F.col("source").alias("_source"), "number", "source_size", "target", "block")
    placed = sizes.join(named, F.col("source").eqNullSafe(F.col("_source"))).drop("_source").withColumn("part", F.pmod("shuffled", F.lit(PARTS)))
    places, _ = publish(_add_total_before(placed, "number", "part", ["shuffled", "id", "version"], F.col("size"), "start").drop("part", "shuffled"), docs.sparkSession, "mix-places")
    nth = lambda position: F.floor(position / F.col("block"))
    pieces = (places.where("size > 0").withColumn("nth", F.explode(F.sequence(nth(F.col("start")), nth(F.col("start") + F.col("size") - 1))))
              .select("number", "nth", "start", F.greatest(F.lit(0), F.col("nth") * F.col("block") - F.col("start")).alias("from_word"),
                      F.least(F.col("size"), (F.col("nth") + 1) * F.col("block") - F.col("start")).alias("to_word")))
    return places, schedule(sources, repeats).join(pieces, ["number", "nth"]).drop("nth")


def taken(docs: DataFrame, **options) -> DataFrame:
    """The places of :func:`mix` with ``taken``, the words that the mix takes of each."""
    places, pieces = mix(docs, **options)
    sums = pieces.groupBy("number", "start").agg(F.sum(F.col("to_word") - F.col("from_word")).alias("taken"))
    words = F.when(F.col("size") > 0, F.coalesce("taken", F.lit(0))).otherwise(0).cast("long")
    return places.join(sums, ["number", "start"], "left").withColumn("taken", words)


def keep_taken(docs: DataFrame, *, key: str = "doc_id", text: str = "text", **options) -> DataFrame:
    """The documents of which the mix takes words, with ``taken``, the number of them;
    rows equal in key and text have the largest."""
    found = (taken(docs, key=key, text=text, **options).where("taken > 0").groupBy(F.col("id").alias("taken_id"), F.col("version").alias("taken_version"))
             .agg(F.max("taken").alias("taken")))
    docs = docs.drop("taken")
    same = docs[key].eqNullSafe(found["taken_id"]) & (F.hash(docs[text]) == found["taken_version"])
    return docs.join(found, same).drop("taken_id", "taken_version")


def mixed_texts(docs: DataFrame, *, key: str = "doc_id", text: str = "text", source: str = "source", **options) -> DataFrame:
    """The mix itself, in order: for every piece that a slot takes, ``slot``, ``key``,
    ``source`` and the piece's words, joined by one space, as ``text``.

    A document stands there as often, and with as many of its words, as the mix takes."""
    places, pieces = mix(docs, key=key, text=text, source=source, **options)
    own = (pieces.groupBy("number", "start").agg(F.collect_list(F.struct("slot", "from_word", "to_word")).alias("pieces"))
           .join(places.where("size > 0").select("id", "version", "source", "number", "start"), ["number", "start"]))
    texts = docs.where(F.col(text).isNotNull()).select(F.col(key).alias("of"), F.hash(text).alias("of_version"), F.col(source).alias("of_source"), F.col(text).alias("words"))
    same = F.col("id").eqNullSafe(F.col("of")) & (F.col("version") == F.col("of_version")) & F.col("source").eqNullSafe(F.col("of_source"))
    taken = own.join(texts.dropDuplicates(["of", "of_version", "of_source"]), same)
    words = taken.select("id", "source", "pieces", F.regexp_extract_all("words", F.lit(r"[^\x20\x09-\x0D]+"), F.lit(0)).alias("words"))
    cut = F.transform("pieces", lambda p: F.struct(p["slot"].alias("slot"), F.array_join(F.slice("words", p["from_word"].cast("int") + 1, (p["to_word"] - p["from_word"]).cast("int")), " ").alias("text")))
    return words.select(F.col("id").alias(key), F.col("source").alias(source), F.inline(cut)).select("slot", key, source, F.col("text").alias(text)).orderBy("slot", key)


def mix_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its words, its source's words and target, and the words taken."""
    docs = read(spark, folder, "documents").select("doc_id", "text", "source")
    return taken(docs).select(F.col("id").alias("doc_id"), "size", "source_size", "target", "taken")
