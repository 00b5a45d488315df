"""Mixing sources to target weights by repeating documents.

Sizes are summed per source; each source's share of the target follows its
weight, but no source may repeat more than `max_repeats` times on average. The
excess of capped sources goes to the others by weight. With a source's rate
(target / size) every document is taken floor(rate) times, plus once more with
probability equal to the fraction, decided by a seeded hash of its id. The few
documents that each hold over 1/`LARGE` of their source's target would make the
sum swing, so they share hash-seeded draws: evenly spaced places in order of size
get the copy, each document still with the same probability. A draw takes
documents of similar size that together fill about `DRAW` copies; those too large
for that share one draw per source.
Only built-in DataFrame functions run; the sources' table has one row per source.

Defined cases: a null source is a source of its own, last in order; a null or
blank text has size 0 and is taken as often as its source's rate says; a source
without words gets target 0 and is not taken; rows that repeat share one
decision; an empty table gives an empty mix. Columns of the input stay, except
those named like a result column.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tatlens.llm.tables import Workspace, read_table, without

#: At most 100 times so many documents of a source are large: targets under a hundredth of the source count as that.
LARGE = 1000
#: Copies that the documents of one draw fill, so that a source's large documents spread over many tasks.
DRAW = 64
RESULTS = ("size", "source_size", "target", "copies")


def word_count(text: str = "text") -> Column:
    """Number of runs of characters other than white space; 0 for null."""
    return F.coalesce(F.regexp_count(F.col(text), F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def numbered(sources: DataFrame) -> DataFrame:
    """Sources with `position`, their 0-based place by code point, null last.

    Sorting is spread over range partitions; only one count per partition is summed up in order.
    """
    ids = F.monotonically_increasing_id()
    placed = sources.orderBy(F.col("source").asc_nulls_last()).withColumn("_id", ids).checkpoint()
    placed = placed.withColumn("_part", F.shiftright("_id", 33)).withColumn("_row", F.col("_id").bitwiseAND((1 << 33) - 1))
    parts = placed.groupBy("_part").agg(F.count("_id").alias("_n"))
    before = parts.alias("a").join(parts.alias("b"), F.col("b._part") < F.col("a._part"), "left").groupBy("a._part").agg(
        F.coalesce(F.sum("b._n"), F.lit(0)).alias("_before"))
    return placed.join(before, "_part").select(*sources.columns, (F.col("_before") + F.col("_row")).alias("position"))


def targets(sources: DataFrame, max_repeats: float) -> DataFrame:
    """Targets of (source, source_size, weight): shares of the whole by weight, capped, the excess reshared by weight.

    Each round fixes the sources above their cap; the level of the others can only rise, so the rounds end.
    """
    cap = F.col("source_size") * max_repeats
    known = sources.withColumn("capped", F.lit(False)).checkpoint()
    total = known.agg(F.sum("source_size")).first()[0] or 0
    while True:
        capped, weight = known.agg(F.sum(F.when(F.col("capped"), cap)), F.sum(F.when(~F.col("capped"), F.col("weight")))).first()
        level = (total - (capped or 0)) / weight if weight else 0.0
        over = ~F.col("capped") & (F.col("weight") * level > cap)
        if not known.where(over).take(1):
            return known.withColumn("target", F.when(F.col("capped"), cap).otherwise(F.col("weight") * level).cast("double")).drop("capped")
        known = known.withColumn("capped", F.col("capped") | over).checkpoint()


def mix_sources(documents: DataFrame, weights: tuple[float, ...] = (1.0, 2.0, 3.0), max_repeats: float = 3.0,
                seed: int = 17) -> DataFrame:
    """Documents with `size`, `source_size`, `target` (of the source) and `copies`, how often the mix takes them.

    Sources in order of code point get the weights in turn.
    """
    space = Workspace(documents.sparkSession, "mixing")
    sized = space.write(documents.select("source", "doc_id", word_count().alias("size")), "sized")
    sizes = space.write(sized.groupBy("source").agg(F.sum("size").alias("source_size")), "sizes")
    given = F.array(*[F.lit(float(w)) for w in weights])
    weighed = numbered(sizes).withColumn("weight", F.element_at(given, (F.col("position") % len(weights) + 1).cast("int")))
    rates = space.write(targets(weighed, max_repeats).select(
        F.col("source").alias("_source"), "source_size", "target",
        F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0).alias("_rate")), "rates")
    fraction = F.col("_rate") - F.floor("_rate")
    room = F.greatest(F.col("target"), F.col("source_size") / 100)
    large = F.col("size") * LARGE > room

    def uniform(*by: str) -> Column:
        return F.pmod(F.xxhash64(F.lit(seed), *by), F.lit(1 << 52)) / float(1 << 52)

    band = F.ceil(F.log2(F.greatest(F.col("size"), F.lit(1))))
    draws = F.floor(room / (DRAW * F.pow(F.lit(2.0), band)))
    draw = F.when(draws > 1, (band + 1) * (1 << 40) + F.floor(uniform("doc_id", "size") * draws)).otherwise(0)
    place = F.row_number().over(Window.partitionBy("_source", "_draw").orderBy(F.desc("size"), "doc_id"))
    start = uniform("_source", "_draw")
    drawn = space.write(
        sized.join(rates, sized["source"].eqNullSafe(rates["_source"])).where(large).withColumn("_draw", draw).withColumn("_place", place)
        .where(F.floor(fraction * F.col("_place") + start) > F.floor(fraction * (F.col("_place") - 1) + start))
        .groupBy(F.col("_source").alias("_drawn_source"), F.col("_draw").alias("_drawn_in")).agg(F.collect_set("doc_id").alias("_drawn")), "drawn")
    more = F.when(large, F.coalesce(F.array_contains("_drawn", F.col("doc_id")), F.lit(False))).otherwise(uniform("doc_id") < fraction)
    rows = documents.select(F.struct("*").alias("document")).select(
        "document", "document.doc_id", "document.source", word_count("document.text").alias("size"))
    rated = rows.join(rates, rows["source"].eqNullSafe(rates["_source"]), "left").withColumn("_draw", draw)
    return rated.join(drawn, rated["_source"].eqNullSafe(drawn["_drawn_source"]) & (rated["_draw"] == drawn["_drawn_in"]), "left").select(
        *[F.col(f"document.`{c}`") for c in documents.columns if c not in RESULTS],
        "size", "source_size", "target", (F.floor("_rate") + more.cast("long")).alias("copies"))


def repeat_documents(mixed: DataFrame) -> DataFrame:
    """Every document as many times as the mix takes it, without the columns of the decision."""
    return mixed.where(F.col("copies") > 0).select(
        F.explode(F.array_repeat(F.struct(*without(mixed, *RESULTS)), F.col("copies").cast("int"))).alias("document")).select("document.*")


def source_mixing(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per document: its size, its source's size and target, and the words the mix takes from it."""
    mixed = mix_sources(read_table(spark, sf_dir, "documents").select("doc_id", "text", "source"))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "source")
