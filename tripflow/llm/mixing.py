"""Mixing sources to target weights, in fixed-length blocks of words.

Each source's texts are laid end to end and cut into blocks of `block_words` words. The mix has as many
block slots as the targets ask for, dealt to output shards at random: how many slots of a source land in a
shard is a multinomial draw, conditioned on the sums, so that every source still meets its target over the
whole mix. A source's slots run through a pseudorandom permutation of its block numbers, again and again
if it is repeated, and blocks are joined by number.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from tripflow.llm.tables import read_table, written

WORD = r"[^\x20\x09-\x0D]+"
_ROUNDS = 12
_SLOT_RUN = 1 << 14


def permuted(index: Column, size: Column, seed: Column) -> Column:
    """A pseudorandom permutation of 0 to size - 1 (a swap-or-not shuffle), the same on every run."""

    def swap(at: Column, turn: Column) -> Column:
        partner = F.pmod(F.xxhash64(seed, turn) - at, size)
        return F.when(F.xxhash64(seed, turn, F.greatest(at, partner)) % 2 == 0, partner).otherwise(at)

    return F.aggregate(F.sequence(F.lit(1), F.lit(_ROUNDS)), index.cast("long"), swap)


def source_targets(sizes: DataFrame, weights: Sequence[float], max_repeats: float) -> DataFrame:
    """Adds `target` to (key, source, source_size): its share of all words by weight.

    Sources in code point order, null last, take the weights in turn. A target stops at `max_repeats` times
    its source's size; what is over goes to the others by weight until none is above. Sources fill up in
    order of size over weight, so the number of full ones is found from running sums, not by repetition.
    """
    by_name = Window.orderBy(F.col("source").isNull(), "source")
    turn = (F.row_number().over(by_name) - 1) % len(weights)
    ranked = sizes.withColumn("weight", F.element_at(F.array(*map(F.lit, map(float, weights))), (turn + 1).cast("int")))
    empty = F.col("source_size") == 0
    ranked = ranked.withColumn("weight", F.when(empty, 0.0).otherwise(F.col("weight")))
    ratio = F.when(empty, float("inf")).otherwise(F.col("source_size") / F.col("weight"))
    everything = Window.partitionBy()
    before = Window.orderBy(ratio, F.col("source").isNull(), "source").rowsBetween(Window.unboundedPreceding, -1)
    left_words = F.sum("source_size").over(everything) - max_repeats * F.coalesce(F.sum("source_size").over(before), F.lit(0))
    left_weight = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    level = ranked.withColumn("level", F.when(~empty, left_words / left_weight))
    full = F.col("level") * F.col("weight") > max_repeats * F.col("source_size")
    open_level = F.max(F.when(~full, F.col("level"))).over(everything)
    target = F.when(empty, 0.0).when(full, max_repeats * F.col("source_size")).otherwise(open_level * F.col("weight"))
    return level.withColumn("target", target.cast("double")).select("key", "source", "source_size", "target")


class Mix:
    """The mix of `docs`: `pieces` has each text's part of every block and how often it is taken, and `slots`
    the order of blocks in the output shards.

    A null text has no words, a null source is a source of its own, rows that repeat an id are placed each
    on their own, and other columns are not read. An empty table gives an empty mix.
    """

    def __init__(
        self,
        docs: DataFrame,
        weights: Sequence[float] = (5, 2, 1),
        max_repeats: int = 3,
        block_words: int = 32,
        shard_blocks: int = 32_768,
        groups: int = 1024,
        seed: int = 17,
        id_col: str = "doc_id",
        text_col: str = "text",
        source_col: str = "source",
    ):
        self.block_words, self.shard_blocks, self.seed = block_words, shard_blocks, seed
        sized = written(
            docs.select(
                F.col(id_col).alias("id"),
                # Joins need a key without nulls.
                F.concat(F.lit("="), source_col).alias("key"),
                F.coalesce(F.regexp_count(text_col, F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
                F.xxhash64(F.lit(seed), id_col, text_col).alias("order"),
            )
            .na.fill("", ["key"])
            .withColumn("group", F.pmod(F.xxhash64("order"), F.lit(groups)).cast("int")),
            "mix-sizes",
        )
        # Running sums in two steps, so that no task holds a whole source.
        sums = sized.groupBy("key", "group").agg(F.sum("size").alias("words"))
        earlier = Window.partitionBy("key").orderBy("group").rowsBetween(Window.unboundedPreceding, -1)
        starts = sums.select("key", "group", F.coalesce(F.sum("words").over(earlier), F.lit(0)).alias("group_start"))
        within = Window.partitionBy("key", "group").orderBy("order", "id").rowsBetween(Window.unboundedPreceding, -1)
        #: Each row with the number of its first word in its source.
        self.placed = (
            sized.withColumn("inside", F.coalesce(F.sum("size").over(within), F.lit(0)))
            .join(starts, ["key", "group"])
            .select("id", "key", "size", "order", (F.col("group_start") + F.col("inside")).alias("start"))
        )
        in_order = Window.orderBy(F.col("source").isNull(), "source")
        share = F.col("target") * F.col("n_blocks") / F.col("source_size")
        self.sources = written(
            source_targets(
                sums.groupBy("key")
                .agg(F.sum("words").alias("source_size"))
                .withColumn("source", F.when(F.col("key") != "", F.substr("key", F.lit(2)))),
                weights,
                max_repeats,
            )
            .withColumn("n_blocks", F.ceil(F.col("source_size") / block_words).cast("long"))
            .withColumn("n_slots", F.when(F.col("source_size") > 0, F.round(share)).otherwise(0).cast("long"))
            .withColumn("first_slot", F.sum("n_slots").over(in_order) - F.col("n_slots"))
            .withColumn("all_slots", F.sum("n_slots").over(Window.partitionBy())),
            "mix-sources",
        )

    def slots(self) -> DataFrame:
        """(key, block, lap, shard, place): the blocks of each output shard in order; `lap` counts repeats."""
        runs = self.sources.where("n_slots > 0").withColumn(
            "first", F.explode(F.sequence(F.lit(0).cast("long"), F.col("n_slots") - 1, F.lit(_SLOT_RUN).cast("long")))
        )
        last = F.least(F.col("first") + (_SLOT_RUN - 1), F.col("n_slots") - 1)
        # Few rows that grow by thousands: a given number of partitions keeps Spark from merging them into one.
        tasks = int(runs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        slots = runs.repartition(tasks, "key", "first").withColumn("slot", F.explode(F.sequence("first", last)))
        slots = slots.withColumn("lap", F.floor(F.col("slot") / F.col("n_blocks")))
        at = permuted(F.col("first_slot") + F.col("slot"), F.col("all_slots"), F.lit(self.seed))
        own_seed = F.xxhash64(F.lit(self.seed), "key", "lap")
        return slots.select(
            "key",
            permuted(F.col("slot") % F.col("n_blocks"), F.col("n_blocks"), own_seed).alias("block"),
            "lap",
            F.floor(at / self.shard_blocks).alias("shard"),
            (at % self.shard_blocks).alias("place"),
        )

    def pieces(self) -> DataFrame:
        """(key, start, from_word, words, times): the part of a text in each block, and how often the mix has
        it. `key` and `start` name the text; `from_word` counts from 0 inside it."""
        width, start, size = F.lit(self.block_words), F.col("start"), F.col("size")
        covered = self.placed.where("size > 0").select(
            "key", "start", "size", F.explode(F.sequence(F.floor(start / width), F.floor((start + size - 1) / width))).alias("block")
        )
        times = self.slots().groupBy("key", "block").agg(F.count("*").alias("times"))
        first = F.greatest(F.col("block") * width - start, F.lit(0))
        end = F.least((F.col("block") + 1) * width - start, size)
        # Both sides grow with the corpus, so neither may be broadcast.
        return covered.join(times.hint("merge"), ["key", "block"]).select(
            "key", "start", first.alias("from_word"), (end - first).alias("words"), "times"
        )

    def taken(self) -> DataFrame:
        """One row per row of the documents: id, source, size, source_size, target and taken, in words."""
        taken = self.pieces().groupBy("key", "start").agg(F.sum(F.col("words") * F.col("times")).alias("taken"))
        # Texts without words share a start with the next one; size > 0 keeps them apart.
        own = taken.withColumn("has_words", F.lit(True))
        return (
            self.placed.withColumn("has_words", F.col("size") > 0)
            .join(own.hint("merge"), ["key", "start", "has_words"], "left")
            .join(self.sources, "key")
            .select("id", "source", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).cast("long").alias("taken"))
        )

    def texts(self, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
        """The rows of `docs` with the words that the mix takes of their texts, white space and all.

        Each unbroken run of taken words gives a row, so that no row joins words with a gap between them. Words
        that are taken again give further rows; a text that isn't taken gives none.
        """
        taken = self.pieces().groupBy("key", "start").agg(F.sort_array(F.collect_list(F.struct("from_word", "words", "times"))).alias("taken"))
        rows = self.placed.where("size > 0").join(taken, ["key", "start"]).select("order", "taken").dropDuplicates(["order"])
        words = F.regexp_extract_all(text_col, F.lit(WORD + r"[\x20\x09-\x0D]*"), F.lit(0))

        def runs(lap: Column) -> Column:
            """Where runs of blocks taken at least `lap` times start and end: at the bounds that no two blocks share."""
            blocks = F.filter("taken", lambda p: p["times"] >= lap)
            starts, ends = blocks["from_word"], F.transform(blocks, lambda p: p["from_word"] + p["words"])
            return F.arrays_zip(F.array_except(starts, ends).alias("start"), F.array_except(ends, starts).alias("end"))

        laps = F.sequence(F.lit(1).cast("long"), F.array_max("taken.times"))
        cut = lambda all_words, run: F.array_join(F.slice(all_words, (run["start"] + 1).cast("int"), (run["end"] - run["start"]).cast("int")), "")
        # The array of one array has a text split into words once, not for each run.
        pieces = F.flatten(F.transform(F.array(words), lambda all_words: F.transform(F.flatten(F.transform(laps, runs)), lambda run: cut(all_words, run))))
        return (
            docs.withColumn("order", F.xxhash64(F.lit(self.seed), id_col, text_col))
            .join(rows, "order")
            .withColumn(text_col, F.explode(pieces))
            .select(*docs.columns)
        )


def document_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many words of each document the mix of all sources takes, at weights 5, 2 and 1 in turn."""
    mix = Mix(read_table(spark, base_dir, "documents"))
    return mix.taken().select(F.col("id").alias("doc_id"), "size", "source_size", "target", "taken", "source")
