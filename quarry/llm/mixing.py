"""Mix sources to target weights.

The words of each source are packed into blocks of a fixed length. The mix draws blocks:
each draw of a source falls into an output shard at random, so the shards' source counts
are multinomial, and takes the block that a pseudorandom permutation of the source's
block numbers gives for it. Blocks then join the draws by source and number. Every number
comes from sums and hashes of the rows, so a rerun gives the same mix.

Everything is made of DataFrame functions. A source of any size is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.session import shared_dir

BLOCK_WORDS = 64
SHARD_BLOCKS = 1 << 14
WEIGHTS = (1, 2, 3)
MOST_REPEATS = 3
SEED = 7
_BUCKET_ROWS = 5000  # documents whose places are summed up in one task
_DRAWS = 1 << 14  # draws that come from one row
_WALK = 64  # steps after which a block number is found but for one draw in 2 to the power of 64


def word_list(text: Column) -> Column:
    """The runs of anything but ASCII white space; none for NULL."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+"), "")


def word_count(text: Column) -> Column:
    """The length of ``word_list``, found without making the list."""
    return F.regexp_count(F.coalesce(text, F.lit("")), F.lit(r"[^\x20\x09-\x0D]+")).cast("long")


def permuted(number: Column, n: Column, *key: Column) -> Column:
    """The place of ``number``, from 0 to n - 1, in a pseudorandom permutation of these numbers; each key gives another one.

    Odd factors, sums and shifted bits permute the numbers of a fixed count of bits. A place outside the range is
    permuted again until it falls inside, which keeps the whole a permutation.
    """
    bits = F.length(F.bin(n - 1))
    mask = F.pow(F.lit(2), bits).cast("long") - 1

    def draw(i: int) -> Column:
        return F.pmod(F.xxhash64(F.lit(SEED), F.lit(i), *key), F.lit(1 << 22))  # small enough for products of 40-bit numbers

    # Bound once, as fields of a variable, and not worked out again at every step.
    fixed = F.struct(mask.alias("mask"), F.floor((bits + 1) / 2).cast("int").alias("half"), n.cast("long").alias("n"),
                     *((draw(i) * 2 + 1).alias(f"factor{i}") for i in (0, 1)), *(draw(i + 2).alias(f"term{i}") for i in (0, 1)))

    def step(x: Column, f: Column, i: int) -> Column:
        x = (x * f[f"factor{i}"] + f[f"term{i}"]).bitwiseAND(f["mask"])
        return F.transform(F.array(x), lambda y: y.bitwiseXOR(F.call_function("shiftright", y, f["half"])))[0]

    def walk(f: Column) -> Column:
        start = F.struct(number.cast("long").alias("x"), F.lit(False).alias("found"))
        def on(state: Column, _: Column) -> Column:
            x = step(step(state["x"], f, 0), f, 1)
            return F.when(state["found"], state).otherwise(F.transform(F.array(x), lambda y: F.struct(y.alias("x"), (y < f["n"]).alias("found")))[0])
        return F.aggregate(F.sequence(F.lit(1), F.lit(_WALK)), start, on)["x"]

    return F.transform(F.array(fixed), walk)[0]


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, most_repeats: int = MOST_REPEATS) -> DataFrame:
    """For each (source, source_size): its number by name, NULL last, and its target.

    The weights repeat in that order. Together the targets equal all sizes. A target stops
    at ``most_repeats`` times its source's size, and what it leaves goes to the others by
    weight. With the sources sorted by limit per weight, those at their limit come first:
    a source is at its limit if giving all later ones the same amount per weight fits.
    One row per source is all that is ever sorted here.
    """
    number = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.col("source_no") % len(weights) + 1).cast("int"))
    by_limit = Window.orderBy("limit_per_weight", "source_no")
    everything = Window.partitionBy()
    limited = F.col("limits_so_far") + F.col("limit_per_weight") * (F.col("all_weights") - F.col("weights_so_far"))
    return (sizes.withColumn("source_no", number).withColumn("weight", weight)
            .withColumn("limit", F.col("source_size") * most_repeats)
            .withColumn("limit_per_weight", F.col("limit") / F.col("weight"))
            .withColumn("limits_so_far", F.sum("limit").over(by_limit))
            .withColumn("weights_so_far", F.sum("weight").over(by_limit))
            .withColumn("all_weights", F.sum("weight").over(everything))
            .withColumn("total", F.sum("source_size").over(everything))
            .withColumn("at_limit", limited <= F.col("total"))
            .withColumn("left", F.col("total") - F.sum(F.when(F.col("at_limit"), F.col("limit")).otherwise(0)).over(everything))
            .withColumn("left_weight", F.sum(F.when(F.col("at_limit"), 0).otherwise(F.col("weight"))).over(everything))
            .withColumn("target", F.when(F.col("at_limit"), F.col("limit").cast("double"))
                        .otherwise(F.col("left") * F.col("weight") / F.col("left_weight")))
            .select("source", "source_no", "source_size", "target"))


def plan_mix(docs: DataFrame, block_words: int = BLOCK_WORDS) -> tuple[DataFrame, DataFrame]:
    """Where each document lies among its source's words, and what the mix draws from each source.

    The first table has the documents' columns and ``mix_size``, ``mix_source_no`` and
    ``mix_start``; the second one row per source.
    """
    shared_dir(docs.sparkSession)
    buckets = 1 + docs.count() // _BUCKET_ROWS
    sized = docs.withColumn("mix_size", word_count(F.col("text"))) \
        .withColumn("mix_bucket", F.pmod(F.xxhash64("doc_id"), F.lit(buckets)))
    sums = sized.groupBy("source", "mix_bucket").agg(F.sum("mix_size").alias("size")).checkpoint()
    blocks = F.ceil(F.col("source_size") / block_words)
    draws = F.when(F.col("blocks") > 0, F.least(F.round(F.col("target") * F.col("blocks") / F.col("source_size")).cast("long"),
                                                F.col("blocks") * MOST_REPEATS)).otherwise(F.lit(0).cast("long"))
    sources = (source_targets(sums.groupBy("source").agg(F.sum("size").alias("source_size")))
               .withColumn("blocks", blocks).withColumn("draws", draws)
               .withColumn("shards", F.ceil(F.sum("draws").over(Window.partitionBy()) / SHARD_BLOCKS)).checkpoint())
    before = F.sum("size").over(Window.partitionBy("source").orderBy("mix_bucket")) - F.col("size")
    places = (sums.withColumn("mix_before", before).alias("a")
              .join(sources.alias("b"), F.col("a.source").eqNullSafe(F.col("b.source")))
              .select(F.col("a.source").alias("mix_source"), F.col("mix_bucket").alias("mix_place"), "mix_before",
                      F.col("source_no").alias("mix_source_no")).checkpoint())
    inside = Window.partitionBy("mix_source_no", "mix_bucket").orderBy("doc_id", "mix_text_hash") \
        .rowsBetween(Window.unboundedPreceding, 0)
    placed = (sized.withColumn("mix_text_hash", F.xxhash64("text"))
              .join(places, F.col("source").eqNullSafe(F.col("mix_source")) & (F.col("mix_bucket") == F.col("mix_place")))
              .withColumn("mix_start", F.col("mix_before") + F.sum("mix_size").over(inside) - F.col("mix_size")))
    return placed.select(*docs.columns, "mix_size", "mix_source_no", "mix_start"), sources


def _draws(sources: DataFrame) -> DataFrame:
    """One row per draw: source_no, copy, block and shard."""
    last = lambda n: (F.col(n) - 1).cast("long")
    number = F.col("run") * _DRAWS + F.col("step")
    return (sources.filter("draws > 0")
            .withColumn("run", F.explode(F.sequence(F.lit(0).cast("long"), F.floor(last("draws") / _DRAWS))))
            .repartition(int(sources.sparkSession.conf.get("spark.sql.shuffle.partitions")), "source_no", "run")
            .withColumn("step", F.explode(F.sequence(F.lit(0).cast("long"), F.least(
                F.lit(_DRAWS - 1).cast("long"), last("draws") - F.col("run") * _DRAWS))))
            .withColumn("copy", F.floor(number / F.col("blocks")))
            .withColumn("block", permuted(number % F.col("blocks"), F.col("blocks"), F.col("source_no"), F.col("copy")))
            .select("source_no", "copy", "block",
                    F.pmod(F.xxhash64(F.lit(SEED), "source_no", number), F.col("shards")).alias("shard")))


def _taken(placed: DataFrame, sources: DataFrame, block_words: int) -> DataFrame:
    """The parts of documents that the drawn blocks hold: one row per draw and document, from word ``first_word`` on."""
    end = F.col("mix_start") + F.col("mix_size")
    first, last = (F.floor(x / block_words) for x in (F.col("mix_start"), end - 1))
    start = F.greatest(F.col("block") * block_words, F.col("mix_start"))
    parts = (placed.filter("mix_size > 0").withColumn("block", F.explode(F.sequence(first, last)))
             .withColumn("first_word", start - F.col("mix_start"))
             .withColumn("n_words", F.least((F.col("block") + 1) * block_words, end) - start)
             .withColumnRenamed("mix_source_no", "source_no"))
    # The draws grow with the corpus, though Spark takes them for few.
    return parts.join(_draws(sources).hint("merge"), ["source_no", "block"])


def mixed_blocks(docs: DataFrame, block_words: int = BLOCK_WORDS) -> DataFrame:
    """The mix itself, one row per drawn block and document in it.

    ``shard`` is the output shard; (``source_no``, ``copy``, ``block``) names the draw, and
    the rows of a draw in the order of ``mix_start`` make up its text. ``text`` is the
    document's part, from word ``first_word`` on, joined by spaces.
    """
    taken = _taken(*plan_mix(docs.select("doc_id", "text", "source"), block_words), block_words)
    part = F.array_join(F.slice(word_list(F.col("text")), (F.col("first_word") + 1).cast("int"), F.col("n_words").cast("int")), " ")
    return taken.select("shard", "source_no", "copy", "block", "mix_start", "doc_id", "first_word", "n_words", part.alias("text"))


def mixed_documents(docs: DataFrame, block_words: int = BLOCK_WORDS) -> DataFrame:
    """The mix as documents with the same columns: one row for each time a document is taken, with the words taken.

    A text taken whole stays exactly as it is; of a part, words are joined by spaces. A
    document may come up to MOST_REPEATS times, under the same doc_id. Those without words,
    NULL texts included, are in no block and so not in the mix.
    """
    placed, sources = plan_mix(docs, block_words)
    keys = ["mix_source_no", "mix_start"]
    parts = _taken(placed.select(*keys, "mix_size"), sources, block_words).groupBy("source_no", "mix_start", "copy") \
        .agg(F.sort_array(F.collect_list(F.struct("first_word", "n_words"))).alias("mix_parts"), F.sum("n_words").alias("mix_taken")) \
        .withColumnRenamed("source_no", "mix_source_no").drop("copy")
    # The words are a variable, so that the text is split once and not for every part.
    words = F.flatten(F.flatten(F.transform(F.array(word_list(F.col("text"))), lambda words: F.transform("mix_parts", lambda p: F.slice(
        words, (p["first_word"] + 1).cast("int"), p["n_words"].cast("int"))))))
    text = F.when(F.col("mix_taken") == F.col("mix_size"), F.col("text")).otherwise(F.array_join(words, " "))
    return (placed.filter("mix_size > 0").join(parts, keys).withColumn("text", text).select(*docs.columns))


def mix_report(docs: DataFrame, block_words: int = BLOCK_WORDS) -> DataFrame:
    """Per document: doc_id, size, source_size, its source's target, and the words that the mix takes from it.

    A document without words has size 0 and gives nothing. Rows that repeat a doc_id count
    on their own. A NULL source is a source of its own, the last one by name.
    """
    placed, sources = plan_mix(docs.select("doc_id", "text", "source"), block_words)
    taken = _taken(placed, sources, block_words).groupBy("source_no", "mix_start").agg(F.sum("n_words").alias("taken")) \
        .select(F.col("source_no").alias("taken_no"), F.col("mix_start").alias("taken_start"), "taken")
    same = (F.col("mix_source_no") == F.col("taken_no")) & (F.col("mix_start") == F.col("taken_start")) & (F.col("mix_size") > 0)
    return (placed.drop("source").join(sources, F.col("mix_source_no") == F.col("source_no")).join(taken, same, "left")
            .select("doc_id", F.col("mix_size").alias("size"), "source_size", "target",
                    F.coalesce("taken", F.lit(0).cast("long")).alias("taken")))


def document_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many words of each document a mix with source weights 1, 2 and 3 takes."""
    return mix_report(spark.read.parquet(f"{sf_dir}/documents.parquet"))
