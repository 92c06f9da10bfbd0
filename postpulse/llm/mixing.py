"""Mix sources to target weights by drawing fixed-length blocks.

The words of each source are packed, document after document, into blocks of
``BLOCK_WORDS``. The mix is a row of slots. Each slot falls into one output shard
drawn at random, so a shard's counts by source are a multinomial draw, while each
source keeps its exact total. A pseudorandom permutation of each source's block
numbers says which block a slot takes, and the blocks are joined by number. All
draws are hashes, so a rerun gives the same mix.

``mixed_blocks`` returns the shards with their blocks, to write as they are;
``mixed_documents`` returns the same words as parts of documents, and ``mix`` only
counts them.

Everything is a DataFrame operation. Positions within a source come from sums over
``PARTS`` parts of it, so no task sees a whole source.

Null sources are one source of their own, and null texts are empty. Documents
without words are never taken. Repeated rows are packed like any other. An empty
table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postpulse.llm.tables import NOT_WHITE_SPACE, WHITE_SPACE, stored, whole_text

BLOCK_WORDS = 128
#: Weights by the order of the sources' names, repeating.
WEIGHTS = (3, 1, 2)
#: Words in the mix, as a multiple of those in the corpus.
TOTAL = 1.5
#: Most times a source may be used.
MOST_REPEATS = 2
SHARDS = 64
#: Parts of a source whose positions are found apart from each other.
PARTS = 1024
#: Slots made from one row.
_SLOTS = 1 << 16
#: Steps of the permutations. They are prime, so each visits every block of a
#: source unless it divides the number of blocks; such a step is passed over.
_STEPS = (15485863, 15485867, 15485917, 15485927)


def word_count(text: Column) -> Column:
    return F.regexp_count(text, F.lit(f"{NOT_WHITE_SPACE}+")).cast("long")


def source_targets(sizes: DataFrame, weights=WEIGHTS, total: float = TOTAL, most: float = MOST_REPEATS) -> DataFrame:
    """The words that the mix takes of each source.

    ``sizes`` has ``source`` and ``source_size``; the result adds ``target``. The
    sources share ``total`` times all words by weight. None goes above ``most``
    times its own size, and the others share what it leaves. One row per source
    is ordered in one task.
    """
    ordered = Window.orderBy(F.col("source").isNull(), "source")
    turn = (F.row_number().over(ordered) - 1) % len(weights)
    all_rows = Window.partitionBy()
    by_level = Window.orderBy("level", F.col("source").isNull(), "source").rowsBetween(Window.unboundedPreceding, -1)
    weight = F.element_at(F.array(*map(F.lit, weights)), turn + 1).cast("double")
    return (
        sizes.withColumn("weight", weight).filter("source_size > 0")  # sources without words have their turn too
        .withColumn("most", F.lit(most) * F.col("source_size"))
        .withColumn("level", F.col("most") / F.col("weight"))
        # Words per weight if all sources of a lower level are at their most; the right share is the largest of these.
        .withColumn("share", (
            F.lit(total) * F.sum("source_size").over(all_rows) - F.coalesce(F.sum("most").over(by_level), F.lit(0.0))
        ) / (F.sum("weight").over(all_rows) - F.coalesce(F.sum("weight").over(by_level), F.lit(0.0))))
        .withColumn("target", F.least(F.col("most"), F.col("weight") * F.max("share").over(all_rows)))
        .select("source", "source_size", "target")
        .unionByName(sizes.filter("source_size = 0").select("source", "source_size", F.lit(0.0).alias("target")))
    )


def draw_slots(targets: DataFrame, block_words: int = BLOCK_WORDS, shards: int = SHARDS, seed: int = 0) -> DataFrame:
    """The slots of the mix: ``source, slot, shard`` and the ``block`` it takes."""
    step = F.filter(F.array(*(F.lit(s).cast("long") for s in _STEPS)), lambda s: F.col("blocks") % s != 0)
    turn = F.pmod(F.xxhash64("source", F.lit(seed)), F.size(step)).cast("int")
    return (
        targets.filter("source_size > 0")
        .withColumn("blocks", F.ceil(F.col("source_size") / block_words))
        .withColumn("slots", F.round(F.col("target") / F.col("source_size") * F.col("blocks")).cast("long"))
        .filter("slots > 0")
        .select("source", "blocks", "slots", F.element_at(step, turn + 1).alias("step"),
                F.pmod(F.xxhash64(F.lit(seed), "source"), "blocks").alias("first"),
                F.explode(F.sequence(F.lit(0).cast("long"), F.col("slots") - 1, F.lit(_SLOTS).cast("long"))).alias("from"))
        .repartition("source", "from")
        .withColumn("slot", F.explode(F.sequence("from", F.least(F.col("from") + _SLOTS, F.col("slots")) - 1)))
        .select("source", "slot", F.pmod(F.xxhash64("source", "slot", F.lit(seed)), F.lit(shards)).alias("shard"),
                ((F.col("slot") % F.col("blocks") * F.col("step") + F.col("first")) % F.col("blocks")).alias("block"))
    )


def shard_counts(slots: DataFrame) -> DataFrame:
    """How many blocks of each source every shard takes."""
    return slots.groupBy("shard", "source").agg(F.count("*").alias("blocks"))


def _packed(docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Every document's place in its source, and the sizes of the sources."""
    rows = stored(
        docs.select("doc_id", "source", word_count(whole_text()).alias("size"), F.xxhash64(whole_text()).alias("text_hash"),
                    F.monotonically_increasing_id().alias("row"))
        .withColumn("part", F.pmod(F.xxhash64("doc_id", "text_hash"), F.lit(PARTS))),
        "document-sizes",
    )
    parts = rows.groupBy("source", "part").agg(F.sum("size").alias("part_size"))
    sizes = stored(parts.groupBy("source").agg(F.sum("part_size").alias("source_size")), "source-sizes")
    before = Window.partitionBy("source").orderBy("part")
    parts = parts.select(F.col("source").alias("in_source"), F.col("part").alias("in_part"),
                         (F.sum("part_size").over(before) - F.col("part_size")).alias("part_start"))
    within = Window.partitionBy("source", "part").orderBy("doc_id", "text_hash", "row").rowsBetween(Window.unboundedPreceding, 0)
    placed = (
        rows.withColumn("end", F.sum("size").over(within))
        .join(parts, F.col("source").eqNullSafe(F.col("in_source")) & (F.col("part") == F.col("in_part")))
        .select("row", "doc_id", "source", "text_hash", "size", (F.col("part_start") + F.col("end") - F.col("size")).alias("start"))
    )
    return placed, sizes


def _taken_pieces(placed: DataFrame, slots: DataFrame, block_words: int) -> DataFrame:
    """The piece of each document that lies in each of its blocks (``first_word``,
    ``words``), and how many ``times`` the mix takes that block."""
    times = slots.groupBy("source", "block").agg(F.count("*").alias("times"))
    # The table of blocks grows with the corpus, so it is merged and never broadcast.
    times = times.select(F.col("source").alias("in_source"), F.col("block").alias("in_block"), "times").hint("merge")
    end = F.col("start") + F.col("size")
    blocks = F.when(F.col("size") > 0, F.sequence(F.floor(F.col("start") / block_words), F.floor((end - 1) / block_words)))
    low = F.greatest(F.col("start"), F.col("block") * block_words)
    return (
        placed.withColumn("block", F.explode_outer(blocks))
        .withColumn("first_word", low - F.col("start"))
        .withColumn("words", F.least(end, (F.col("block") + 1) * block_words) - low)
        .join(times, F.col("source").eqNullSafe(F.col("in_source")) & (F.col("block") == F.col("in_block")), "left")
        .drop("in_source", "in_block")
        .withColumn("times", F.coalesce("times", F.lit(0)))
    )


def mix(docs: DataFrame, weights=WEIGHTS, total: float = TOTAL, most: float = MOST_REPEATS,
        block_words: int = BLOCK_WORDS, shards: int = SHARDS, seed: int = 0) -> DataFrame:
    """How many words the mix takes of every document.

    Returns ``doc_id, source, size, source_size, target`` (of the source, in words)
    and ``taken`` (words, repeats counted). Other columns are ignored.
    """
    placed, sizes = _packed(docs)
    targets = stored(source_targets(sizes, weights, total, most), "source-targets")
    pieces = _taken_pieces(placed, draw_slots(targets, block_words, shards, seed), block_words)
    taken = pieces.groupBy("row", "doc_id", "source", "size").agg(F.coalesce(F.sum(F.col("words") * F.col("times")), F.lit(0)).alias("taken"))
    targets = targets.withColumnRenamed("source", "in_source")
    return taken.join(targets, F.col("source").eqNullSafe(F.col("in_source"))).select(
        "doc_id", "source", "size", "source_size", "target", "taken"
    )


def mixed_blocks(docs: DataFrame, weights=WEIGHTS, total: float = TOTAL, most: float = MOST_REPEATS,
                 block_words: int = BLOCK_WORDS, shards: int = SHARDS, seed: int = 0) -> DataFrame:
    """The output shards: a row for every slot of the mix, with the block it takes.

    Returns ``shard, source, slot, block`` and ``pieces``: ``doc_id, first_word, text``
    of each document that the block holds words of, in their packed order. A piece has
    the white space that follows its words. ``shard_counts`` of the slots tells how many
    blocks of each source a shard has.
    """
    placed, sizes = _packed(docs)
    targets = stored(source_targets(sizes, weights, total, most), "source-targets")
    key = F.struct("doc_id", "source", "text_hash").alias("key")
    texts = (
        docs.select("doc_id", "source", F.xxhash64(whole_text()).alias("text_hash"), "text").select(key, "text")
        .dropDuplicates(["key"]).withColumnRenamed("key", "text_key")
    )
    words = F.regexp_extract_all("text", F.lit(f"{NOT_WHITE_SPACE}+{WHITE_SPACE}*"), F.lit(0))
    end = F.col("start") + F.col("size")

    def cut(words: Column) -> Column:
        def piece(block: Column) -> Column:
            low = F.greatest(F.col("start"), block * block_words)
            n = F.least(end, (block + 1) * block_words) - low
            text = F.array_join(F.slice(words, (low - F.col("start") + 1).cast("int"), n.cast("int")), "")
            return F.struct(block.alias("block"), low.alias("low"), (low - F.col("start")).alias("first_word"), text.alias("text"))

        return F.transform(F.sequence(F.floor(F.col("start") / block_words), F.floor((end - 1) / block_words)), piece)

    placed = placed.filter("size > 0").select("*", key)
    blocks = (
        placed.join(texts, placed["key"].eqNullSafe(texts["text_key"]))
        # The words are an array of one, so that the text is split once and not for each block.
        .select("doc_id", F.col("source").alias("in_source"), F.explode(F.transform(F.array(words), cut)[0]).alias("piece"))
        .groupBy("in_source", F.col("piece.block").alias("in_block"))
        .agg(F.sort_array(F.collect_list(F.struct("piece.low", "doc_id", "piece.first_word", "piece.text"))).alias("pieces"))
        .hint("merge")
    )
    slots = draw_slots(targets, block_words, shards, seed)
    pieces = F.transform("pieces", lambda p: F.struct(p["doc_id"].alias("doc_id"), p["first_word"].alias("first_word"), p["text"].alias("text")))
    return slots.join(blocks, F.col("source").eqNullSafe(F.col("in_source")) & (F.col("block") == F.col("in_block"))).select(
        "shard", "source", "slot", "block", pieces.alias("pieces"))


def _runs(pieces: Column) -> Column:
    """The unbroken runs (``first_word``, ``words``) of a document's pieces, for each time they are taken."""
    def end(piece: Column) -> Column:
        return piece["first_word"] + piece["words"]

    def of_chosen(chosen: Column) -> Column:
        firsts = F.filter(chosen, lambda p, i: ~end(F.get(chosen, i - 1)).eqNullSafe(p["first_word"]))
        lasts = F.filter(chosen, lambda p, i: ~F.get(chosen, i + 1)["first_word"].eqNullSafe(end(p)))
        return F.zip_with(firsts, lasts, lambda a, b: F.struct(a["first_word"].alias("first_word"), (end(b) - a["first_word"]).alias("words")))

    times = F.sequence(F.lit(1).cast("long"), F.array_max(pieces["times"]))
    # An array of one, so that the pieces are chosen once and not for each run.
    return F.flatten(F.transform(times, lambda time: F.transform(F.array(F.filter(pieces, lambda p: p["times"] >= time)), of_chosen)[0]))


def mixed_documents(docs: DataFrame, weights=WEIGHTS, total: float = TOTAL, most: float = MOST_REPEATS,
                    block_words: int = BLOCK_WORDS, shards: int = SHARDS, seed: int = 0) -> DataFrame:
    """The documents of the mix, with the columns of ``docs`` and ``first_word``.

    Each time the mix goes through a source, it takes some blocks of a document. Every
    unbroken run of them is a row, so no text goes on across words that weren't taken.
    ``first_word`` is the run's place in the document, in words from 0. A run has the
    white space that follows its words; a whole document is returned as it is, and one
    of which nothing is taken is left out. ``n_chars``, if there, is counted anew, and
    a ``first_word`` of ``docs`` is replaced. Rows equal in ``doc_id``, ``source`` and
    text are taken alike.
    """
    placed, sizes = _packed(docs)
    targets = stored(source_targets(sizes, weights, total, most), "source-targets")
    pieces = _taken_pieces(placed, draw_slots(targets, block_words, shards, seed), block_words)
    taken = (
        pieces.filter("times > 0").groupBy("row", "doc_id", "source", "text_hash", "size")
        .agg(F.sort_array(F.collect_list(F.struct("first_word", "words", "times"))).alias("pieces"))
        .groupBy("doc_id", "source", "text_hash").agg(F.min_by(F.struct("pieces", "size"), "row").alias("taken"))
        .select(F.struct("doc_id", "source", "text_hash").alias("key"), _runs(F.col("taken.pieces")).alias("runs"), "taken.size")
    )
    others = [c for c in docs.columns if c not in ("text", "n_chars", "first_word")]
    rows = docs.select(F.struct(*others).alias("document"), F.col("text").alias("whole_text"),
                       F.struct("doc_id", "source", F.xxhash64(whole_text()).alias("text_hash")).alias("key"))
    words = F.regexp_extract_all("whole_text", F.lit(f"{NOT_WHITE_SPACE}+{WHITE_SPACE}*"), F.lit(0))

    def texts(cut) -> Column:
        return F.transform("runs", lambda r: F.struct(r["first_word"].alias("first_word"), F.when(
            r["words"] == F.col("size"), F.col("whole_text")).otherwise(cut(r)).alias("text")))

    def cut_texts(words: Column) -> Column:
        return texts(lambda r: F.array_join(F.slice(words, r["first_word"].cast("int") + 1, r["words"].cast("int")), ""))

    # The words are an array of one, so that the text is split once and not for each run.
    found = F.when(F.forall("runs", lambda r: r["words"] == F.col("size")), texts(lambda r: F.lit(None).cast("string"))).otherwise(
        F.transform(F.array(words), cut_texts)[0])
    new = {"text": F.col("run.text"), "n_chars": F.length("run.text").cast("long"), "first_word": F.col("run.first_word")}
    return (
        rows.join(taken, rows["key"].eqNullSafe(taken["key"]))
        .select("document", F.explode(found).alias("run"))
        .select(*(new[c].alias(c) if c in new else F.col("document").getField(c).alias(c)
                  for c in dict.fromkeys([*docs.columns, "first_word"])))
    )
