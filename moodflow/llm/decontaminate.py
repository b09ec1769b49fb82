"""Benchmark items in training documents, also with numbers and names changed.

Every text becomes a template: numbers, units after numbers and names are
replaced by typed placeholders, the other words are lower-cased. A number is
one placeholder with its decimal and thousands signs, a run of capitalised
words is one name, so that other values may have other numbers of words.
Templates are compared by windows of five parts through a hash join. Where
windows of an item and a document line up, the replaced values are compared:
if each value of the item always corresponds to the same value in the
document, and the reverse, the passage is the item with other parameters.

Capitals tell names only where a text uses them so, and a short question with
other values is often an ordinary sentence. Items are therefore also compared
by windows of their lower-cased words with nothing replaced.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from moodflow.llm.stored import stored
from moodflow.sources.tables import read_table

WINDOW = 5
# Unreplaced words in a window with placeholders, and in an item that is looked
# for with other values: with fewer, ordinary sentences have the same template.
# Several numbers in an item make up for some of the words.
MIN_LITERALS, MIN_SPOKEN = 3, 8
MIN_NUMBERS, MIN_SPOKEN_WITH_NUMBERS = 2, 4
MIN_COVERAGE = 0.8
NUMBER, UNIT, NAME = 0, 1, 2
# The kind of windows with placeholders; others have their number of words as kind.
TYPED = 0
# What parts words: a point or comma between digits belongs to the number.
GAPS = r"(?:[^\p{L}\p{N}.,]|(?<!\d)[.,]|[.,](?!\d))+"
UNITS = ["percent", "mm", "cm", "m", "km", "mg", "g", "kg", "ml", "l", "s", "min", "h", "inches", "feet",
         "miles", "meters", "metres", "pounds", "ounces", "seconds", "minutes", "hours", "days", "weeks",
         "months", "years", "dollars", "cents", "euros", "degrees"]


def template_windows(texts: DataFrame, key: str, kinds: list[int]) -> DataFrame:
    """``key, length, spoken, numbers, kind, at, word, template, slots, values`` for every window of every text.

    ``length`` is the text's number of words, ``spoken`` how many of them its
    template keeps, ``numbers`` how many numbers it replaces. ``kinds`` names
    the windows wanted: ``TYPED`` or a number of words with nothing replaced. A
    window begins at part ``at`` of its kind and at ``word`` of the text;
    ``template`` is a hash of it. For typed ones ``slots`` says which parts are
    placeholders, and ``values`` has a hash of each part as written (but for case).
    """
    plain = F.trim(F.regexp_replace("text", F.lit(GAPS), F.lit(" ")))

    def sign(word: Column, i: Column) -> Column:
        # A word that sorts before ':' begins with a digit.
        unit = word.isin(UNITS) & (F.get("words", i - 1) < ":")
        return (F.when(word < ":", F.lit(NUMBER).cast("long"))
                 .when(F.get("written", i) != word, F.lit(NAME).cast("long"))
                 .when(unit, F.lit(UNIT).cast("long")).otherwise(F.xxhash64(word)))

    slot = f"s BETWEEN {NUMBER} AND {NAME}"
    parts = (texts.where(F.col("text").rlike(r"[\p{L}\p{N}]")).select(key, plain.alias("plain"))
                  .select(key, F.split("plain", " ").alias("written"), F.split(F.lower("plain"), " ").alias("words"))
                  .select(key, "words", F.transform("words", sign).alias("signs"),
                          F.transform("words", lambda word: F.xxhash64(word)).alias("plain_signs"))
                  .withColumn("starts", F.expr(f"filter(sequence(0, size(signs) - 1), i -> "
                                               f"NOT (get(signs, i) = {NAME} AND get(signs, i - 1) <=> {NAME}))"))
                  .withColumn("heads", F.expr("transform(starts, i -> get(signs, i))"))
                  .withColumn("written", F.expr("transform(starts, (at, k) -> hash(slice(words, at + 1, "
                                                "coalesce(get(starts, k + 1), size(words)) - at)))"))
                  .select(key, "plain_signs", "starts", "heads", "written", F.size("plain_signs").alias("length"),
                          F.expr(f"size(filter(heads, s -> NOT ({slot})))").alias("spoken"),
                          F.expr(f"size(filter(heads, s -> s = {NUMBER}))").alias("numbers")))

    # One row for each kind, then one for each window. All kinds share one
    # expression: a shorter window has nulls in place of further parts.
    wanted = F.array(*[F.struct(F.lit(kind).alias("kind"), F.lit(kind or WINDOW).alias("size"),
                                F.col("heads" if kind == TYPED else "plain_signs").alias("parts")) for kind in kinds])
    template = F.xxhash64("kind", *[F.when(F.col("size") > k, F.get("parts", F.col("at") + k)) for k in range(WINDOW)])
    typed = F.col("kind") == TYPED
    return (parts.select(key, "length", "spoken", "numbers", "starts", "heads", "written", F.explode(wanted).alias("k"))
                 .select(key, "length", "spoken", "numbers", "starts", "heads", "written", "k.*")
                 .where("size(parts) >= size")
                 .select("*", F.explode(F.expr("sequence(0, size(parts) - size)")).alias("at"))
                 .select(key, "length", "spoken", "numbers", "kind", "at",
                         F.when(typed, F.get("starts", "at")).otherwise(F.col("at")).alias("word"), template.alias("template"),
                         F.when(typed, F.expr(f"transform(slice(heads, at + 1, {WINDOW}), s -> {slot})"))
                          .otherwise(F.expr("cast(array() AS array<boolean>)")).alias("slots"),
                         F.when(typed, F.slice("written", F.col("at") + 1, F.lit(WINDOW)))
                          .otherwise(F.expr("cast(array() AS array<int>)")).alias("values")))


def _item_windows(benchmark: DataFrame) -> DataFrame:
    """The windows by which each item is looked for.

    Places that have a typed window with enough unreplaced words, or all places
    of items without any. An item shorter than a window is one as a whole.
    """
    typed = F.col("kind") == TYPED
    telling = ((F.col("spoken") >= MIN_SPOKEN) |
               ((F.col("numbers") >= MIN_NUMBERS) & (F.col("spoken") >= MIN_SPOKEN_WITH_NUMBERS)))
    wanted = F.when(typed, (F.size(F.filter("slots", lambda s: ~s)) >= MIN_LITERALS) & telling)
    wanted = wanted.otherwise(F.col("kind") == F.least("length", F.lit(WINDOW)))
    return (template_windows(benchmark.dropDuplicates(["item_id", "text"]), "item_id", [TYPED, *range(1, WINDOW + 1)])
            .where(wanted)
            .withColumn("any", F.max(typed).over(Window.partitionBy("item_id")))
            .withColumn("here", F.max(typed).over(Window.partitionBy("item_id", "word")))
            .where("any = here")
            .select("item_id", "kind", F.col("at").alias("item_at"), "word", "template", "slots",
                    F.col("values").alias("item_values")))


def find_items(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``doc_id, item_id, coverage, exact`` for each document that holds an item.

    ``coverage`` is the share of the item's windows found with consistent
    parameters, at least ``MIN_COVERAGE``; ``exact`` says that no parameter
    differs. An item of few words and fewer than two numbers is only found with
    its own values, one of fewer than five words only as a whole. Null texts
    hold nothing. Rows that repeat an id count as one document.
    """
    # Stored, so that Spark knows their size: few are sent to the documents'
    # tasks, many are joined by a shuffle.
    items = stored(_item_windows(benchmark), "benchmark-windows")
    sizes = items.groupBy("item_id").agg(F.countDistinct("word").alias("windows"))
    kinds = sorted(items.agg(F.collect_set("kind")).first()[0]) or [TYPED]
    found = template_windows(docs, "doc_id", kinds).select("doc_id", "at", "template", "values").join(items, "template")
    values = F.filter(F.arrays_zip("slots", F.col("item_values").alias("item"), F.col("values").alias("doc")),
                      lambda v: v["slots"])
    # What lines up at one distance is one passage: no longer than the item.
    passages = (found.select("doc_id", "item_id", "kind", (F.col("at") - F.col("item_at")).alias("shift"), "word",
                             F.transform(values, lambda v: F.struct(v["item"].alias("item"), v["doc"].alias("doc")))
                             .alias("values"))
                     .groupBy("doc_id", "item_id", "kind", "shift")
                     .agg(F.collect_set("word").alias("word"),
                          F.array_distinct(F.flatten(F.collect_set("values"))).alias("values")))
    n = F.size("values")
    consistent = ((F.size(F.array_distinct("values.item")) == n) & (F.size(F.array_distinct("values.doc")) == n))
    return (passages.where(consistent)
                    .withColumn("exact", F.forall("values", lambda v: v["item"] == v["doc"]))
                    .select("doc_id", "item_id", "exact", F.explode("word").alias("word"))
                    .groupBy("doc_id", "item_id", "word").agg(F.max("exact").alias("exact"))
                    .groupBy("doc_id", "item_id").agg(F.count("*").alias("found"), F.min("exact").alias("exact"))
                    .join(sizes, "item_id")
                    .withColumn("coverage", F.col("found") / F.col("windows"))
                    .where(F.col("coverage") >= MIN_COVERAGE)
                    .select("doc_id", "item_id", "coverage", "exact"))


def contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every benchmark item found in every document."""
    return find_items(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that hold no benchmark item."""
    found = find_items(docs, benchmark).select("doc_id").distinct()
    return docs.join(found, "doc_id", "left_anti").select(docs.columns)
