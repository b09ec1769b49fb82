"""Learned sentiment classifier and lexicon expansion.

Classifier: human ratings give each rated post a label (its most frequent
usable rating; ties skipped). Posts with ``post_id % 5 == 0`` are held out.
Features come from the text only: its words and symbols (emoji, emoticons) and
the lexicon scorer's label and polarity, fitted with a multinomial logistic
regression. Its penalty keeps the weights of rare words small, so that with few
ratings the lexicon's signals lead. A saved classifier can be loaded to label a
stream.

Lexicon expansion: polarity spreads from known words to unknown words that
appear near them (within ``radius`` positions) in posts, round after round.
"""

from __future__ import annotations

import itertools
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF, VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from moodflow import LABELS
from moodflow.functions.scoring import Lexicon, resolve_lexicon, score
from moodflow.functions.text import words
from moodflow.session import ensure_checkpoint_dir

HELD_OUT_MODULUS = 5
NUM_FEATURES = 1 << 14
# Penalty on squared weights, chosen by leaving out a third of the training posts.
PENALTY = 0.01
SIGNALS = [*(f"lexicon_{lab}" for lab in LABELS), "polarity"]
# White-space separated tokens without letters or digits, and hearts.
SYMBOLS = r"(?<!\S)([^\sA-Za-z0-9]+|<3)(?!\S)"


def usable_ratings(rated: DataFrame) -> DataFrame:
    """Ratings normalised (trimmed, lower-cased) and kept when a known label."""
    r = F.lower(F.trim(F.regexp_replace(F.col("rating"), r"^[\s\p{Z}]+|[\s\p{Z}]+$", "")))
    return rated.withColumn("rating", r).where(F.col("rating").isin(*LABELS))


def pool_ratings(*tables: DataFrame) -> DataFrame:
    """Several rating tables as one; a post's text comes from the first that rates it."""
    pooled = [t.withColumn("source", F.lit(i)) for i, t in enumerate(tables)]
    out = pooled[0]
    for t in pooled[1:]:
        out = out.unionByName(t)
    return out


def post_labels(pooled: DataFrame) -> DataFrame:
    """Each rated post's most frequent usable rating; posts with a tie are skipped.

    ``pooled`` comes from ``pool_ratings``. The text is that of the post's
    usable row with the smallest source and ``rating_id``.
    """
    votes = usable_ratings(pooled).groupBy("post_id").agg(
        F.min(F.struct("source", "rating_id", "text")).alias("first"),
        *[F.count_if(F.col("rating") == lab).alias(lab) for lab in LABELS])
    top = F.greatest(*LABELS)
    leaders = F.filter(F.array(*[F.when(F.col(lab) == top, F.lit(lab)) for lab in LABELS]),
                       lambda lab: lab.isNotNull())
    return (votes.select("post_id", F.col("first.text").alias("text"), leaders.alias("leaders"))
                 .where(F.size("leaders") == 1)
                 .select("post_id", "text", F.col("leaders")[0].alias("label")))


def text_features(df: DataFrame, lex: Lexicon, text_col: str = "text", key: str = "line_id") -> DataFrame:
    """Text-only model inputs: distinct words and symbols, and the lexicon scorer's signals."""
    scored = score(df.withColumn("words", words(F.col(text_col))), lex, "words", key)
    tokens = F.concat(F.transform("words", lambda x: F.lower(x)),
                      F.regexp_extract_all(text_col, F.lit(SYMBOLS)))
    return scored.withColumns({
        "tokens": F.array_distinct(tokens),
        **{f"lexicon_{lab}": (F.col("sentiment") == lab).cast("double") for lab in LABELS},
    }).withColumnRenamed("sentiment", "lexicon_label")


def _label_index(col: str) -> Column:
    return (F.array_position(F.array(*[F.lit(x) for x in LABELS]), F.col(col)) - 1).cast("double")


def _index_label(col: str) -> Column:
    return F.element_at(F.array(*[F.lit(x) for x in LABELS]), F.col(col).cast("int") + 1)


def _most_likely(model: LogisticRegressionModel) -> Callable[..., Column]:
    """The model's class for a post, from the places of its tokens and its signals.

    Spark stores the weights sparsely while many places have none, and then
    searches all of them for every post. Here a token's weights are read by place.
    """
    weights, intercepts = model.coefficientMatrix.toArray().T.copy(), model.interceptVector.toArray()

    @F.arrow_udf("int")
    def most_likely(places: pa.Array, signals: pa.Array) -> pa.Array:
        row = np.repeat(np.arange(len(places)), pc.list_value_length(places))
        place, signal = places.flatten().to_numpy(), signals.flatten().to_numpy().reshape(len(places), -1)
        scores = np.stack([np.bincount(row, of_class[place], len(places)) for of_class in weights.T], axis=1)
        for value, weight in zip(signal.T, weights[NUM_FEATURES:]):
            scores = scores + value[:, None] * weight
        return pa.array(np.argmax(scores + intercepts, axis=1), pa.int32())
    return most_likely


@dataclass
class Classifier:
    """A fitted text classifier: a Spark ML pipeline and the lexicon its features need."""

    model: PipelineModel
    lexicon: DataFrame

    def __post_init__(self) -> None:
        self.lex = Lexicon.load(self.lexicon)

    def predict(self, df: DataFrame, text_col: str = "text", key: str = "line_id") -> DataFrame:
        """Add ``sentiment`` predicted from the text of each row."""
        hashing, _, regression = self.model.stages
        out = hashing.transform(text_features(df, self.lex, text_col, key))
        label = _most_likely(regression)(F.unwrap_udt("tf")["indices"], F.array(*SIGNALS))
        return out.withColumn("prediction", label).select(*df.columns, _index_label("prediction").alias("sentiment"))

    def save(self, path: str) -> None:
        """Save pipeline and lexicon under ``path``, a new folder."""
        self.model.write().save(f"{path}/pipeline")
        self.lexicon.write.parquet(f"{path}/lexicon")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Classifier":
        """A classifier that ``save`` wrote."""
        return cls(PipelineModel.load(f"{path}/pipeline"), spark.read.parquet(f"{path}/lexicon"))


def _pipeline(penalty: float) -> Pipeline:
    return Pipeline(stages=[
        HashingTF(inputCol="tokens", outputCol="tf", numFeatures=NUM_FEATURES, binary=True),
        VectorAssembler(inputCols=["tf", *SIGNALS], outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="label_idx", family="multinomial",
                           regParam=penalty, standardization=False, maxIter=30),
    ])


def train_classifier(pooled: DataFrame, lexicon: DataFrame,
                     penalty: float = PENALTY) -> tuple[Classifier, DataFrame]:
    """Fit on the rated posts that are not held out.

    Returns the classifier and its report, one row: ``held_out_posts`` and the
    shares of them to which the classifier and the lexicon scorer give the
    human label. Held-out posts serve the report only. Without any training
    post there is nothing to learn from, and a ``ValueError`` says so.
    """
    held_out = F.pmod("post_id", F.lit(HELD_OUT_MODULUS)) == 0
    labelled = post_labels(pooled).withColumns({
        "label_idx": _label_index("label"), "held_out": held_out})
    feats = text_features(labelled, Lexicon.load(lexicon), key="post_id").cache()
    train = feats.where(~F.col("held_out"))
    if train.isEmpty():
        raise ValueError("no rated post to learn from")
    # Fitting reads the posts dozens of times, and each task returns a value for every weight:
    # one task per core, however many partitions the shuffle made.
    model = _pipeline(penalty).fit(train.coalesce(train.sparkSession.sparkContext.defaultParallelism))

    def share(hit: Column) -> Column:
        return F.avg(hit.cast("double"))
    report = model.transform(feats.where("held_out")).agg(
        F.count(F.lit(1)).alias("held_out_posts"),
        share(F.col("prediction") == F.col("label_idx")).alias("classifier_agreement"),
        share(F.col("lexicon_label") == F.col("label")).alias("lexicon_agreement"))
    figures = train.sparkSession.createDataFrame(report.collect(), report.schema)
    feats.unpersist()
    return Classifier(model, lexicon), figures


def expand_lexicon(spark: SparkSession, word_lists: DataFrame, lexicon: DataFrame,
                   radius: int = 2, min_support: int = 5,
                   min_strength: float = 15.0, damping: float = 0.8) -> DataFrame:
    """Grow a lexicon by propagating polarity to neighbouring words.

    ``word_lists`` has a ``words`` array per post. Co-occurrence counts of
    (word, neighbour within ``radius`` positions) are built once, in-row and
    aggregated map-side, and checkpointed. Each round, an unknown word with at least ``min_support`` co-occurrences with known polarity
    words gets weight ``damping * mean neighbour weight`` (rounded, clamped to
    -100..100) when its magnitude reaches ``min_strength``. Rounds end when none
    adds a word; ``damping`` below 1 makes sure of that. Returns
    ``term, kind, weight, round, support``; seeds have round 0.
    """
    ensure_checkpoint_dir(spark)
    resolved = resolve_lexicon(lexicon)
    seeds = resolved.where(F.col("kind") == "polarity").select(
        "term", "weight", F.lit(0).alias("round"), F.lit(None).cast("long").alias("support"))
    modifiers = resolved.where(F.col("kind") != "polarity").select("term")
    lw = F.transform("words", lambda x: F.lower(x))
    n = F.size("_lw")
    offsets = [o for o in range(-radius, radius + 1) if o != 0]
    pairs = F.flatten(F.transform(
        F.sequence(F.lit(0), F.greatest(n - 1, F.lit(0))),
        lambda i: F.filter(
            F.array(*[F.struct(F.get(F.col("_lw"), i).alias("word"),
                               F.get(F.col("_lw"), i + o).alias("nb")) for o in offsets]),
            lambda p: p["nb"].isNotNull() & p["word"].isNotNull())))
    cooc = (word_lists.select(lw.alias("_lw")).where(F.size("_lw") >= 2)
                      .select(F.explode(pairs).alias("p"))
                      .groupBy(F.col("p.word").alias("word"), F.col("p.nb").alias("nb"))
                      .agg(F.count(F.lit(1)).alias("n"))
                      .where(F.col("word").rlike("[a-z]")))
    cooc = cooc.join(modifiers.withColumnRenamed("term", "word"), "word", "left_anti").checkpoint()
    known = seeds.checkpoint()
    for r in itertools.count(1):
        votes = (cooc.join(known.select(F.col("term").alias("nb"), "weight"), "nb")
                     .join(known.select(F.col("term").alias("word")), "word", "left_anti")
                     .groupBy("word").agg(F.sum("n").alias("support"),
                                          (F.sum(F.col("n") * F.col("weight")) / F.sum("n")).alias("mean")))
        new = (votes.where(F.col("support") >= min_support)
                    .withColumn("weight", F.least(F.lit(100), F.greatest(F.lit(-100),
                                F.round(F.col("mean") * damping).cast("int"))))
                    .where(F.abs(F.col("weight")) >= min_strength)
                    .select(F.col("word").alias("term"), "weight", F.lit(r).alias("round"),
                            F.col("support").cast("long")).checkpoint())
        if new.isEmpty():
            break
        known = known.unionByName(new)
    return known.select("term", F.lit("polarity").alias("kind"), F.col("weight").cast("int"),
                        F.col("round").cast("int"), "support")
