"""A small extractive summarizer that learns which part of an article its summaries come from.

The model is a span: where it lies in the article (0: at its start, 1: at its end) and how
many words it has. Each epoch scores spans around the last best one on all training
pairs, at half the distance of the epoch before, and goes on from the best.
"""

from __future__ import annotations

from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from presswork.operators import scoring

EPOCHS, MAX_WORDS = 3, 256
#: The span before training, and the first epoch's distances: place, and factor of the length.
FIRST, PLACE_STEP, LENGTH_STEP = (0.5, 80), 0.5, 2.0


def article_words(article):
    """Column: the article's words."""
    return F.filter(F.split(article, r"(?U)\s+"), lambda w: w != "")


def span_of(every, place, words):
    """Column: ``words`` of ``every`` word, single spaces between them; all if there are fewer."""
    start = F.round(place * F.greatest(F.size(every) - words, F.lit(0))).cast("int") + 1
    return F.array_join(F.slice(every, start, words), " ")


def span_summary(article, place, words):
    """Column: ``words`` words of the article, single spaces between them; an article with fewer whole."""
    return span_of(article_words(article), place, words)


def span_texts(pairs: DataFrame, spans: list[tuple[float, int]]) -> DataFrame:
    """Each span's summary (``prediction``) of every pair beside the pair's own (``reference``)."""
    options = F.explode(F.array(*[F.struct(F.lit(p).alias("place"), F.lit(n).alias("words")) for p, n in spans]))
    # An article is split once, before its row is repeated for each span.
    return (pairs.select("pair_id", article_words(F.col("article")).alias("every"), F.col("summary").alias("reference"))
            .select("*", options.alias("span"))
            .select(F.col("span").alias("model_id"), "pair_id", "reference",
                    span_of(F.col("every"), F.col("span.place"), F.col("span.words")).alias("prediction")))


def mean_rouge_l(pairs: DataFrame, spans: list[tuple[float, int]]) -> dict[tuple[float, int], float]:
    """Mean ROUGE-L F1 of each span's summaries on all ``pairs`` (pair_id, article, summary)."""
    texts = span_texts(pairs, spans)
    scores = scoring.rouge_l(scoring.tokenized(texts)).groupBy("model_id").agg(F.avg("rougeL").alias("score")).collect()
    # Rounded, as sums of fractions depend on their order.
    return {tuple(r["model_id"]): round(r["score"], 9) for r in scores}


def _best(scores: dict[tuple[float, int], float]) -> tuple[float, int]:
    return min(scores, key=lambda span: (-scores[span], span))


def fit(train: DataFrame, validation: DataFrame, folder: str) -> str:
    """Train for ``EPOCHS`` passes; returns the path of the epoch that does best on ``validation``."""
    spark, best, kept = train.sparkSession, FIRST, {}
    for epoch in range(EPOCHS):
        place_step, factor = PLACE_STEP / 2 ** epoch, LENGTH_STEP ** (1 / 2 ** epoch)
        around = {(min(max(best[0] + i * place_step, 0.0), 1.0), min(max(round(best[1] * factor ** j), 1), MAX_WORDS))
                  for i, j in product((-1, 0, 1), repeat=2)}
        best = _best(mean_rouge_l(train, sorted(around))) if not train.isEmpty() else best
        path = f"{folder}/epoch-{epoch}"
        spark.createDataFrame([best], "place double, words int").write.json(path)
        kept[path] = mean_rouge_l(validation, [best]).get(best, 0.0)
    return min(kept, key=lambda path: (-kept[path], path))


def load(spark: SparkSession, path: str) -> tuple[float, int]:
    model = spark.read.schema("place double, words int").json(path).first()
    return model["place"], model["words"]
