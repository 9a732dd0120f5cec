"""Model-output scoring: label unmasking, token decoding, padding of training
batches, generation length and ROUGE per pair, per checkpoint and bootstrapped.

Every score is a function of one output row: one Arrow UDF pass counts the
clipped unigram and bigram overlaps, the LCS of the row's texts and the union LCS
of their sentences. Scoring a table is therefore one projection with
no shuffle, and a checkpoint's mean is one partial aggregation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from presswork.functions import rouge
from presswork.functions.tokens import decode_ids, vocab_decoder_factory
from presswork.operators.ordering import number_rows

PAD_ID = 1
LABEL_MASK = -100
KEYS = ["model_id", "pair_id"]
BOOTSTRAP_SAMPLES = 1000
BOOTSTRAP_SEED = 42


def unmask(labels: str = "labels", pad_id: int = PAD_ID):
    """Label ids with every -100 replaced by the pad id."""
    return F.transform(F.col(labels), lambda x: F.when(x == LABEL_MASK, F.lit(pad_id)).otherwise(x))


def decode_outputs(outputs: DataFrame, vocab: DataFrame) -> DataFrame:
    """(model_id, pair_id, prediction, reference) of model outputs: both id
    arrays decoded row by row (labels unmasked first) with a size-checked
    broadcast piece map, so no row leaves its partition."""
    pieces = vocab_decoder_factory(vocab)
    return outputs.select(*KEYS, decode_ids(F.col("prediction_ids"), pieces).alias("prediction"),
                          decode_ids(unmask(), pieces).alias("reference"))


def generation_length(outputs: DataFrame, pad_id: int = PAD_ID) -> DataFrame:
    """Per checkpoint, mean count of prediction ids other than the pad id."""
    n = F.size(F.filter("prediction_ids", lambda x: x != pad_id))
    return outputs.groupBy("model_id").agg(F.round(F.avg(n), 4).alias("gen_len"))


def tokenized(texts: DataFrame, unicode: bool = False) -> DataFrame:
    """Prediction and reference cleaned for scoring: their tokens, a space between them, line by line;
    ``unicode`` keeps accented words whole instead of splitting them."""
    return texts.select(*KEYS, *[rouge.scoring_text(t, unicode).alias(t) for t in ("prediction", "reference")])


# Score -> what it counts, and by how many its n-grams are fewer than the tokens.
SCORES = {"rouge1": ("unigrams", 0), "rouge2": ("bigrams", 1), "rougeL": ("lcs", 0), "rougeLsum": ("union_lcs", 0)}


def _scored(tokens: DataFrame, names: list[str]) -> DataFrame:
    """The asked F1 scores of every row, from one pass over its texts."""
    found = tokens.select(*KEYS, rouge.overlaps("prediction", "reference", [SCORES[n][0] for n in names]).alias("_o"))

    def score(name: str) -> Column:
        counted, fewer = SCORES[name]
        sizes = [F.greatest(F.col(f"_o.{side}") - fewer, F.lit(0)) for side in ("p", "r")]
        return rouge.f1(F.col(f"_o.{counted}"), *sizes).alias(name)

    return found.select(*KEYS, *map(score, names))


def rouge_n(tokens: DataFrame) -> DataFrame:
    """Per pair ROUGE-1 and ROUGE-2 F1 from clipped n-gram overlap, computed
    inside each row (no shuffle of n-grams)."""
    return _scored(tokens, ["rouge1", "rouge2"])


def rouge_l(tokens: DataFrame) -> DataFrame:
    """Per pair ROUGE-L F1 from the longest common subsequence."""
    return _scored(tokens, ["rougeL"])


def rouge_lsum(tokens: DataFrame) -> DataFrame:
    """Per pair ROUGE-Lsum F1 from union LCS over newline-separated sentences."""
    return _scored(tokens, ["rougeLsum"])


def score_rows(tokens: DataFrame, lsum: bool = True) -> DataFrame:
    """ROUGE-1, ROUGE-2, ROUGE-L (and ROUGE-Lsum) F1 of every tokenized row, in
    one projection."""
    return _scored(tokens, [n for n in SCORES if lsum or n != "rougeLsum"])


def pair_scores(outputs: DataFrame, vocab: DataFrame, unicode: bool = False) -> DataFrame:
    """All four per-pair F1 scores of every model output: decoding, tokenizing
    and scoring stay within each input partition."""
    return score_rows(tokenized(decode_outputs(outputs, vocab), unicode))


def evaluation_report(outputs: DataFrame, vocab: DataFrame, unicode: bool = False) -> DataFrame:
    """Per checkpoint: 100 x mean per-pair F1 of each ROUGE score and the mean
    generation length, rounded to 4 places."""
    scores = pair_scores(outputs, vocab, unicode)
    means = scores.groupBy("model_id").agg(
        *[F.round(100 * F.avg(m), 4).alias(m) for m in ("rouge1", "rouge2", "rougeL", "rougeLsum")])
    return means.join(generation_length(outputs), "model_id")


def best_model(outputs: DataFrame, vocab: DataFrame) -> DataFrame:
    """The checkpoint with the highest mean ROUGE-L; the smallest id wins a tie."""
    tok = tokenized(decode_outputs(outputs, vocab))
    means = rouge_l(tok).groupBy("model_id").agg((100 * F.avg("rougeL")).alias("rougeL"))
    top = means.orderBy(F.desc("rougeL"), F.asc("model_id")).limit(1)
    return top.select("model_id", F.round("rougeL", 4).alias("rougeL"))


def _poisson1(u):
    """Poisson(1) draw from a uniform in [0, 1) by the inverse CDF."""
    cdf = [0.36787944117144233, 0.7357588823428847, 0.9196986029286058, 0.9810118431238462,
           0.9963401531726563, 0.9994058151824183, 0.9999167588507691, 0.9999897508033636,
           0.9999989750803364, 0.9999999085870855]
    w = F.lit(0)
    for c in cdf:
        w = w + F.when(u >= F.lit(c), 1).otherwise(0)
    return w


def rouge_bootstrap(outputs: DataFrame, vocab: DataFrame, samples: int = BOOTSTRAP_SAMPLES,
                    seed: int = BOOTSTRAP_SEED) -> DataFrame:
    """Per (model_id, metric): 2.5th, 50th and 97.5th percentiles (x 100) of the
    mean over bootstrap resamples of that model's rows.

    Resampling with replacement is done the Poisson way: each row gets an
    independent, seeded Poisson(1) weight in every resample, so no resample is
    ever gathered into one task; per-resample weighted means are sums.
    """
    metrics = ["rouge1", "rouge2", "rougeL", "rougeLsum"]
    scores = pair_scores(outputs, vocab)
    rep = scores.select(*KEYS, *metrics, F.explode(F.sequence(F.lit(0), F.lit(samples - 1))).alias("b"))
    h = F.xxhash64(F.lit(seed), "model_id", "pair_id", "b")
    u = F.pmod(h, F.lit(1 << 53)).cast("double") / float(1 << 53)
    weighted = rep.withColumn("w", _poisson1(u))
    means = (weighted.groupBy("model_id", "b")
             .agg(*[F.try_divide(F.sum(F.col(m) * F.col("w")), F.sum("w")).alias(m) for m in metrics])
             .where(F.col(metrics[0]).isNotNull()))
    long = means.select("model_id", F.explode(F.array(*[F.struct(F.lit(m).alias("metric"),
                                                                 F.col(m).alias("v")) for m in metrics]))
                        .alias("x")).select("model_id", "x.metric", "x.v")
    q = F.percentile(F.col("v"), F.array(F.lit(0.025), F.lit(0.5), F.lit(0.975)))
    return (long.groupBy("model_id", "metric").agg(q.alias("q"))
            .select("model_id", "metric", (100 * F.col("q")[0]).alias("low"),
                    (100 * F.col("q")[1]).alias("mid"), (100 * F.col("q")[2]).alias("high")))


def pad_batches(outputs: DataFrame, batch_size: int = 4, pad_id: int = PAD_ID) -> DataFrame:
    """Pad stand-in sequences (labels without -100, prediction ids without
    trailing pads) in batches of ``batch_size`` per model, in pair_id order, to
    the batch's longest: ids with the pad id, labels with -100; the mask marks
    original ids with 1."""
    mask = F.transform("prediction_ids", lambda x: x != pad_id)
    last = F.array_position(F.reverse(mask), True)
    n_ids = F.when(last == 0, F.lit(0)).otherwise(F.size("prediction_ids") - last + 1)
    seqs = outputs.select(
        "model_id", "pair_id",
        F.slice("prediction_ids", 1, n_ids).alias("ids"),
        F.filter("labels", lambda x: x != LABEL_MASK).alias("lab"))
    numbered = number_rows(seqs, ["pair_id"], within=["model_id"], name="_p")
    batched = numbered.withColumn("batch", ((F.col("_p") - 1) / batch_size).cast("int"))
    w = Window.partitionBy("model_id", "batch")
    sized = (batched.withColumn("_mi", F.max(F.size("ids")).over(w))
             .withColumn("_ml", F.max(F.size("lab")).over(w)))
    gap_i = F.col("_mi") - F.size("ids")
    gap_l = F.col("_ml") - F.size("lab")
    return sized.select(
        "model_id", "pair_id", "batch",
        F.concat("ids", F.array_repeat(F.lit(pad_id), gap_i)).alias("input_ids"),
        F.concat(F.array_repeat(F.lit(1), F.size("ids")), F.array_repeat(F.lit(0), gap_i)).alias("attention_mask"),
        F.concat("lab", F.array_repeat(F.lit(LABEL_MASK), gap_l)).alias("labels"))
