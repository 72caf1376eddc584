"""Count-based baselines for evaluating a fine-tuned model, and a model that ranks problems by difficulty."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_prepend,
    array_size,
    arrays_zip,
    avg,
    coalesce,
    concat_ws,
    count,
    count_if,
    exp,
    floor,
    isnotnull,
    isnull,
    length,
    lit,
    log,
    log2,
    lower,
    posexplode,
    regexp_extract_all,
    when,
    zeroifnull,
)

from gapsmith.functions.clock import parse_utc_timestamp
from gapsmith.models import naive_bayes
from gapsmith.operators import examples
from gapsmith.operators.cache import CACHE_KEY
from gapsmith.operators.tokens import Tokenizer
from gapsmith.plans.outcome import Outcome, write_result
from gapsmith.session import checkpoint
from gapsmith.sources.store import publish


def classify_texts(texts: DataFrame, classes: DataFrame, output_dir: str) -> Outcome:
    """Train a bag-of-words classifier on the training split and predict labels for all other splits.

    The model is saved to ``<output_dir>/model`` and read back for inference. Predictions are written to
    ``<output_dir>/predictions``, and the returned metrics include their validation accuracy.
    """
    words = regexp_extract_all(lower("post_text"), lit(r"[\p{L}\p{N}]+"), 0)
    train_texts = examples.get_trainable_rows(
        examples.filter_by_split(texts, "train"), classes
    )
    model = publish(
        naive_bayes.fit(train_texts, words, "label_id"), f"{output_dir}/model"
    )

    labels = examples.get_text_labels(classes)
    holdout_texts = texts.where(
        (F.col("split_name") != "train") & isnotnull("post_text")
    )
    predictions = (
        naive_bayes.predict(
            holdout_texts, ["text_id", "split_name", "label_id"], words, model
        )
        .join(labels, "label_id", "left")
        .join(labels.toDF("label", "predicted_label"), "label", "left")
    )
    is_labeled_validation = (F.col("split_name") == "validation") & isnotnull(
        "text_label"
    )
    is_correct = when(
        is_labeled_validation, F.col("label_id").eqNullSafe(F.col("label")).cast("int")
    )
    return write_result(
        predictions.select(
            "text_id",
            "split_name",
            F.col("label").alias("predicted_label_id"),
            "predicted_label",
            is_correct.alias("is_right"),
        ),
        f"{output_dir}/predictions",
        omit=["is_right"],
        validation_accuracy=avg("is_right"),
    )


def predict_success(
    scored: DataFrame, trained_before: str, output_dir: str
) -> DataFrame:
    """Predict the probability that a configuration solves a problem.

    Trains on rows saved before ``trained_before`` (UTC) and predicts on rows saved at or after it.
    Features are the configuration, extension, strategy and log2 bucket of the middle's length.
    The model is saved to ``<output_dir>/model``.
    """
    feature_cols = ["config_id", "ext", "strategy", floor(log2(length("middle")))]
    features = array(
        *(concat_ws(":", lit(index), col) for index, col in enumerate(feature_cols))
    )
    is_training = F.col("saved_at") < parse_utc_timestamp(trained_before)
    dataset = checkpoint(
        scored.select(*CACHE_KEY, "saved_at", "is_correct", features.alias("features"))
    )
    model = publish(
        naive_bayes.fit(dataset.where(is_training), F.col("features"), "is_correct"),
        f"{output_dir}/model",
    )
    probability = when(isnull("label"), 0.5).otherwise(
        coalesce(F.col("chances")[True], lit(0.0))
    )
    predictions = naive_bayes.predict(
        dataset.where(~is_training),
        [*CACHE_KEY, "is_correct"],
        F.col("features"),
        model,
    )
    return predictions.select(
        *CACHE_KEY, probability.alias("probability"), "is_correct"
    )


def _count_bigrams(texts: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Count each bigram's occurrences and the ``texts`` that start with it, per split."""
    tokens = F.col("tokens")
    previous_tokens = array_prepend(
        F.slice(tokens, 1, array_size(tokens) - 1), tokenizer.begin
    )
    bigrams = arrays_zip(previous_tokens.alias("token"), tokens.alias("next_token"))
    return (
        texts.where(isnotnull("post_text"))
        .select("split_name", tokenizer.target(F.col("post_text")).alias("tokens"))
        .select("split_name", posexplode(bigrams))
        .groupBy("split_name", "col.token", "col.next_token")
        .agg(count("*").alias("pairs"), count_if(F.col("pos") == 0).alias("texts"))
    )


def compute_bigram_perplexity(
    texts: DataFrame, tokenizer: Tokenizer, vocabulary_size: int, output_dir: str
) -> DataFrame:
    """Compute loss and perplexity per split using an add-one smoothed bigram model of the training split.

    Counts are written to ``<output_dir>/counts``. Texts are aggregated to bigram counts before any
    join, so join size is bounded by the vocabulary rather than the corpus.
    """
    bigram_counts = checkpoint(_count_bigrams(texts, tokenizer))
    train_counts = examples.filter_by_split(bigram_counts, "train").select(
        "token", "next_token", F.col("pairs").alias("count")
    )
    counts = publish(train_counts, f"{output_dir}/counts")
    context_counts = counts.groupBy("token").agg(F.sum("count").alias("starts"))
    loss = log((zeroifnull("starts") + vocabulary_size) / (zeroifnull("count") + 1))
    return (
        bigram_counts.join(counts, ["token", "next_token"], "left")
        .join(context_counts, "token", "left")
        .groupBy("split_name")
        .agg(
            F.sum("texts").alias("texts"),
            F.sum("pairs").alias("tokens"),
            (F.sum(loss * F.col("pairs")) / F.sum("pairs")).alias("mean_loss"),
        )
        .withColumn("perplexity", exp("mean_loss"))
    )
