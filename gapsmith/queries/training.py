"""Queries that prepare language model training data and report on training runs."""

from pyspark.sql import DataFrame, SparkSession

from gapsmith.models import baselines
from gapsmith.operators import batches, examples, losses
from gapsmith.operators.tokens import Tokenizer, build_greedy_tokenizer, tokenized_texts
from gapsmith.plans import training
from gapsmith.session import ensure_min_partitions, work_folder
from gapsmith.sources.store import publish
from gapsmith.sources.tables import read_table, read_tables


def _read_texts(spark: SparkSession, folder: str) -> DataFrame:
    return ensure_min_partitions(read_table(spark, folder, "labelled_texts"))


def _read_labelled_tables(spark: SparkSession, folder: str) -> list[DataFrame]:
    return read_tables(spark, folder, "labelled_texts", "label_classes")


def _load_tokenizer(spark: SparkSession, folder: str) -> Tokenizer:
    return build_greedy_tokenizer(read_table(spark, folder, "token_vocab"))


def build_label_prompts(spark: SparkSession, folder: str) -> DataFrame:
    """Build each text's prompt and render its class as label text."""
    return examples.build_labelled_prompts(*_read_labelled_tables(spark, folder))


def tokenize_texts(
    spark: SparkSession, folder: str, tokenizer: Tokenizer | None = None
) -> DataFrame:
    """Tokenize all texts, using the vocabulary in ``folder`` unless a ``tokenizer`` is given."""
    return tokenized_texts(
        _read_texts(spark, folder), tokenizer or _load_tokenizer(spark, folder)
    )


def build_training_inputs(spark: SparkSession, folder: str) -> DataFrame:
    """Encode the training texts as fixed-length token, mask and label arrays."""
    classes_df = read_table(spark, folder, "label_classes")
    output_path = work_folder(spark, "training-inputs")
    return training.build_training_inputs(
        _read_texts(spark, folder),
        classes_df,
        _load_tokenizer(spark, folder),
        output_path,
    ).rows


def build_inference_inputs(spark: SparkSession, folder: str) -> DataFrame:
    """Encode the test texts as fixed-length token and mask arrays."""
    output_path = work_folder(spark, "inference-inputs")
    return training.build_inference_inputs(
        _read_texts(spark, folder), _load_tokenizer(spark, folder), output_path
    ).rows


def build_fim_training_inputs(
    spark: SparkSession, folder: str, prompt_tokens: int = 64
) -> DataFrame:
    """Encode fill-in-the-middle problems as masked, padded examples with the middle as the target."""
    dataset_df = read_table(spark, folder, "fim_problems")
    output_path = work_folder(spark, "infill-inputs")
    return training.build_infill_inputs(
        dataset_df,
        _load_tokenizer(spark, folder),
        output_path,
        prompt_tokens=prompt_tokens,
    ).rows


def build_truncation_report(spark: SparkSession, folder: str) -> DataFrame:
    """Count the examples whose label is truncated at the maximum sequence length, per split and class."""
    return examples.summarize_truncation(
        *_read_labelled_tables(spark, folder), _load_tokenizer(spark, folder)
    )


def build_shuffled_batches(
    spark: SparkSession, folder: str, seed: int = 0
) -> DataFrame:
    """Group the training examples into batches of eight, reshuffling for each of three epochs."""
    texts_df, classes_df = _read_labelled_tables(spark, folder)
    return batches.assign_shuffled_batches(
        examples.get_trainable_rows(
            examples.filter_by_split(texts_df, "train"), classes_df
        ),
        seed=seed,
    )


def build_ordered_batches(spark: SparkSession, folder: str) -> DataFrame:
    """Group each split into unshuffled batches of eight."""
    return batches.batch_texts_by_id(_read_texts(spark, folder))


def build_collated_batches(
    spark: SparkSession, folder: str, text_column: str = "post_text"
) -> DataFrame:
    """Build training and test prompts from ``text_column``, encode them and collate them into batches of eight."""
    inputs = (
        _read_texts(spark, folder),
        read_table(spark, folder, "label_classes"),
        _load_tokenizer(spark, folder),
    )
    return training.build_collated_batches(
        *inputs, work_folder(spark, "batches"), text_column=text_column
    ).rows


def build_epoch_loss_report(spark: SparkSession, folder: str) -> DataFrame:
    """Compute mean loss and perplexity per run and epoch, and publish them as a table."""
    return publish(
        losses.compute_epoch_losses(read_table(spark, folder, "loss_steps")),
        work_folder(spark, "losses"),
    )


def select_best_epoch(spark: SparkSession, folder: str) -> DataFrame:
    """Select the best epoch of each run by evaluation loss."""
    return losses.select_best_epochs(
        losses.compute_epoch_losses(read_table(spark, folder, "loss_steps"))
    )


def decode_eval_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Decode the tokens predicted during evaluation into text."""
    return losses.evaluation_texts(
        *read_tables(spark, folder, "loss_steps", "token_vocab")
    )


def predict_baseline_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Predict a label for every text outside the training split with a baseline classifier."""
    return baselines.classify_texts(
        *_read_labelled_tables(spark, folder), work_folder(spark, "classifier")
    ).rows


def compute_token_model_perplexity(spark: SparkSession, folder: str) -> DataFrame:
    """Compute loss and perplexity per split with a bigram model fitted on the training split."""
    texts_df = _read_texts(spark, folder)
    vocab_df = read_table(spark, folder, "token_vocab")
    return baselines.compute_bigram_perplexity(
        texts_df,
        build_greedy_tokenizer(vocab_df),
        vocab_df.count(),
        work_folder(spark, "bigrams"),
    )
