"""Fixed-length token lists for language model training and inference."""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import array_repeat, array_size, concat, lit

# Label value that training frameworks exclude from the loss.
IGNORED_LABEL = -100


@dataclass(frozen=True)
class Padding:
    """Left-pads or right-truncates token lists to ``length``."""

    length: int
    pad_token: int

    def _fitted(self, values: Column, pad_value: Column) -> Column:
        padded = concat(
            array_repeat(pad_value, self.length - array_size(values)), values
        )
        return F.slice(padded, 1, self.length)

    def inputs(self, tokens: Column) -> dict[str, Column]:
        """Build ``input_ids`` and an ``attention_mask`` that is 1 for tokens and 0 for padding."""
        return {
            "input_ids": self._fitted(tokens, lit(self.pad_token).cast("bigint")),
            "attention_mask": self._fitted(
                array_repeat(lit(1), array_size(tokens)), lit(0)
            ),
        }

    def example(self, prompt: Column, target: Column) -> dict[str, Column]:
        """Build the inputs for a prompt and its target, with ``labels`` masked outside the target."""
        ignored_label = lit(IGNORED_LABEL).cast("bigint")
        labels = concat(array_repeat(ignored_label, array_size(prompt)), target)
        return {
            **self.inputs(concat(prompt, target)),
            "labels": self._fitted(labels, ignored_label),
        }
