"""Renders problems as prompts within a token budget."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_size,
    col,
    concat,
    count,
    count_if,
    inline,
    least,
    left,
    length,
    lit,
    right,
    transform,
    when,
    zeroifnull,
)

from gapsmith.functions.arrays import evaluate_once, or_empty, record
from gapsmith.functions.prompts import (
    DEFAULT_BUDGET,
    INFILL_MARKERS,
    MAX_CONTEXT_ITEMS,
    Budget,
    PromptLayout,
)
from gapsmith.functions.text import or_empty_string
from gapsmith.operators.problems import load_problems


@dataclass(frozen=True)
class PromptBuilder:
    """Builds prompt expressions from a problem's columns. Null strings are treated as empty."""

    layout: PromptLayout = INFILL_MARKERS
    budget: Budget = DEFAULT_BUDGET
    use_context: bool = False

    def has_context(self) -> Column:
        return (
            array_size(or_empty(col("context_items"))) > 0
            if self.use_context
            else lit(False)
        )

    def kept_prefix(self) -> Column:
        return right(
            or_empty_string("prefix"), self.budget.prefix_chars(self.has_context())
        )

    def kept_suffix(self) -> Column:
        return left(
            or_empty_string("suffix"), self.budget.suffix_chars(self.has_context())
        )

    def items(self) -> Column:
        """Render the first ``MAX_CONTEXT_ITEMS`` context items as strings."""
        return transform(
            F.slice(or_empty(col("context_items")), 1, MAX_CONTEXT_ITEMS),
            lambda item: self.layout.context_item(
                or_empty_string(item.filename), or_empty_string(item.retrieved_chunk)
            ),
        )

    def context_part(self, items: Column | None = None) -> Column:
        context = lit("") if items is None else array_join(items, "\n")
        return self.layout.context_part(
            or_empty_string("repo_url"), context, or_empty_string("import_filepath")
        )

    def infill_part(self) -> Column:
        return self.layout.infill_part(self.kept_prefix(), self.kept_suffix())

    def items_used(self) -> Column:
        """Count the leading items that fit the budget; none is skipped or truncated to fit a later one."""
        base_chars = length(self.context_part()) + length(self.infill_part())
        return self.budget.fit(
            base_chars, transform(self.items(), lambda item: length(item))
        )["items"]

    def with_prompts(self, df: DataFrame) -> DataFrame:
        """Add ``items_used``, ``prompt`` and ``prompt_chars``. The prompt is empty if it does not fit the budget."""
        items = (
            F.slice(self.items(), 1, col("items_used")) if self.use_context else None
        )
        return (
            df.withColumn(
                "items_used", self.items_used() if self.use_context else lit(0)
            )
            .withColumn("prompt", concat(self.context_part(items), self.infill_part()))
            .withColumn(
                "prompt",
                when(length("prompt") < self.budget.chars, col("prompt")).otherwise(""),
            )
            .withColumn("prompt_chars", length("prompt"))
        )


PLAIN_PROMPTER = PromptBuilder()
CONTEXT_PROMPTER = PromptBuilder(use_context=True)
NAMED_LAYOUTS = {
    "infill_markers": PLAIN_PROMPTER,
    "retrieved_context": CONTEXT_PROMPTER,
}


def trim_to_budget(
    dataset: DataFrame, builder: PromptBuilder = CONTEXT_PROMPTER
) -> DataFrame:
    """Truncate each row's prefix and suffix to their budget limits and count the dropped characters."""
    truncated_df = dataset.withColumns(
        {"kept_prefix": builder.kept_prefix(), "kept_suffix": builder.kept_suffix()}
    )
    return truncated_df.select(
        "problem_id",
        builder.has_context().alias("has_context"),
        "kept_prefix",
        "kept_suffix",
        *(
            (length(or_empty_string(side)) - length(f"kept_{side}")).alias(
                f"{side}_dropped"
            )
            for side in ("prefix", "suffix")
        ),
    )


def load_problems_with_prompts(
    dataset: DataFrame,
    builder: PromptBuilder = PLAIN_PROMPTER,
    within: Sequence[str] = (),
) -> DataFrame:
    """Load problems with their prompts. Prompts are only shuffled if they are used downstream."""
    return load_problems(builder.with_prompts(dataset), within=within)


def build_prompt_parts(
    dataset: DataFrame, builder: PromptBuilder = CONTEXT_PROMPTER
) -> DataFrame:
    """Render the context and infill parts of each loaded problem, without limiting their combined length."""
    parts = {
        "context_part": builder.context_part(builder.items()),
        "infill_part": builder.infill_part(),
    }
    return load_problems(dataset, parts).select("problem_id", *parts)


def sweep_budgets(
    dataset: DataFrame, budgets: Sequence[int], layout: PromptLayout = INFILL_MARKERS
) -> DataFrame:
    """Compute truncation and empty-prompt statistics for each token budget, using only text lengths."""
    builder = PromptBuilder(layout, use_context=True)
    empty = lit("")
    lengths = {
        "frame_chars": length(builder.context_part())
        + length(layout.infill_part(empty, empty)),
        "prefix_chars": length("prefix"),
        "suffix_chars": length("suffix"),
        "item_chars": transform(builder.items(), lambda item: length(item)),
    }
    overhead, prefix_len, suffix_len, item_lens = map(col, lengths)
    has_context = array_size(item_lens) > 0

    def evaluate_budget(budget: Budget) -> Column:
        prefix_limit = budget.prefix_chars(has_context)
        suffix_limit = budget.suffix_chars(has_context)
        fit = budget.fit(
            overhead
            + least(prefix_len, prefix_limit)
            + least(suffix_len, suffix_limit),
            item_lens,
        )
        return record(
            prefix_cut=prefix_len > prefix_limit,
            suffix_cut=suffix_len > suffix_limit,
            fit=fit,
        )

    def aggregate_results(tokens: int) -> Column:
        result = col(f"at_{tokens}")
        return record(
            budget=lit(tokens),
            problems=count("*"),
            prefixes_cut=count_if(result.prefix_cut),
            suffixes_cut=count_if(result.suffix_cut),
            empty_prompts=count_if(result.fit.chars == 0),
            items_used=zeroifnull(F.sum(result.fit["items"])),
            prompt_chars=zeroifnull(F.sum(result.fit.chars)),
        )

    return (
        load_problems(dataset, lengths)
        .select(
            evaluate_once(
                **{
                    f"at_{tokens}": evaluate_budget(Budget(tokens))
                    for tokens in budgets
                }
            )
        )
        .agg(array(*map(aggregate_results, budgets)).alias("rows"))
        .select(inline("rows"))
    )
