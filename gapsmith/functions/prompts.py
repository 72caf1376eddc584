"""Prompt layouts and token budgets."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import aggregate, concat, least, lit, when

from gapsmith.functions.arrays import record

CHARS_PER_TOKEN = 4
MAX_CONTEXT_ITEMS = 15

# Budget percentages for the prefix and suffix, each as (without, with) retrieved context.
PREFIX_PERCENT = (60, 50)
SUFFIX_PERCENT = (40, 20)

# Special tokens that the evaluated models were trained with; the bars are U+FF5C, the blocks U+2581.
REPO_MARKER = "<repo_name>"
FIM_BEGIN = "<｜fim▁begin｜>"
FIM_HOLE = "<｜fim▁hole｜>"
FIM_END = "<｜fim▁end｜>"


@dataclass(frozen=True)
class PromptLayout:
    """A named prompt template: the ``context_part`` followed by the ``infill_part``.

    ``context_item`` takes a file name and a chunk. ``context_part`` takes the repository, the LF-joined
    items and the file path. ``infill_part`` takes the prefix and the suffix. Each should include its
    arguments exactly once and unchanged, because context is fitted to the budget by length alone.
    """

    name: str
    context_item: Callable[[Column, Column], Column]
    context_part: Callable[[Column, Column, Column], Column]
    infill_part: Callable[[Column, Column], Column]


def _concat_parts(*parts: Column | str) -> Column:
    return concat(*map(lit, parts))


INFILL_MARKERS = PromptLayout(
    name="infill_markers",
    context_item=lambda filename, chunk: _concat_parts("#", filename, "\n", chunk),
    context_part=lambda repo, items, path: _concat_parts(
        REPO_MARKER, repo, "\n", items, "\n#", path, "\n"
    ),
    infill_part=lambda prefix, suffix: _concat_parts(
        FIM_BEGIN, prefix, FIM_HOLE, suffix, FIM_END
    ),
)


@dataclass(frozen=True)
class Budget:
    """A prompt size limit in tokens, estimated at four code points per token."""

    tokens: int = 50_000

    @property
    def chars(self) -> int:
        """Exclusive upper bound on the prompt length, in characters."""
        return self.tokens * CHARS_PER_TOKEN

    def _share(self, percents: tuple[int, int], has_context: Column) -> Column:
        without_context, with_context = (
            self.tokens * percent // 100 * CHARS_PER_TOKEN for percent in percents
        )
        return when(has_context, with_context).otherwise(without_context)

    def prefix_chars(self, has_context: Column) -> Column:
        """Return the number of characters to keep from the end of a prefix."""
        return self._share(PREFIX_PERCENT, has_context)

    def suffix_chars(self, has_context: Column) -> Column:
        """Return the number of characters to keep from the start of a suffix."""
        return self._share(SUFFIX_PERCENT, has_context)

    def fit(self, base_chars: Column, item_chars: Column) -> Column:
        """Return how many leading context ``items`` fit with the base prompt, and the total length in ``chars``.

        Both are 0 if the base prompt alone is too long.
        """

        def add_item(acc: Column, size: Column) -> Column:
            total_chars = acc.chars + size + least(acc["items"], lit(1))
            updated = record(items=acc["items"] + 1, chars=total_chars, full=lit(False))
            fits = ~acc.full & (total_chars < self.chars)
            return when(fits, updated).otherwise(acc.withField("full", lit(True)))

        too_long = base_chars >= self.chars
        initial = record(
            items=lit(0), chars=when(too_long, 0).otherwise(base_chars), full=too_long
        )
        return aggregate(item_chars, initial, add_item)


DEFAULT_BUDGET = Budget()
