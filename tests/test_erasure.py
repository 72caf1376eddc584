"""Correctness and performance tests for removing every occurrence of a comment's text."""

import random
import timeit
import tracemalloc
from functools import reduce

import pytest

from gapsmith.operators import java
from gapsmith.syntax.erasure import erase
from tests.support import rows, source_files


def reference_erase(text, comments):
    return reduce(lambda acc, comment: acc.replace(comment, ""), comments, text)


def make_many_comments(size):
    comments = [f"// note {i}" for i in range(size // 40)]
    return (
        "".join(f"int field = compute(1, 2); {comment}\n" for comment in comments),
        comments,
    )


def make_single_run(size):
    return f'{"/" * size}\nString s = "{"/" * (2 * size - 1)}";', ["/" * size]


def make_runs_of_all_lengths(size):
    comments = ["/" * length for length in range(int((2 * size) ** 0.5), 1, -1)]
    return "\n".join(comments), comments


def make_shared_suffix_comments(size):
    comments = [*["// a"] * (size // 20), *(f"// {i} // a" for i in range(size // 20))]
    return "\n".join(comments), comments


def make_cascading_matches(size):
    return "/*" * (size // 20) + "a*/" * (size // 20), ["/*a*/"] * (size // 20)


def make_partial_match_run(size):
    return "/" * size + "\n" + "/" * size + "x", ["/" * size + "x", "//"]


WORST_CASE_GENERATORS = [
    make_many_comments,
    make_single_run,
    make_runs_of_all_lengths,
    make_shared_suffix_comments,
    make_cascading_matches,
    make_partial_match_run,
]


@pytest.mark.parametrize(
    ("letters", "longest"), [("//*ab\n", 3), ("///a", 6), ("/*", 4)]
)
def test_erase_matches_sequential_replacement(letters, longest):
    rng = random.Random(1)
    for _ in range(5000):
        candidates = [
            "/" + "".join(rng.choices(letters, k=rng.randint(0, longest)))
            for _ in range(rng.randint(1, 8))
        ]
        text = "".join(rng.choices([*letters, *candidates], k=rng.randrange(40)))
        for _ in range(rng.randrange(6)):
            offset = rng.randint(0, len(text))
            text = text[:offset] + rng.choice(candidates) + text[offset:]
        comments = rng.choices(candidates, k=rng.randrange(12))
        assert erase(text, comments) == reference_erase(text, comments)


@pytest.mark.parametrize("make", WORST_CASE_GENERATORS)
def test_erase_runtime_is_linear_in_file_size(make):
    def measure_runtime(size):
        text, comments = make(size)
        return min(timeit.repeat(lambda: erase(text, comments), number=1, repeat=3))

    assert erase(*make(20_000)) == reference_erase(*make(20_000))
    assert measure_runtime(160_000) < 24 * measure_runtime(20_000)


def test_peak_memory_per_character_is_bounded_for_repeated_slashes():
    text = "/" * 200_000
    tracemalloc.start()
    assert erase(text, [text]) == ""
    peak_bytes = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak_bytes < 40 * len(text)


def test_removes_comment_of_one_million_slashes(spark):
    files_df = source_files(spark, [("A.java", f"class A {{\n{'/' * 1_000_000}\n}}")])
    assert rows(java.extract_comment_free_bodies(files_df)) == [
        {"file_id": 0, "comments": 1, "file_body": "class A {\n\n}"}
    ]
