"""Validates the repository checkouts that a mapping was generated from."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, col, get, lit, nullif, rtrim, when

from gapsmith.functions.arrays import or_empty


def _command_output(col_name: str) -> Column:
    return nullif(rtrim(col(col_name), lit("\r\n")), lit(""))


def validate_checkouts(repos: DataFrame) -> DataFrame:
    """Return each checkout's ``status``: ``ok`` if it has exactly one repository with a URL and a commit hash."""
    visible_entries = F.filter(
        or_empty(col("checkout_entries")), lambda name: ~name.startswith(".")
    )
    entry_count = array_size(visible_entries)
    url = _command_output("repo_url")
    commit = _command_output("commit_hash")
    status = (
        when(entry_count == 0, "no_repo")
        .when(entry_count > 1, "several_repos")
        .when(url.isNull(), "no_url")
        .when(commit.isNull(), "no_commit")
        .otherwise("ok")
    )
    return repos.select(
        "repo_id",
        status.alias("status"),
        entry_count.alias("visible_entries"),
        when(entry_count == 1, get(visible_entries, 0)).alias("repo_name"),
        url.alias("repo_url"),
        commit.alias("commit_hash"),
    )
