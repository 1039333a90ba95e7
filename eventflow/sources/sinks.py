"""Text report sinks: one line per row, sharded, optionally one folder per tag."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def write_lines(df: DataFrame, line: Column | str, path: str) -> None:
    """Write one text line per row into sharded files under ``path``, which must not exist yet.

    Shards are written in parallel by the tasks that computed them; nothing
    is gathered on one machine.
    """
    col = F.col(line) if isinstance(line, str) else line
    df.select(col.alias("value")).write.mode("errorifexists").text(path)


def write_lines_by_tag(df: DataFrame, tag: str, line: Column | str, path: str) -> None:
    """Write each tag's lines into its own folder ``path/<tag>=<value>/``.

    Every task writes the tags it holds, so a tag holding most rows is still
    written by many tasks in parallel rather than funnelled into one.
    """
    col = F.col(line) if isinstance(line, str) else line
    (df.select(F.col(tag), col.alias("value"))
     .write.mode("errorifexists").partitionBy(tag).text(path))
