"""Writing records as text lines and fanning several outputs out in one pass.

Every writer takes the output folder as an argument and refuses to write into
an existing one (``errorifexists``), so a rerun never mixes old and new files.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eddy.functions.text import labelled
from eddy.session import stored


#: Labels whose files a task keeps open at once.
OPEN_LABELS = 32


def write_lines(df: DataFrame, line, path: str, label: str = "") -> str:
    """Write one text line per row: ``label> line``, or the line alone for an empty label.

    Nothing is escaped or trimmed. Returns ``path``.
    """
    c = F.col(line) if isinstance(line, str) else line
    df.select(labelled(c, label).alias("value")).write.mode("errorifexists").text(path)
    return path


def write_fanout(df: DataFrame, label_col: str, line_col: str, path: str) -> str:
    """Write each row's line into ``path/<label_col>=<label>/``, all labels in one pass.

    ``df`` holds the rows of every output, tagged by ``label_col``; one
    partitioned write scans it once, however many outputs there are. A task keeps
    the files of up to ``OPEN_LABELS`` labels open, so that it need not hold and
    sort its lines by label.
    """
    conf, setting = df.sparkSession.conf, "spark.sql.maxConcurrentOutputFileWriters"
    usual = conf.get(setting)
    conf.set(setting, str(OPEN_LABELS))
    try:
        df.select(F.col(line_col).alias("value"), label_col).write.mode("errorifexists").partitionBy(label_col).text(path)
    finally:
        conf.set(setting, usual)
    return path


def write_partitioned(df: DataFrame, tag_col: str, path: str) -> str:
    """Write the rows as Parquet into one folder per value of ``tag_col``, in one pass."""
    df.write.mode("errorifexists").partitionBy(tag_col).parquet(path)
    return path


def print_rows(df: DataFrame, lines: list[tuple[Column | str, Column]], name: str) -> DataFrame:
    """Write each row together with the lines that it prints, in one pass, and return the rows reread.

    ``lines`` gives a label (a text or a column) and a text for every line. The
    column ``printed`` holds them as ``label> text``, or the text alone for an
    empty label.
    """
    texts = [F.concat(label, F.lit("> "), text) if isinstance(label, Column) else labelled(text, label) for label, text in lines]
    return stored(df.withColumn("printed", F.array(*texts)), name)
