"""Keeping the memory of Python tasks apart from the size of their share of the texts."""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterable, Iterator

import pandas as pd
from pyspark.sql import SparkSession

#: Bytes of rows that a Python task takes at once.
BATCH_BYTES = 4 << 20
#: Different words that a task counts before it passes their counts on.
WORDS = 150_000


def limit_batches(spark: SparkSession) -> None:
    """Hand rows to Python tasks in batches of at most ``BATCH_BYTES``, from now on in this session.

    Whole texts then come by the thousand or fewer, and narrow rows by as many as before.
    A limit that the session already has stays.
    """
    name = "spark.sql.execution.arrow.maxBytesPerBatch"
    if spark.conf.get(name, None) is None:
        spark.conf.set(name, str(BATCH_BYTES))


def counted_words(batches: Iterable[pd.DataFrame], words: Callable[[str | None], list]) -> Iterator[Counter]:
    """Counts of the ``words`` of all texts, in parts of little more than ``WORDS`` different ones."""
    counts: Counter = Counter()
    for batch in batches:
        for text in batch["text"]:
            counts.update(words(text))
            if len(counts) > WORDS:
                yield counts
                counts = Counter()
    if counts:
        yield counts
