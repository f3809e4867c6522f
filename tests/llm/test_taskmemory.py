from collections import Counter

import pandas as pd
from pyspark.sql import functions as F

from strata.llm import class_lm, taskmemory


def test_counts_are_passed_on_in_parts(monkeypatch):
    monkeypatch.setattr(taskmemory, "WORDS", 10)
    texts = [" ".join(f"w{i * j % 97}" for j in range(5)) for i in range(60)] + [None, ""]
    parts = list(class_lm._count_words(iter([pd.DataFrame({"text": texts[:40]}), pd.DataFrame({"text": texts[40:]})])))
    assert len(parts) > 5 and max(map(len, parts)) <= 10 + 6
    total = Counter()
    for part in parts:
        total.update(dict(zip(part["word"], part["n"].tolist())))
    assert total == Counter(w for t in texts for w in [*(t or "").split(), ""])


def test_long_texts_come_in_small_batches(spark):
    docs = spark.range(0, 3000, 1, 1).select(F.repeat(F.lit("abc "), 1000).alias("text"))
    before = spark.conf.get("spark.sql.execution.arrow.maxBytesPerBatch", None)
    taskmemory.limit_batches(spark)
    sizes = [r.n for r in docs.mapInPandas(lambda batches: (pd.DataFrame({"n": [len(b)]}) for b in batches), "n long").collect()]
    assert sum(sizes) == 3000 and max(sizes) < 1500
    if before is None:
        spark.conf.unset("spark.sql.execution.arrow.maxBytesPerBatch")
