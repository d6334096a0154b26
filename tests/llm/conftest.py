import os
import tempfile

import pytest
from pyspark.sql import SparkSession


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="corpus-tests-")
    session = (SparkSession.builder.master("local[*]")
               .config("spark.sql.shuffle.partitions", "4")
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.checkpoint.dir", os.path.join(scratch, "checkpoints"))
               .getOrCreate())
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def corpus(spark):
    """Made-up texts for these tests: null, empty, blank, short, long and
    repeated ones, near copies, shared passages, and columns whose names an
    operator might use itself."""
    import random

    rng = random.Random(4)
    word = lambda: "".join(rng.choice("abcdeéßfgh") for _ in range(rng.randint(1, 7)))
    base = [[word() for _ in range(rng.randint(20, 120))] for _ in range(30)]
    passage = " ".join(word() for _ in range(40))
    texts = [" ".join(w) for w in base]
    texts += [t[:len(t) // 2] + " " + passage + "\n" + t[len(t) // 2:] for t in texts[:8]]
    texts += [" ".join([*w[:-1], "changed"]) for w in base[8:14]]
    texts += [texts[3], texts[3], "", None, "  \n\t ", "one", "one", "Two Words", "a " * 3000, "0123 !!", texts[5].upper()]
    return spark.createDataFrame(
        [(i * 3, t, "en" if i % 2 else None, ["web", "web", "books", None][i % 4], i, i) for i, t in enumerate(texts)],
        "doc_id long, text string, lang string, source string, _key long, score long")
