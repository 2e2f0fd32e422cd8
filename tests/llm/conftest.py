import os

import pytest

#: Made up for the tests: prose, markup, personal data and damage that no real source holds.
WORDS = "the of and mill river stone house light water field morning paper green door window hill road".split()


@pytest.fixture(scope="session")
def vocabulary():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="session")
def prose():
    """``prose(seed, n)``: n invented words, the same for the same seed."""
    import random

    def make(seed, n):
        draw = random.Random(seed)
        return " ".join(draw.choice(WORDS) + str(draw.randrange(60)) for _ in range(n))

    return make


@pytest.fixture(scope="session")
def table(spark):
    """Documents with columns whose names the operators use themselves."""

    def make(rows):
        columns = "doc_id bigint, text string, node bigint, key string, row string, n_chars bigint"
        return spark.createDataFrame([(i, t, 7, "k", "r", -1) for i, t in rows], columns)

    return make
