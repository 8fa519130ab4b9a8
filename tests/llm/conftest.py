"""A small made-up corpus with odd rows, and the tokenizer folder."""

import os
import random

import pytest

WORDS = "the river ran past old mills and quiet farms while people walked home along dusty roads in late summer".split()


def prose(seed: int, n_words: int = 120) -> str:
    """Made-up text, the same for the same seed."""
    draw = random.Random(seed)
    return " ".join(draw.choice(WORDS) + str(draw.randrange(40)) * (draw.random() < 0.3) for _ in range(n_words)) + "."


@pytest.fixture(scope="session")
def tokenizer_dir():
    return os.environ["TOKENIZER_DIR"]


@pytest.fixture(scope="session")
def texts():
    shared = prose(1)
    return [
        (1, shared),
        (2, shared.replace(" ", "\t\n", 3)),
        (3, prose(2) + " " + shared[100:420] + " " + prose(3)),
        (4, None),
        (5, ""),
        (6, " \n "),
        (7, prose(4, 9000)),
        (8, "é漢字🙂 " * 90),
        (9, prose(5)),
        (9, prose(5)),
        (9, prose(6)),
        (None, prose(7)),
        (None, None),
        (10, "x" * 700),
        (11, "<|endoftext|> it's 's   \x1c　 end\r\n\n"),
    ]


@pytest.fixture(scope="session")
def docs(spark, texts):
    """The texts with extra columns whose names operators use themselves."""
    rows = [(i, t, "id", 1, 2, "h", "r") for i, t in texts]
    return spark.createDataFrame(rows, "doc_id long, text string, id string, piece int, length int, hash string, row string").repartition(3)


@pytest.fixture(scope="session")
def no_docs(docs):
    return docs.where("false")
