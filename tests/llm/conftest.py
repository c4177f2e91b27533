import random

import pytest

KINDS = "doc_id long, text string, lang string, source string, n_chars long, kept string, score string, n_tokens string, part int, gone_row int, gone_id int, found int"


@pytest.fixture(scope="session")
def texts():
    """Made-up documents: odd ones, exact and near copies, and passages that several share."""
    rng = random.Random(3)
    vocabulary = ["".join(rng.choices("abcdefgh", k=rng.randint(1, 5))) for _ in range(400)]
    prose = lambda n: " ".join(rng.choice(vocabulary) for _ in range(n))
    passage, base = prose(40), prose(120).split()
    found = {0: None, 1: "", 2: " \t\n", 3: "word", 4: "Two words", 5: "two  WORDS", 6: "1234 !!! ²", 7: "été ▁ \U0001f600\x00x"}
    for i in range(10, 40):
        found[i] = prose(rng.randint(5, 200)) + (" " + passage if i % 3 == 0 else "") + ("\n" + prose(9) if i % 4 == 0 else "")
    for i in range(40, 60):
        near = list(base)
        near[rng.randrange(len(near))] = "changed"
        near[-1] = rng.choice(vocabulary)
        found[i] = " ".join(near)
    for i in range(60, 66):
        found[i] = found[20].replace(" ", "  " if i % 2 else " ")
    found[70] = prose(60_000)
    found[71] = found[70] + " end"
    found[72] = "x" * 300_000
    return found


@pytest.fixture(scope="session")
def documents(spark, texts):
    """The documents as a table, with columns whose names the operators use themselves."""
    rows = [(i, t, None if i % 5 == 0 else "en", None, None, "a", "b", "c", 1, 2, 3, 4) for i, t in texts.items()]
    return spark.createDataFrame(rows, KINDS).repartition(5)


@pytest.fixture(scope="session")
def no_documents(spark):
    return spark.createDataFrame([], KINDS)
