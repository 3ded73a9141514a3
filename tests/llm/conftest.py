import os
import random

import pytest

# Python workers import the package from the folder that holds it.
ROOT = os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
os.environ["PYTHONPATH"] = os.pathsep.join(p for p in (ROOT, os.environ.get("PYTHONPATH")) if p)


@pytest.fixture(scope="session")
def texts():
    """Made-up texts by id: near copies, shared passages, odd white space, empty and long ones."""
    pick = random.Random(4)
    words = [f"w{n}" for n in range(400)]
    passage = [pick.choice(words) for _ in range(70)]
    found = {}
    for n in range(60):
        own = [pick.choice(words) for _ in range(pick.randint(1, 160))]
        if n % 7 == 3:
            own[5:5] = passage
        if n % 5 == 4:
            own = found[n - 1].split()
            own[len(own) // 2:len(own) // 2 + 1] = ["Changed"]
        found[n] = " ".join(own)
    found |= {60: "", 61: None, 62: " \n\t ", 63: "a b  c\n d", 64: found[0], 65: found[0].upper(), 66: "é" * 300,
              67: " ".join(passage * 40), 68: "x  \n  y <|endoftext|> z  "}
    return found


@pytest.fixture(scope="session")
def docs(spark, texts):
    """The texts with extra columns whose names the operators use inside, a row without id and a repeated row."""
    rows = [(i, t, "x", 1, None) for i, t in texts.items()]
    return spark.createDataFrame(
        rows + [rows[1], (None, "no id", "x", 1, None)], "doc_id long, text string, id string, size int, component string")


@pytest.fixture(scope="session")
def nothing(docs):
    return docs.where("false")
