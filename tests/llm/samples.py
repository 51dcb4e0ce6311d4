"""Made-up texts for the tests, odd ones included."""

import random

ODD = [None, "", " \t\n", "x", "é", "two words", "A a A a", "one\n\none\none", "tab\tand\x0bvertical", "日本語 テキスト 日本語"]
WORDS = ["alpha", "beta", "gamma", "delta", "Épsilon", "zeta,", "eta.", "theta", "iota", "kappa", "la", "mu", "nü"]


def prose(seed: int, n: int) -> str:
    rng = random.Random(seed)
    return "".join(rng.choice(WORDS) + rng.choice("  \n ") for _ in range(n))


def documents(spark, texts):
    return spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")


def corpus() -> list:
    """Odd texts, long ones, exact copies, near copies and shared passages."""
    long, shared = prose(1, 900), prose(2, 60)
    near = long.split(" ")
    near[300] = "changed"
    return [*ODD, long, long, " ".join(near), *(prose(i, 40) + shared + prose(i + 50, 30) for i in range(3, 9)),
            "ab" * 200, "a" * 350, shared]
