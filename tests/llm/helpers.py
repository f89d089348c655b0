import random

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"
#: Columns that the operators add or use inside, to show that a caller's columns of these names do no harm.
CLASHING = ("text_key", "id_key", "fingerprint", "shard", "slot", "size", "weight", "place", "block", "name", "language")


def words(rng: random.Random, n: int) -> list[str]:
    """Made-up words; few of them repeat by chance."""
    return ["".join(rng.choice("abcdefghijklmnoprstuvwyz") for _ in range(rng.randint(2, 9))) for _ in range(n)]


def odd_texts() -> list[str | None]:
    """Made-up texts: ordinary, copied, nearly copied, missing, empty, blank, non-ASCII, and one very long."""
    rng = random.Random(4)
    base = words(rng, 300)
    near = [*base[:150], "changed", *base[151:]]
    long = words(rng, 30_000)
    return [None, "", "  \t\n ", "one", "two words", "Ünïcode ßtraße  KELVIN K", " ".join(base), " ".join(base).upper(),
            " ".join(near), " ".join(words(rng, 200)), " ".join(long), " ".join(long[:100]), "\n\n", "same\nsame\nother"]


def documents(spark, texts, extra: bool = True):
    """One document per text, the first two rows repeated, one without an id, and clashing extra columns."""
    data = [(i, t, ["en", None, "de"][i % 3], ["a", "a", "a", None, "b"][i % 5], None) for i, t in enumerate(texts)]
    df = spark.createDataFrame([*data, *data[:2], (None, texts[-1], None, None, None)], SCHEMA)
    for name in CLASHING if extra else ():
        df = df.selectExpr("*", f"'x' as {name}")
    return df


def empty(spark):
    return spark.createDataFrame([], SCHEMA)
