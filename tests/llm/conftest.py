import pytest

# Made-up documents: nulls, an empty and a blank text, repeated rows, a long text.
WORDS = ("alpha beta gamma delta epsilon zeta eta theta iota kappa lambda mu nu xi omicron pi rho sigma tau "
         "upsilon phi chi psi omega").split()


def sentence(start, length, step=1):
    return " ".join(WORDS[(start + step * i * (1 + i // 7)) % len(WORDS)] + str(i % 5) for i in range(length))


ODD_DOCS = [
    (1, sentence(0, 60), "en", "a", 7), (2, sentence(0, 60), "en", "b", 7), (3, None, None, None, None),
    (4, "", "en", "a", 0), (5, " \n\t", "en", None, 3), (6, sentence(3, 80, 5), "fr", "a", 7),
    (7, sentence(3, 80, 5) + " extra", "fr", "a", 7), (8, "two words", "en", "c", 9),
    (8, "two words", "en", "c", 9), (9, sentence(5, 9000, 3), "en", "a", 7), (10, "TWO words", "en", "c", 9),
]
SCHEMA = "doc_id long, text string, lang string, source string, size int"


@pytest.fixture(scope="session")
def docs(spark):
    return spark.createDataFrame(ODD_DOCS, SCHEMA)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)
