import pytest

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"


@pytest.fixture(scope="session")
def make_docs(spark):
    """Builds a documents table from texts, numbered from 0 unless (id, text) pairs are given."""

    def make(texts):
        rows = [t if isinstance(t, tuple) else (i, t) for i, t in enumerate(texts)]
        return spark.createDataFrame([(i, t, None, "web", len(t or "")) for i, t in rows], SCHEMA)

    return make


# Made-up texts with the shapes that break text code: null, empty, blank, accents, odd white space, repeats.
ODD_TEXTS = [
    None,
    "",
    " ",
    "\n\n",
    "It's  fine,   they'll say\tso.\r\n\n x ",
    "É é ÉTÉ été  mixed \u0085 spaces",
    "12 345 6,78 kg \U0001f600\U0001f600 你好",
    "<|endoftext|> inside <|endoftext|>",
    "a\x1cb \x1d\x1e c\x1f",
    "same same same same same same same same same same",
    "same same same same same same same same same same",
    "x" * 30_000,
    "long words and lines \n" * 3_000,
]


@pytest.fixture(scope="session")
def odd_texts():
    return ODD_TEXTS
