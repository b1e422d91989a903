import pytest

from tests.llm.corpora import EDGE_CASE_TEXTS, make_document_rows, prose, write_corpus


@pytest.fixture(scope="session")
def odd_corpus(spark, tmp_path_factory):
    texts = [*EDGE_CASE_TEXTS[:-1], prose(2, 2000)]
    page = "<p>é" + "x" * 95
    html_pages = [
        None,
        "",
        page,
        page,
        page[:-1],
        page[:-1],
        page,
        "\r\n\r\nWARC/1.1\r\n" * 20,
        prose(2, 30_000),
    ]
    return write_corpus(
        tmp_path_factory.mktemp("odd_corpus"),
        documents=[*make_document_rows(texts), (-7, "negative id", None, None, None)],
        labels=[
            (0, 1, 0),
            (1, None, None),
            (3, 0, 1),
            (13, 1, 0),
            (999, 1, 1),
            (None, 0, 0),
            (5, 7, -1),
        ],
        benchmark=[
            (10, prose(1, 30)),
            (9, prose(1, 14)),
            (2, "TWO, words!"),
            (3, None),
            (4, "..."),
            (5, "a a a"),
        ],
        pages=[
            (9 - n, None if n % 2 else "http://a.example/\r\né b", html)
            for n, html in enumerate(html_pages)
        ],
    )


@pytest.fixture(scope="session")
def empty_corpus(spark, tmp_path_factory):
    return write_corpus(tmp_path_factory.mktemp("empty_corpus"))
