"""Corpus fixtures for the text operator tests."""

import pytest

from tests.llm.support import EDGE_CASE_TEXTS, generate_text, write_corpus
from tests.support import data_folder

# Synthetic test data.
EDGE_CASE_URLS = (
    None,
    "",
    "example.org/es/1",
    "://",
    "HTTP://WWW.Example.ORG/es/x?y#z",
    "http://example.org",
    "http://example.org:80/es/",
    "http://example.org/en/19",
    "http://notexample.org/es/",
    "http://example.org/ES/",
    "http://org/",
    "http://a.com/?http://example.org/es/",
    "http://casino.com/fr/\nx",
    "http://É.casino.net/example.org/es/" + "x/" * 5000,
)


@pytest.fixture(scope="session")
def corpora(tmp_path_factory) -> dict[str, str]:
    edge_case_tables = {
        "documents": [
            (i - 3, text, ["en", None][i % 2]) for i, text in enumerate(EDGE_CASE_TEXTS)
        ],
        "labels": [
            (None, 1, 1),
            (1, None, None),
            (6, 1, 0),
            (6, 1, 0),
            (8, 0, 1),
            (8, 1, 0),
            (9, 7, 7),
            (99, 0, 1),
        ],
        "benchmark": [
            (0, None),
            (1, ""),
            (2, "?!"),
            (None, generate_text(1, 20)),
            (4, generate_text(3, 20)),
            (4, generate_text(3, 20)),
        ],
        "pages": [
            (page_id, *page)
            for page_id, page in enumerate(
                zip(EDGE_CASE_URLS, EDGE_CASE_TEXTS, strict=True)
            )
        ],
    }
    return {
        "sample": data_folder("sf0.001"),
        "odd": write_corpus(tmp_path_factory.mktemp("odd_corpus"), edge_case_tables),
        "empty": write_corpus(tmp_path_factory.mktemp("empty_corpus"), {}),
    }
