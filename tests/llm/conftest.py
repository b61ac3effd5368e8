"""Shared fixtures for the test corpus directories."""

from __future__ import annotations

import pytest

from tests.llm.made_up_corpus import odd_corpus, write_corpus


@pytest.fixture(scope="session")
def odd_corpus_dir(spark, tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_corpus(tmp_path_factory.mktemp("odd_corpus"), odd_corpus())


@pytest.fixture(scope="session")
def empty_corpus_dir(spark, tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_corpus(tmp_path_factory.mktemp("empty_corpus"), {})


@pytest.fixture(scope="session")
def corpus_dirs(
    sample_dir: str, odd_corpus_dir: str, empty_corpus_dir: str
) -> list[str]:
    return [sample_dir, odd_corpus_dir, empty_corpus_dir]
