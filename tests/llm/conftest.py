"""Shared fixtures for the corpus operator tests."""

import pytest

from adlantern.llm.vocabulary import load_vocabulary


@pytest.fixture(scope="session")
def vocabulary():
    return load_vocabulary()


@pytest.fixture
def spread_out(configure, like_a_cluster):
    """Use three shuffle partitions so each stage runs several tasks without many empty ones."""
    configure({"spark.sql.shuffle.partitions": "3"})
