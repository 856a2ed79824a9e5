"""Fixtures for the corpus operator tests."""

import pytest

from linework.llm.vocabulary import load_vocabulary
from linework.session import session_settings


@pytest.fixture(autouse=True)
def few_partitions(request):
    """Reduce shuffle partitions, since task startup dominates run time on tiny corpora."""
    if "spark" not in request.fixturenames:
        yield
        return
    with session_settings(
        request.getfixturevalue("spark"), {"spark.sql.shuffle.partitions": "3"}
    ):
        yield


@pytest.fixture(scope="session")
def vocabulary():
    """Load the default BPE model."""
    return load_vocabulary()
