import os
from collections.abc import Callable

import pytest

# Spark's Python workers import the library too.
os.environ["PYTHONPATH"] = os.pathsep.join([os.getcwd(), os.environ.get("PYTHONPATH", "")])


@pytest.fixture
def documents(spark) -> Callable:
    """A documents table of made-up (doc_id, text, lang, source) rows."""
    return lambda rows: spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
