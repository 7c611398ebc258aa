import os

import pytest

# Python workers import the package too.
os.environ["PYTHONPATH"] = os.pathsep.join([os.getcwd(), os.environ.get("PYTHONPATH", "")])


@pytest.fixture(scope="session")
def documents(spark):
    """Makes a table of documents; a row is (doc_id, text, source) and has extra columns named like results."""

    def make(rows):
        rows = [(i, t, s, "x", 1) for i, t, s in rows]
        return spark.createDataFrame(rows, "doc_id long, text string, source string, size string, kind int")

    return make
