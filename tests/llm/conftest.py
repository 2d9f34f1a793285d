import os
from pathlib import Path

import pytest

from gmvlake.llm.vocabulary import Vocabulary

# Python workers of the test session import the library from the source folder.
os.environ["PYTHONPATH"] = os.pathsep.join(filter(None, [str(Path(__file__).resolve().parents[2]), os.environ.get("PYTHONPATH")]))


@pytest.fixture(scope="session")
def vocabulary():
    return Vocabulary.load(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


@pytest.fixture(scope="session")
def documents(spark):
    """Builds documents with an extra column from texts; ids are the positions."""
    def build(texts, partitions=3):
        rows = [(i, text, None) for i, text in enumerate(texts)]
        return spark.createDataFrame(rows, "doc_id long, text string, label string").repartition(partitions)
    return build
