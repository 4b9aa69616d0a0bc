import pytest


@pytest.fixture(scope="session")
def tokenizer_file():
    import os

    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="session")
def table(spark):
    """Builds a table (doc_id, text), with columns beside them whose names operators may use themselves."""

    def build(rows):
        made = [(i, text, "x", 7, [1]) for i, text in rows]
        return spark.createDataFrame(made, "doc_id bigint, text string, line string, n_lines int, ids array<int>").repartition(3)

    return build
