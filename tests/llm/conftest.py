import pytest

# Columns named like ones that operators use themselves.
EXTRA = "id int, n int, part int, key int, row int, size int, range int, label int, slot int, component_id int"


@pytest.fixture(scope="session")
def make_docs(spark):
    """Documents from (doc_id, text[, lang, source]), with columns whose names clash."""
    def make(rows):
        full = [(*r, *[None] * (4 - len(r)), *range(10)) for r in rows]
        return spark.createDataFrame(full, f"doc_id long, text string, lang string, source string, {EXTRA}")
    return make
