import pytest


@pytest.fixture()
def docs(spark):
    """Made-up documents with odd rows: a null text, an empty one, a null id and a repeated row."""

    def make(*texts, first=1):
        rows = [(first + i, t, "en") for i, t in enumerate(texts)]
        odd = [(901, None, None), (902, "", "en"), (None, "no id here", "en"), (903, "twice", "en"), (903, "twice", "en")]
        return spark.createDataFrame(rows + odd, "doc_id long, text string, lang string")

    return make
