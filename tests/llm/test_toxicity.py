import numpy as np
import pytest

from colscope.llm import toxicity


def test_a_model_is_fitted_outside_the_driver(spark, monkeypatch):
    # Texts made up for the test.
    rows = [(k, f"vile words {k}" if k % 10 == 0 else f"kind words {k}", int(k % 10 == 0)) for k in range(400)]
    wanted = toxicity.train([r[1] for r in rows], [r[2] for r in rows])
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    monkeypatch.setattr(type(docs), "toPandas", lambda self: pytest.fail("texts were sent to the driver"))
    found = toxicity.train_on(docs.select("doc_id", "text"), docs.select("doc_id", "toxic"))
    texts = ["vile words", "kind words"]
    assert np.allclose(found.scores(texts), wanted.scores(texts))
