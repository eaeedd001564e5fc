"""Tests that classifiers give the same predictions after saving and loading. The insult is synthetic test data."""

import pyarrow as pa
import pytest

from cardlens.llm.language import (
    LanguageModel,
    identify_languages,
    train_language_identifier,
)
from cardlens.llm.model_files import load_model, save_model
from cardlens.llm.toxicity import ToxicityModel, train_toxicity_model
from tests.llm.support import EDGE_CASE_TEXTS, corpus, generate_text
from tests.support import create_df, tuples


@pytest.mark.parametrize(
    "examples",
    [[], [(generate_text(0, 30), "soft"), (generate_text(0, 30, "zsch grk"), "hard")]],
)
def test_language_model_round_trips_and_is_not_overwritten(spark, tmp_path, examples):
    model = train_language_identifier(
        create_df(spark, "text string, lang string", examples)
    )
    docs = corpus(spark, EDGE_CASE_TEXTS)
    save_model(spark, model, str(tmp_path))
    loaded = load_model(spark, LanguageModel, str(tmp_path))
    assert tuples(identify_languages(docs, loaded)) == tuples(
        identify_languages(docs, model)
    )
    with pytest.raises(FileExistsError):
        save_model(spark, model, str(tmp_path))


def test_toxicity_model_round_trips_and_fails_to_load_as_wrong_type(spark, tmp_path):
    texts = [generate_text(seed, 40) + " dunderhead" * (seed % 2) for seed in range(40)]
    docs = corpus(spark, texts)
    model = train_toxicity_model(docs, docs.selectExpr("doc_id", "doc_id % 2 AS toxic"))
    save_model(spark, model, str(tmp_path))
    scores = load_model(spark, ToxicityModel, str(tmp_path)).score(pa.array(texts))
    assert (scores == model.score(pa.array(texts))).all() and scores[0] < 0.5 < scores[
        1
    ]
    with pytest.raises(ValueError, match="holds no LanguageModel"):
        load_model(spark, LanguageModel, str(tmp_path))
