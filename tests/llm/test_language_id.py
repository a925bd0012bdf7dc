import zlib

import numpy as np
import pyarrow.parquet as pq
import pytest

from closecall.llm import queries
from closecall.llm.byte_cnn import PADDING, ByteCnn
from closecall.llm.language_id import (
    WINDOW_BYTES,
    LanguageModel,
    fit_language_model,
    identify_languages,
    sample_excerpts,
)
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    SYLLABLES,
    assert_columns_preserved,
    make_documents_df,
    get_executed_plan,
    make_prose,
    get_sample_folder,
    count_by_fields,
)

LANGUAGES = list(SYLLABLES)


def labelled(spark, doc_ids):
    return make_documents_df(
        spark,
        [(i, make_prose(i, 40, LANGUAGES[i % 3]), LANGUAGES[i % 3]) for i in doc_ids],
    )


@pytest.fixture(scope="module")
def model(spark):
    return fit_language_model(labelled(spark, range(90)), max_excerpts=120, steps=80)


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    initial = ByteCnn.untrained((1, 3), 2, 3, rng)
    network = ByteCnn(
        *(param.astype(float) for param in (*initial.weights(), initial.taps))
    )
    windows = rng.integers(6, size=(5, 9))
    labels = rng.integers(3, size=5)
    windows[0, 7:] = PADDING

    def compute_loss() -> float:
        return -np.log(network.probabilities(windows)[range(5), labels]).mean()

    for param, gradient in zip(network.weights(), network.gradients(windows, labels)):
        direction = rng.normal(size=param.shape) * (gradient != 0)
        base_loss = compute_loss()
        param += 1e-7 * direction
        assert (compute_loss() - base_loss) / 1e-7 == pytest.approx(
            (gradient * direction).sum(), rel=1e-3
        )
        assert gradient.any()
        param -= 1e-7 * direction


def compute_reference_probabilities(network: ByteCnn, window: bytes) -> np.ndarray:
    embedding_dim = network.embedding.shape[1]
    symbols = [*window, *[PADDING] * (2 * WINDOW_BYTES)]
    max_pooled = []
    for weights, taps in zip(network.filters, network.taps):
        width = int(taps.sum()) // embedding_dim
        patches = (
            network.embedding[symbols[pos : pos + width]] for pos in range(WINDOW_BYTES)
        )
        max_pooled.append(
            max(patch.ravel() @ weights[: width * embedding_dim] for patch in patches)
        )
    exp_logits = np.exp(
        np.maximum(max_pooled + network.filter_bias, 0) @ network.output
        + network.output_bias
    )
    return exp_logits / exp_logits.sum()


def test_scores_match_reference_forward_pass(spark, model):
    texts = [
        "Ka",
        make_prose(1, 30, "aa") + make_prose(2, 10, "cc"),
        make_prose(3, 25, "bb"),
    ]
    for row in identify_languages(
        make_documents_df(spark, enumerate(texts)), model
    ).collect():
        data = row.text.lower().encode()
        windows = [
            data[pos : pos + WINDOW_BYTES] for pos in range(0, len(data), WINDOW_BYTES)
        ]
        weighted_probs = sum(
            len(window) * compute_reference_probabilities(model.network, window)
            for window in windows
        )
        assert row.lang_pred == LANGUAGES[weighted_probs.argmax()]
        assert row.score == pytest.approx(weighted_probs.max() / len(data), rel=1e-4)


def test_ties_resolve_to_first_language(spark):
    network = ByteCnn.untrained((1,), 1, 3, np.random.default_rng(0))
    network.output[:] = 0
    row = identify_languages(
        labelled(spark, [2]), LanguageModel(LANGUAGES, network)
    ).first()
    assert (row.lang_pred, row.score) == ("aa", pytest.approx(1 / 3))


def test_samples_excerpts_across_entire_text(spark):
    excerpts = [f"{i:03}".ljust(256, "é") for i in range(400)] + ["400 end"]
    docs_df = make_documents_df(spark, [(1, "".join(excerpts), "aa")] * 3)
    assert (
        sorted(text.decode() for _, text in sample_excerpts(docs_df, 1_000, 0))
        == excerpts
    )
    sampled = sample_excerpts(docs_df, 100, 0)
    assert 70 < len(sampled) <= 100 and {text[0] for _, text in sampled} >= set(b"0123")


def test_fit_includes_every_language_or_raises(spark):
    rare_lang_rows = [(i, f"word {i}", f"{i:03}") for i in range(600)]
    docs_df = make_documents_df(
        spark, [*rare_lang_rows, (600, make_prose(0, 20_000), "aa")]
    )
    assert len(fit_language_model(docs_df, steps=1).languages) == 601
    with pytest.raises(ValueError, match="more than 600 languages"):
        fit_language_model(docs_df, max_excerpts=600 * 32)


def test_held_out_labels_and_sources_do_not_affect_predictions(spark, tmp_path):
    def collect_predictions(source: str, held_out_lang: str | None) -> list:
        rows = []
        for doc_id in range(30):
            lang = LANGUAGES[doc_id % 3]
            is_held_out = zlib.crc32(str(doc_id).encode()) % 4 == 2
            label = held_out_lang if is_held_out else lang
            rows.append((doc_id, make_prose(doc_id, 20, lang), label, source))
        make_documents_df(spark, rows).write.parquet(
            f"{tmp_path}/{source}/documents.parquet"
        )
        return sorted(queries.language_id(spark, f"{tmp_path}/{source}").collect())

    assert collect_predictions("web", None) == collect_predictions("books", "zz")


def test_classifies_unseen_texts_without_shuffle(spark, model):
    result = identify_languages(labelled(spark, range(1000, 1060)), model)
    assert "Exchange" not in get_executed_plan(result)
    assert all(
        row.lang_pred == row.lang and row.score > 0.8 for row in result.collect()
    )


def test_prediction_uses_full_text_not_prefix(spark, model):
    mixed_lang_df = make_documents_df(
        spark, [(1, make_prose(1, 2_000, "aa") + make_prose(2, 6_000, "bb"))]
    )
    row = identify_languages(mixed_lang_df, model).first()
    assert row.lang_pred == "bb" and 0.7 < row.score < 0.9


def test_training_is_independent_of_row_order_and_partitioning(spark, model):
    shuffled_df = labelled(spark, reversed(range(90))).repartition(5)
    refit_model = fit_language_model(shuffled_df, max_excerpts=120, steps=80)
    assert all(
        map(np.array_equal, refit_model.network.weights(), model.network.weights())
    )


def test_handles_edge_case_rows(odd_docs):
    model = fit_language_model(odd_docs, steps=20)
    assert model.languages == LANGUAGES
    rows = identify_languages(odd_docs, model).collect()
    assert len(rows) == len(EDGE_CASE_ROWS)
    assert_columns_preserved(rows)
    assert len(count_by_fields(rows, "text", "lang_pred", "score")) == len(
        count_by_fields(rows, "text")
    )
    for row in rows:
        if any(character.isalpha() for character in row.text or ""):
            assert row.lang_pred in LANGUAGES and 0 < row.score <= 1
        else:
            assert (row.lang_pred, row.score) == ("und", 0)


def test_predicts_undetermined_without_training_data(no_docs, odd_docs, model):
    rows = identify_languages(odd_docs, fit_language_model(no_docs)).collect()
    assert {(row.lang_pred, row.score) for row in rows} == {("und", 0)}
    assert identify_languages(no_docs, model).collect() == []


def test_query_is_accurate_on_held_out_documents(spark):
    ground_truth = pq.read_table(
        f"{get_sample_folder('sf0.01')}/documents.parquet"
    ).to_pandas()
    predictions = (
        queries.language_id(spark, get_sample_folder("sf0.01"))
        .toPandas()
        .merge(ground_truth)
    )
    assert (
        len(predictions) == len(ground_truth)
        and 0.2 < predictions.held_out.mean() < 0.3
    )
    assert (predictions.lang_pred == predictions.lang)[
        predictions.held_out
    ].mean() > 0.97
