"""Tests for deobfuscation and toxicity scoring. The insults and their obfuscated forms are synthetic test data."""

import random
import zlib
from dataclasses import replace

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from rooftree.llm import queries
from rooftree.llm.deobfuscation import Restorer
from rooftree.llm.toxicity import ToxicityLearner
from rooftree.runtime.session import create_small_dataframe
from rooftree.sources.tables import read_table
from tests.llm.corpus import collect_by_id, documents, generate_text, stored

INSULTS = ["idiot", "stupid", "loser", "worthless", "fool"]
OBFUSCATED_WORDS = {
    "1d10t": "idiot",
    "I D I O T": "idiot",
    "i  d   i  o  t": "idiot",
    "l\to\ts\te\tr": "loser",
    "f\u00a0o\u2003o\r\nl": "fool",
    "id iot": "idiot",
    "stu pid": "stupid",
    "st up \t id": "stupid",
    "w0rth less": "worthless",
    "s.t.u.p.i.d": "stupid",
    "$tuuuup1d": "stupid",
    "stuupid": "stupid",
    "st*pid": "stupid",
    "1 0 s 3 r": "loser",
    "w0rthle$$": "worthless",
    "fooooool!": "fool!",
    "idiоt": "idiot",
}


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(7)
    texts = {
        n: " ".join(
            [
                generate_text(n, 60),
                *rng.sample(INSULTS, 2 * (n % 5 == 0)),
                generate_text(-n, 9),
            ]
        )
        for n in range(500)
    }
    labels_df = create_small_dataframe(
        spark, [(n, int(n % 5 == 0)) for n in texts], "doc_id long, toxic int"
    )
    return ToxicityLearner().fit(documents(spark, texts), labels_df)


def evaluate_on_texts(spark, column_fn, texts):
    return [
        value
        for _, value in sorted(
            documents(spark, enumerate(texts))
            .select("doc_id", column_fn("text"))
            .collect()
        )
    ]


def test_restores_obfuscated_words(spark, model):
    restored = evaluate_on_texts(
        spark,
        model.restorer.restored,
        [f"bade {obfuscated} kale" for obfuscated in OBFUSCATED_WORDS],
    )
    assert restored == [f"bade {word} kale" for word in OBFUSCATED_WORDS.values()]


def test_restores_trailing_symbols_after_plausible_word_ending(spark):
    restorer = Restorer.fit(
        documents(
            spark,
            {1: "kohle " * 200 + "worthless " * 10 + "radio " * 50 + "idiot " * 20},
        )
    )
    assert [restorer.decode(word) for word in ("w0rthl3$$", "1d10+", "kohle!")] == [
        "worthless",
        "idiot",
        "kohle!",
    ]


def test_preserves_plain_text_numbers_and_codes(spark, model):
    texts = [
        generate_text(1, 50),
        "in 2024, 1 2 3 and 3.14",
        "9f8c7d6e5f4c3d2f1c0d9f",
        "😀 日本語",
    ]
    assert evaluate_on_texts(spark, model.restorer.restored, [*texts, None]) == [
        *texts,
        "",
    ]


def test_does_not_merge_adjacent_words_or_documents(model):
    texts = [
        "stu",
        "pid",
        "",
        "stu, pid",
        "idiot  loser\tfool",
        generate_text(3, 5_000),
    ]
    for batch in (texts, [""], ["stu"]):
        assert (
            next(model.restorer.restore_batches([pa.array(batch)])).to_pylist() == batch
        )


def test_obfuscated_and_plain_insults_score_equally_at_end_of_long_text(spark, model):
    long_text = generate_text(2, 60_000)
    plain_score, obfuscated_score, clean_score, empty_score, null_score = (
        evaluate_on_texts(
            spark,
            model.score,
            [
                f"{long_text} idiot, loser",
                f"{long_text} i d 1 0 t, l0$$$er",
                long_text,
                "",
                None,
            ],
        )
    )
    assert plain_score == pytest.approx(obfuscated_score) and plain_score > 0.9
    assert 0 <= null_score == empty_score <= clean_score < 0.1


def test_word_weights_accumulate_only_within_sliding_window(spark, model):
    low_weight_model = replace(model, weights={"fool": 2.0, "loser": 2.0}, bias=-3.0)
    outside_window = ["fool " + "bade " * 99 + "loser", ("fool " + "bade " * 99) * 50]
    within_window = [
        "bade " * n + "fool " + "bade " * 98 + "loser" for n in range(0, 200, 7)
    ] + ["fool, fool"]
    assert [
        score >= 0.5
        for score in evaluate_on_texts(
            spark, low_weight_model.score, outside_window + within_window
        )
    ] == [False] * 2 + [True] * len(within_window)


def test_drops_long_document_only_if_it_contains_toxic_passage(spark, data_dirs):
    data_dir = data_dirs["large"]
    fitted_model = ToxicityLearner().fit(
        read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    )
    labels = {row["doc_id"]: row["toxic"] for row in stored(data_dir, "labels")}
    rows = stored(data_dir)
    clean_texts, toxic_texts = [], []
    for language in ("de", "en", "es", "fr"):
        language_docs = [
            (labels.get(row["doc_id"]), row["text"].split())
            for row in rows
            if row["lang"] == language
        ]
        clean_words = [
            word for label, words in language_docs if label == 0 for word in words
        ][:100_000]
        toxic_passage = next(
            words
            for label, words in language_docs
            if label == 1 and 50 <= len(words) <= 150
        )
        assert len(clean_words) == 100_000
        clean_texts.append(" ".join(clean_words))
        toxic_texts.append(
            " ".join(clean_words[:70_000] + toxic_passage + clean_words[70_000:])
        )
    assert sorted(
        collect_by_id(
            fitted_model.drop_toxic(
                documents(spark, enumerate(clean_texts + toxic_texts))
            )
        )
    ) == [0, 1, 2, 3]


def test_predicts_held_out_labels_without_leakage(spark, data_dirs, tmp_path):
    labels = stored(data_dirs["medium"], "labels")
    held_out = {
        row["doc_id"]: row["toxic"]
        for row in labels
        if zlib.crc32(str(row["doc_id"]).encode()) % 5 == 0
    }
    result = collect_by_id(queries.toxicity_scores(spark, data_dirs["medium"]))
    assert all(
        result[row["doc_id"]].held_out == (row["doc_id"] in held_out) for row in labels
    )
    assert sum(
        result[doc_id].predicted == label for doc_id, label in held_out.items()
    ) > 0.93 * len(held_out)

    flipped_labels = [
        {**row, "toxic": 1 - row["toxic"]} if row["doc_id"] in held_out else row
        for row in labels
    ]
    pq.write_table(pa.Table.from_pylist(flipped_labels), tmp_path / "labels.parquet")
    (tmp_path / "documents.parquet").symlink_to(
        f"{data_dirs['medium']}/documents.parquet"
    )
    assert collect_by_id(queries.toxicity_scores(spark, str(tmp_path))) == result


def test_scores_all_edge_case_documents(spark, corpus_dir):
    result = collect_by_id(queries.toxicity_scores(spark, corpus_dir))
    assert len(result) == len(stored(corpus_dir))
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.5)
        for row in result.values()
    )
