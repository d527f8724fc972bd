import struct
import zlib

import pytest
from tokenizers import Tokenizer

from catalog_press.llm import plain_sql, queries
from catalog_press.llm.runtime import resolve_vocabulary_path
from catalog_press.llm.tables import read_table
from tests.support import assert_matches_sql, get_sample_folder, to_sorted_tuples

EXPECTED_SQL = {
    queries.repeated_passages: plain_sql.REPEATED_PASSAGES_SQL,
    queries.nearest_embeddings: plain_sql.NEAREST_EMBEDDINGS_SQL,
    queries.near_duplicates: plain_sql.NEAR_DUPLICATES_SQL,
    queries.archived_pages: plain_sql.ARCHIVED_PAGES_SQL,
}


@pytest.fixture
def folder() -> str:
    return str(get_sample_folder("sf0.01"))


@pytest.fixture
def texts(spark, folder) -> dict[int, str]:
    return dict(
        read_table(spark, folder, "documents").select("doc_id", "text").collect()
    )


@pytest.mark.parametrize("query", EXPECTED_SQL, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(spark, folder, query):
    assert_matches_sql(
        query(spark, folder), EXPECTED_SQL[query], get_sample_folder("sf0.01")
    )


def test_toxicity_precision_and_recall_on_held_out_documents(spark):
    folder = str(get_sample_folder("sf0.1"))
    scores_df = queries.toxicity_scores(spark, folder).filter("held_out")
    scores_df = scores_df.join(read_table(spark, folder, "labels"), "doc_id")
    true_positives, predicted_positives, actual_positives = scores_df.selectExpr(
        "sum(toxic * predicted)", "sum(predicted)", "sum(toxic)"
    ).first()
    assert (
        true_positives / predicted_positives > 0.85
        and true_positives / actual_positives > 0.85
    )


def test_language_detection_accuracy_on_held_out_documents(spark, folder):
    predictions_df = queries.document_languages(spark, folder).filter("held_out")
    predictions_df = predictions_df.join(
        read_table(spark, folder, "documents"), "doc_id"
    )
    assert predictions_df.selectExpr("avg(int(lang = lang_pred))").first()[0] > 0.97


def test_contamination_matches_substring_search(spark, folder, texts):
    benchmark_texts = [
        row.text for row in read_table(spark, folder, "benchmark").collect()
    ]
    actual = dict(
        queries.benchmark_contamination(spark, folder)
        .select("doc_id", "contaminated")
        .collect()
    )
    assert actual == {
        doc_id: any(item in text for item in benchmark_texts)
        for doc_id, text in texts.items()
    }


def test_licenses_match_substring_search(spark, folder, texts):
    notices = {
        "Apache-2.0": "Licensed under the Apache License, Version 2.0",
        "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0",
        "GPL-3.0": "licensed under the GNU General Public License, version 3",
        "LicenseRef-All-Rights-Reserved": "All rights reserved",
        "MIT": "under the MIT License",
    }
    actual = dict(
        queries.document_licenses(spark, folder).select("doc_id", "licenses").collect()
    )
    assert actual == {
        doc_id: [name for name in notices if notices[name] in text]
        for doc_id, text in texts.items()
    }


def test_packing_plan_has_correct_checksum_for_each_piece(spark, folder, texts):
    tokenizer = Tokenizer.from_file(
        str(resolve_vocabulary_path(queries.TOKENIZER_FILE))
    )
    expected = []
    for doc_id, text in texts.items():
        ids = [*tokenizer.encode(text, add_special_tokens=False).ids, 1]
        for start in range(0, len(ids), 4096):
            piece = ids[start : start + 4096]
            checksum = zlib.crc32(struct.pack(f"<{len(piece)}I", *piece))
            expected.append((doc_id, start // 4096, start, len(piece), checksum))
    plan_df = queries.packed_sequences(spark, folder)
    assert to_sorted_tuples(
        plan_df.select("doc_id", "piece", "start", "length", "ids_crc32")
    ) == sorted(expected, key=repr)
    assert (
        plan_df.selectExpr(
            "count(DISTINCT sequence_id) - ceil(sum(length) / 4096)"
        ).first()[0]
        <= 1
    )
