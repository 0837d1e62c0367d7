"""Tests for operators whose small join side exceeds the broadcast limit. All texts are synthetic."""

import pytest

from filingdesk.llm.jaccard import drop_near_duplicates
from filingdesk.llm.toxicity import drop_toxic, fit_toxicity
from filingdesk.llm.warc import read_archives, resolve_revisits, write_archives
from filingdesk.operators.joins import BROADCAST_LIMIT_SETTING
from tests.llm.corpus import (
    documents,
    sort_rows,
    prose,
    replaced,
    collect_sorted_rows,
    table,
)
from tests.support.plans import plan_text, recorded_plans

FILTERING_JOIN = "BroadcastHashJoin LeftSemi"


@pytest.fixture(autouse=True)
def room_for_a_filter_only(settings):
    settings({BROADCAST_LIMIT_SETTING: "200"})


def test_drops_near_duplicates_and_preserves_other_rows(spark):
    expected = [*enumerate(map(prose, range(40))), (None, prose(1)), (99, None)]
    near_duplicates = [(100 + key, replaced(prose(key), 50)) for key in range(20)]
    docs_df = documents(spark, [*expected, *near_duplicates, *expected[:10]])
    result_df = drop_near_duplicates(docs_df)
    assert FILTERING_JOIN in plan_text(result_df)
    assert result_df.columns == docs_df.columns
    assert collect_sorted_rows(result_df) == collect_sorted_rows(
        documents(spark, expected)
    )


def test_fits_toxicity_model_without_shuffling_unlabelled_texts(spark):
    texts = [
        (key, prose(key, 30) + " grumphwick" * (key % 5 == 0)) for key in range(900)
    ]
    labels_df = table(
        spark, "labels", [(key, None, int(key % 5 == 0)) for key in range(300)]
    )
    docs_df = documents(spark, texts)
    with recorded_plans() as plans:
        model = fit_toxicity(docs_df, labels_df)
    assert FILTERING_JOIN in plans[-1]
    clean_ids = [(key,) for key in range(900) if key % 5]
    assert collect_sorted_rows(drop_toxic(docs_df, model), "doc_id") == sort_rows(
        clean_ids
    )


def test_archives_all_revisits_and_unique_pages(spark, tmp_path):
    pages_df = table(
        spark, "pages", [(key, None, prose(key % 40)) for key in range(60)]
    )
    archive_dir = str(tmp_path / "archives")
    with recorded_plans() as plans:
        write_archives(pages_df, archive_dir)
    assert FILTERING_JOIN in plans[-1]
    records_df = resolve_revisits(read_archives(spark, archive_dir))
    expected = [(key, key - 40 if key >= 40 else None) for key in range(60)]
    assert collect_sorted_rows(records_df, "page_id", "refers_to") == sort_rows(
        expected
    )
