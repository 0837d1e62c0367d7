"""End-to-end tests for the pipeline on a synthetic corpus with known cases to filter out."""

import corpus_pipeline
from filingdesk.llm.bpe import ByteBpe
from filingdesk.llm.queries import BYTE_RANKS
from filingdesk.llm.tables import vocabulary_path
from tests.llm.corpus import sort_rows, prose, replaced, collect_sorted_rows, table


def run_pipeline(spark, data_dir, **tables):
    for name in ("documents", "labels", "benchmark"):
        table(spark, name, tables.get(name, ())).write.parquet(
            f"{data_dir}/{name}.parquet"
        )
    return corpus_pipeline.run(spark, str(data_dir))


def test_drops_toxic_duplicate_and_contaminated_documents_and_encodes_the_rest(
    spark, tmp_path
):
    clean_docs = {key: prose(key) for key in range(300)} | {
        300: None,
        301: "",
        None: prose(1),
    }
    toxic_docs = {key: f"{prose(key)} snarzzlex" for key in range(400, 460)}
    item = prose(999, 30)
    rejected_docs = {
        500: prose(1),
        501: replaced(prose(2), 40),
        502: f"{prose(502)} {replaced(item, 9)}",
    }
    # This document is retained because its toxic near-duplicate is dropped before deduplication.
    clean_docs[503] = prose(400)
    labels = [(key, None, int(key in toxic_docs)) for key in range(450)]

    rows = (clean_docs | toxic_docs | rejected_docs).items()
    encoded_df = run_pipeline(
        spark, tmp_path, documents=rows, labels=labels, benchmark=[(0, item)]
    )
    decoded_df = ByteBpe(spark, vocabulary_path(BYTE_RANKS)).decode(encoded_df)
    assert collect_sorted_rows(decoded_df) == sort_rows(
        (key, text or "") for key, text in clean_docs.items()
    )


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    assert run_pipeline(spark, tmp_path).isEmpty()
